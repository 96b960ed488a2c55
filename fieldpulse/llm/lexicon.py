"""Token ids of recurring strings, worked out once and then looked up."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np


#: New strings that are encoded together.
AT_A_TIME = 20_000


class Lexicon:
    """Remembers the ids of up to ``size`` strings by their codes, then starts anew.

    ``encode`` takes strings and returns all their ids, one after another, and
    how many each string has.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], size: int = 1_000_000) -> None:
        self.encode, self.size = encode, size
        self.clear()

    def clear(self) -> None:
        self.codes, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ends, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def slots(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The slot of each string ``data[start:end]``; slots hold until the next call."""
        codes, first, inverse = np.unique(code, return_index=True, return_inverse=True)
        if len(self.codes) + len(codes) > self.size:
            self.clear()
        at = np.searchsorted(self.codes, codes)
        new = np.ones(len(codes), bool)
        if len(self.codes):
            new = self.codes[np.minimum(at, len(self.codes) - 1)] != codes
        if new.any():
            raw, places = data.tobytes(), first[new]
            ids, ends = [self.ids], [self.ends]
            for i in range(0, len(places), AT_A_TIME):
                some = places[i:i + AT_A_TIME]
                found, sizes = self.encode([raw[a:b] for a, b in zip(start[some].tolist(), end[some].tolist())])
                ids.append(found.astype(np.uint32))
                ends.append(ends[-1][-1] + np.cumsum(sizes))
            self.slot = np.insert(self.slot, at[new], np.arange(len(self.codes), len(self.codes) + len(places)))
            self.codes = np.insert(self.codes, at[new], codes[new])
            self.ids, self.ends = np.concatenate(ids), np.concatenate(ends)
        return self.slot[np.searchsorted(self.codes, codes)][inverse]


def flattened(lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists, one after another, and how many each list has."""
    lists = list(lists)
    return np.fromiter((y for x in lists for y in x), np.uint32), np.array([len(x) for x in lists], np.int64)


def gathered(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[start:start + size]`` one after another, and where each begins."""
    total = np.concatenate([[0], np.cumsum(size)])
    return values[np.repeat(start - total[:-1], size) + np.arange(total[-1])], total
