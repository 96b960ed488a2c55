"""Text columns as byte arrays, with words and their 64-bit codes found by numpy.

Tasks see whole texts in blocks of about a megabyte, so the memory of a task
is set by the block, or by one document where that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: The white space that separates words: space and the characters 9 to 13.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A-Z to a-z, every other byte to itself.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = scramble(np.arange(1, 257, dtype=np.uint64))
_STEP = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 2)
        for k, base in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


class Block(NamedTuple):
    """Documents ``first`` to ``last`` of a batch; document i of the block has
    the bytes ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and its rows' bounds; a null is an empty text."""
    column = column.cast(pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string())
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_large_binary(column.type) else "")
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), bounds


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """A string column cut into blocks of whole documents."""
    data, bounds = strings(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield Block(first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def range_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit code of the bytes in each range, equal for equal bytes.

    Ranges are in order and apart. A long text is taken in parts, for the sums
    need many times the memory of the bytes.
    """
    codes, i = np.zeros(len(start), np.uint64), 0
    while i < len(start):
        base = start[i]
        j = max(i + 1, int(np.searchsorted(end, base + BLOCK_BYTES, "right")))
        part = data[base:end[j - 1]]
        up, down = _powers_to(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * up[:len(part)], out=total[1:])
        codes[i:j] = scramble((total[end[i:j] - base] - total[start[i:j] - base]) * down[start[i:j] - base])
        i = j
    return codes


class Words(NamedTuple):
    """Words of a block: byte range and code of each; document i has the words
    ``of[i]`` to ``of[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    of: np.ndarray


def words(block: Block, lower: bool = True) -> Words:
    """The words of every document, split at white space, A-Z lower-cased if ``lower``.

    Equal words have equal codes, on every machine; different words have
    different codes but for a chance of one in 2**64 a pair.
    """
    data = LOWER[block.data] if lower else block.data
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[block.bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    code = range_codes(data, start, end)
    return Words(start, end, code, np.searchsorted(start, block.bounds))


def shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """The sorted, distinct codes of one document's word n-grams.

    With fewer words than ``size``, the whole sequence counts as one n-gram;
    without words there is none.
    """
    if len(codes) == 0:
        return codes
    width = min(size, len(codes))
    total = np.full(len(codes) - width + 1, width, np.uint64)
    for k in range(width):
        total = scramble(total + codes[k:k + len(total)])
    return np.unique(total)
