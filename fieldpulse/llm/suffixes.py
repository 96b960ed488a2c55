"""Suffix sorting by grouping, in linear time."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> list[int]:
    """Start positions of the suffixes of an integer text, in lexicographic order.

    The last symbol must be the smallest and occur once. Suffixes first fall
    into groups by their longest Lyndon prefix: groups are taken from the
    highest down, and the nearest earlier suffix of a lower group, whose prefix
    grows by the group's own, moves up by the number of times it is met. Then
    each group is filled in order from its front: the suffix before a placed
    one, and those its pointers lead to, come next in their groups.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    ranked = text[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if n else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, n))
    group, place = np.empty(n, np.int64), np.empty(n, np.int64)
    group[order] = np.repeat(first, sizes)
    place[order] = np.arange(n)
    last = dict(zip(first.tolist(), (first + sizes - 1).tolist()))
    sa, group, place = order.tolist(), group.tolist(), place.tolist()
    before = [-1] * n

    high = n - 1
    while high > 0:
        low = group[sa[high]]
        met: dict[int, int] = {}
        for s in sorted(sa[low:high + 1]) if high > low else (sa[low],):
            p = s - 1
            while p >= 0 and group[p] >= low:
                p = before[p]
            before[s] = p
            if p >= 0:
                met[p] = met.get(p, 0) + 1
        if len(met) == 1:
            moves = [list(met)]
        else:
            alike: dict[tuple[int, int], list[int]] = {}
            for p, times in met.items():
                alike.setdefault((-times, group[p]), []).append(p)
            moves = [alike[k] for k in sorted(alike)]
        for moved in moves:
            old = group[moved[0]]
            end = last[old]
            new = end - len(moved) + 1
            if new == old:
                continue
            at = end
            for p in moved:
                i, x = place[p], sa[at]
                sa[i], place[x] = x, i
                sa[at], place[p] = p, at
                group[p] = new
                at -= 1
            last[new], last[old] = end, new - 1
        high = low - 1

    front = list(range(n))
    out = [-1] * n
    placed = [False] * n
    if n:
        out[0], placed[n - 1] = n - 1, True
    for i in range(n):
        j = out[i] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            out[front[g]] = j
            front[g] += 1
            placed[j] = True
            j = before[j]
    return out
