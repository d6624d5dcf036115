"""Suffix arrays by induced sorting, with array operations in place of loops over characters.

A suffix is small if it sorts before its successor and large otherwise.  The leftmost suffix of each run of small ones
decides all others: once these are in order, a scan over the buckets of first characters puts every large suffix behind
the one it precedes, and a scan back does the same for the small ones.  The suffixes that a scan adds to a bucket are
handled together, in waves.
"""

from __future__ import annotations

import numpy as np


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes of ``text`` (ends with its only 0), given its leftmost small ones in order."""
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    heads, order = ends - counts, np.full(len(text), -1)
    fill, tails = heads.copy(), ends.copy()
    of_seed = np.searchsorted(text[seeds], np.arange(len(counts) + 1))

    def place(after: np.ndarray, kind: bool) -> None:
        found = after[after > 0] - 1
        found = found[small[found] == kind]
        found = found[np.argsort(text[found], kind="stable")]
        first = text[found]
        added = np.bincount(first, minlength=len(counts))
        rank = np.arange(len(found)) - (np.cumsum(added) - added)[first]
        if kind:
            order[tails[first] - 1 - rank] = found
            np.subtract(tails, added, out=tails)
        else:
            order[fill[first] + rank] = found
            np.add(fill, added, out=fill)

    used = np.flatnonzero(counts)
    for c in used:
        at = heads[c]
        while at < fill[c]:
            at, wave = fill[c], order[at: fill[c]].copy()
            place(wave, False)
        place(seeds[of_seed[c]: of_seed[c + 1]], False)
    order[0], tails[0] = len(text) - 1, 0
    for c in used[::-1]:
        at = ends[c]
        while at > tails[c]:
            at, wave = tails[c], order[tails[c]: at][::-1].copy()
            place(wave, True)
        place(order[heads[c]: fill[c]][::-1].copy(), True)
    return order


def _order_of_names(names: np.ndarray, depth: int | None) -> np.ndarray:
    """Suffixes of a string of integers in order: names of pairs, of pairs of pairs and so on, until all differ.

    A name stands for two bytes or more, so with a ``depth`` it can end as soon as half as many names are compared.
    """
    width = 1
    while True:
        order = np.argsort(names, kind="stable")
        ranked = names[order]
        fresh = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        if fresh[-1] == len(names) - 1 or depth and 2 * width >= depth:
            return order
        names = np.empty(len(names), np.int64)
        names[order] = fresh
        follower = np.zeros(len(names), np.int64)
        follower[: max(0, len(names) - width)] = names[width:] + 1
        names, width = names * (len(names) + 1) + follower, 2 * width


def suffix_array(data: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start of every suffix of ``data`` (uint8) in ascending order; a prefix of another suffix comes first.

    With a ``depth``, suffixes that have that many first bytes in common may stand in any order among themselves.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    text = np.concatenate([data.astype(np.int64) + 1, [0]])
    step = np.sign(text[1:] - text[:-1])
    decided = np.where(step != 0, np.arange(len(step)), len(step) - 1)
    small = np.append(step[np.minimum.accumulate(decided[::-1])[::-1]] > 0, True)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1

    # A first scan from unsorted seeds sorts the substrings between neighbouring leftmost small suffixes.
    rough = _induce(text, small, leftmost[np.argsort(text[leftmost], kind="stable")])
    at = np.full(len(text), -1)
    at[leftmost] = np.arange(len(leftmost))
    rank = at[rough]
    rank = rank[rank >= 0]
    start, size = leftmost[rank], np.append(np.diff(leftmost), 0)[rank]
    differ = np.ones(len(rank), bool)
    same = np.flatnonzero(size[1:] == size[:-1]) + 1
    k = 0
    while len(same):
        same = same[text[start[same] + k] == text[start[same - 1] + k]]
        done = size[same] == k
        differ[same[done]] = False
        same, k = same[~done], k + 1
    names = np.empty(len(rank), np.int64)
    names[rank] = np.cumsum(differ) - 1
    return _induce(text, small, leftmost[_order_of_names(names, depth)])[1:]


def shares_prefix(data: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """Whether each suffix, in the order of the text, has ``size`` (8 or more) bytes in common with the one sorted before it."""
    padded, eight = np.append(data, np.zeros(8, np.uint8)), np.zeros(len(data), np.uint64)
    for k in range(8):
        eight |= padded[k: k + len(data)].astype(np.uint64) << np.uint64(8 * k)
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero((before >= 0) & (np.arange(len(data)) + size <= len(data)) & (before + size <= len(data)))
    for k in [*range(0, size - 8, 8), size - 8]:
        at = at[eight[at + k] == eight[before[at] + k]]
    out = np.zeros(len(data), bool)
    out[at] = True
    return out
