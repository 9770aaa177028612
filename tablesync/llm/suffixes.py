"""Suffix arrays of byte strings by induced sorting, with their permuted common prefixes.

Written for arrays: a bucket's entries induce their predecessors together instead of one by one.
"""

from __future__ import annotations

import numpy as np


def induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, induced from the leftmost-smaller ones in ``lms``.

    ``smaller`` marks suffixes below their right neighbour.  Larger suffixes follow from left to
    right, bucket by bucket, then smaller ones from right to left.
    """
    symbols = int(text.max()) + 1

    def deal(entries: np.ndarray, into: list[list[np.ndarray]]) -> None:
        of = text[entries]
        order = np.argsort(of, kind="stable")
        entries, of = entries[order], of[order]
        cuts = np.flatnonzero(of[1:] != of[:-1]) + 1
        for part in np.split(entries, cuts) if len(entries) else []:
            into[text[part[0]]].append(part)

    def before(entries: np.ndarray, kind: bool) -> np.ndarray:
        left = entries[entries > 0] - 1
        return left[smaller[left] == kind]

    seeds: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    large: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    small: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    deal(lms, seeds)
    deal(np.array([len(text) - 1]), large)  # the last suffix has no right neighbour
    def spread(buckets: list[list[np.ndarray]], symbol: int, kind: bool) -> None:
        """Induce from a bucket until it stops growing; leaves its entries in one part."""
        done: list[np.ndarray] = []
        while buckets[symbol]:
            wave = np.concatenate(buckets[symbol])
            buckets[symbol] = []
            done.append(wave)
            deal(before(wave, kind), buckets)
        buckets[symbol] = [np.concatenate(done)] if done else []

    for symbol in range(symbols):
        spread(large, symbol, False)
        if seeds[symbol]:
            deal(before(np.concatenate(seeds[symbol]), False), large)
    for symbol in reversed(range(symbols)):
        spread(small, symbol, True)
        if large[symbol]:
            deal(before(large[symbol][0][::-1], True), small)
    return np.concatenate([part for symbol in range(symbols) for part in (*large[symbol], *(w[::-1] for w in small[symbol]))])


def rank_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes of ``names`` by their first ``depth`` names at least.

    Sorts pairs of names, names the pairs, and goes on with these until all differ.
    """
    step = 1
    while step < depth and names.max() + 1 < len(names):
        after = np.zeros(len(names), np.int64)
        after[: len(names) - step] = names[step:] + 1
        _, names = np.unique(names * (names.max() + 2) + after, return_inverse=True)
        step *= 2
    return names


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``text`` (small numbers), in order of their first ``depth`` symbols at least."""
    text = text.astype(np.uint16)
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.zeros(n, bool)
    run = np.searchsorted(change, np.arange(n))
    known = run < len(change)
    smaller[known] = text[change[run[known]]] < text[change[run[known]] + 1]
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(lms) < 2:
        return induce(text, smaller, lms)
    order = induce(text, smaller, lms)
    leads = np.zeros(n, bool)
    leads[lms] = True
    order = order[leads[order]]
    length = np.diff(np.append(lms, n - 1)) + 1
    long = length[np.searchsorted(lms, order)]
    names = np.zeros(n, np.int64)
    names[order] = np.cumsum(np.concatenate([[0], differ(text, order[:-1], order[1:], long[:-1], long[1:])]))
    return induce(text, smaller, lms[np.argsort(rank_names(names[lms], depth), kind="stable")])


def differ(text: np.ndarray, a: np.ndarray, b: np.ndarray, long_a: np.ndarray, long_b: np.ndarray) -> np.ndarray:
    """Whether the substrings at ``a`` and ``b`` differ."""
    out = long_a != long_b
    left = np.flatnonzero(~out)
    k = 0
    while len(left):
        same = text[a[left] + k] == text[b[left] + k]
        out[left[~same]] = True
        k += 1
        left = left[same]
        left = left[long_a[left] > k]
    return out


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place in ``order``, how much its suffix shares with the one before, up to ``most`` or a little more.

    Found in text order: a suffix shares one symbol less than its left neighbour did, unless the
    symbols before it and before its partner differ; only those are compared symbol by symbol.
    """
    n = len(text)
    partner = np.full(n, -1)
    partner[order[1:]] = order[:-1]
    fresh = (partner <= 0) | (np.arange(n) == 0)
    held = np.flatnonzero(~fresh)
    fresh[held] = text[held - 1] != text[partner[held] - 1]
    fresh[held] |= partner[held - 1] != partner[held] - 1
    start = np.flatnonzero(fresh)
    shared = np.zeros(len(start), np.int64)
    left = np.flatnonzero(partner[start] >= 0)
    room = n - np.maximum(start, partner[start])
    while len(left):
        left = left[room[left] > shared[left]]
        same = text[start[left] + shared[left]] == text[partner[start[left]] + shared[left]]
        left = left[same]
        shared[left] += 1
    run = np.cumsum(fresh) - 1
    return np.maximum(0, shared[run] + start[run] - np.arange(n))[order]
