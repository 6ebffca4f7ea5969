"""Suffix arrays by the difference-cover method, with whole-array operations."""

from __future__ import annotations

import numpy as np


def _sorted_names(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows of small numbers, and each row's rank from 1 (equal rows share it)."""
    bits = [int(c.max(initial=0)).bit_length() for c in columns]
    if sum(bits) <= 63:
        key = columns[0]
        for column, width in zip(columns[1:], bits[1:]):
            key = (key << width) | column
        order = np.argsort(key)
        new = key[order][1:] != key[order][:-1]
    else:
        order = np.lexsort(columns[::-1])
        new = np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(np.append(1, new))
    return order, names


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start of every suffix of ``text`` (positive integers) in sorted order.

    The suffixes at two of three places are sorted by their first three
    symbols, named by rank, and, while names repeat, sorted by recursion on
    the text of names.  The others follow from their first symbol and the
    rank of the next suffix, and are merged in by binary search.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    padded = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    # With a last empty suffix where the names of the two thirds would touch.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([ones, twos])
    order, names = _sorted_names([padded[sampled], padded[sampled + 1], padded[sampled + 2]])
    if names.max() < len(sampled):
        order = suffix_array(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sampled[order]] = np.arange(1, len(sampled) + 1)
    sampled = sampled[order]
    sampled = sampled[sampled < n]

    rest = np.arange(0, n, 3)
    width = int(rank.max()) + 1
    near = padded[rest] * width + rank[rest + 1]
    by_near = np.argsort(near)
    rest, near = rest[by_near], near[by_near]
    first, second = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = np.searchsorted(padded[first] * width + rank[first + 1], near)
    # Two symbols and a rank: the two symbols are renamed to fit one number.
    both = np.concatenate([second, rest])
    _, pair = _sorted_names([padded[both], padded[both + 1]])
    far = pair * width + rank[both + 2]
    before += np.searchsorted(far[: len(second)], far[len(second) :])

    found = np.empty(n, np.int64)
    own = before + np.arange(len(rest))
    free = np.ones(n, bool)
    free[own] = False
    found[own], found[free] = rest, sampled
    return found


def repeated_prefixes(symbols: np.ndarray, usable: np.ndarray, length: int) -> np.ndarray:
    """Which of the usable places start a string of ``length`` that starts anywhere else too.

    Neighbours in the suffix array are compared: equal strings are adjacent.
    """
    order = suffix_array(symbols)
    order = order[usable[order]]
    left, right = order[:-1], order[1:]
    same = np.arange(len(left))
    for k in range(length):
        same = same[symbols[left[same] + k] == symbols[right[same] + k]]
    found = np.zeros(len(symbols), bool)
    found[left[same]] = True
    found[right[same]] = True
    return found
