"""Suffix arrays by induced sorting, and common prefixes in text order, in numpy.

A suffix is smaller (S) or larger (L) than the next one. The S suffixes behind an L one are the leftmost
smaller ones. Once these are in order, all others follow: going through the array, each suffix tells the
place of the one before it. A bucket of suffixes with one first symbol is induced at once.
"""

from __future__ import annotations

import numpy as np


def is_smaller(s: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last symbol is the smallest and unique."""
    heads = np.concatenate([[0], np.nonzero(s[1:] != s[:-1])[0] + 1])
    symbols = s[heads]
    smaller = np.append(symbols[:-1] < symbols[1:], True)
    return np.repeat(smaller, np.diff(np.append(heads, len(s))))


def induce(s: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in order."""
    sizes = np.bincount(s)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    array = np.full(len(s), -1, np.int32)
    order = np.argsort(s[leftmost], kind="stable")
    leftmost = leftmost[order]
    counts = np.bincount(s[leftmost], minlength=len(sizes))
    groups = np.split(leftmost, np.cumsum(counts)[:-1])

    def put(found: np.ndarray, fill: np.ndarray, step: int, kind: bool) -> None:
        """Place the suffixes before ``found`` that are of one kind, from the open end of their buckets."""
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        symbols = s[before]
        order = np.argsort(symbols, kind="stable")
        before, symbols = before[order], symbols[order]
        counts = np.bincount(symbols, minlength=len(fill))
        rank = np.arange(len(before)) - (np.cumsum(counts) - counts)[symbols]
        array[fill[symbols] + step * rank] = before
        fill += step * counts

    heads = starts.copy()
    for c in range(len(sizes)):
        done = starts[c]
        while done < heads[c]:
            done, found = heads[c], array[done:heads[c]]
            put(found, heads, 1, False)
        put(groups[c], heads, 1, False)
    tails = ends - 1
    for c in range(len(sizes) - 1, -1, -1):
        done = ends[c] - 1
        while done > tails[c]:
            done, found = tails[c], array[tails[c] + 1:done + 1][::-1]
            put(found, tails, -1, True)
        put(array[starts[c]:heads[c]][::-1], tails, -1, True)
    array[0] = len(s) - 1
    return array


def name_order(names: np.ndarray, covered: int, depth: int) -> np.ndarray:
    """Ranks of the suffixes of ``names`` by their first ``depth`` symbols of text, at least.

    ``covered`` is the least number of symbols that a name stands for. Neighbouring names are named
    together and the pairs are sorted by recursion, until all names differ or cover the depth.
    """
    if covered >= depth or names.max() == len(names) - 1:
        return names
    step = covered // 2
    following = np.append(names[step:] + 1, np.zeros(min(step, len(names)), names.dtype))[:len(names)]
    pairs = names.astype(np.int64) * (len(names) + 1) + following
    return name_order(np.unique(pairs, return_inverse=True)[1], 2 * covered, depth)


def suffix_array(s: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``s`` ordered by their first ``depth`` symbols, at least; equal ones in any order.

    ``s`` holds small numbers and ends with its smallest, which occurs nowhere else.
    """
    smaller = is_smaller(s)
    leftmost = np.nonzero(smaller[1:] & ~smaller[:-1])[0] + 1
    first = induce(s, smaller, leftmost)
    is_leftmost = np.zeros(len(s), bool)
    is_leftmost[leftmost] = True
    ordered = first[is_leftmost[first]]
    # substrings up to the next leftmost smaller suffix are equal if their length and digest are
    length = np.diff(np.append(leftmost, len(s) - 1)) + 1
    digest = digests(s + 1, leftmost, length)
    at = np.searchsorted(leftmost, ordered)
    new = (length[at][1:] != length[at][:-1]) | (digest[at][1:] != digest[at][:-1])
    names = np.empty(len(leftmost), np.int64)
    names[at] = np.concatenate([[0], np.cumsum(new)])
    ranks = name_order(names, 2, depth)
    return induce(s, smaller, leftmost[np.argsort(ranks, kind="stable")])


FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2^64."""
    found = np.full(max(n, 1), base, np.uint64)
    found[0] = 1
    return np.cumprod(found)[:n]


def digests(s: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """A 64-bit number for each substring; equal substrings have equal ones."""
    symbols = (s.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    symbols ^= symbols >> np.uint64(31)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * powers(FACTOR, len(s)))])
    found = (sums[starts + lengths] - sums[starts]) * powers(INVERSE, len(s))[starts]
    found = (found ^ (found >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return found ^ (found >> np.uint64(32))


def common_prefixes(s: np.ndarray, array: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, the symbols that it shares with the one before it in ``array``.

    A pair that continues the pair to its left shares one symbol less. Only the others are compared,
    four symbols at a time.
    """
    n = len(s)
    before = np.empty(n, np.int32)
    before[array[1:]], before[array[0]] = array[:-1], -1
    first = np.ones(n, bool)
    first[1:] = (before[:-1] < 0) | (before[1:] != before[:-1] + 1) | (s[:-1] != s[before[:-1]])
    at = np.nonzero(first & (before >= 0))[0]
    text = np.concatenate([s.astype(np.uint16), np.zeros(8, np.uint16)])
    words = np.ndarray((n + 4,), np.uint64, text.tobytes(), strides=(2,))  # four symbols each
    other, shared = before[at].astype(np.int64), np.zeros(len(at), np.int64)
    active = np.arange(len(at))
    while len(active):
        x, y = at[active] + shared[active], other[active] + shared[active]
        differ = words[np.minimum(x, n)] ^ words[np.minimum(y, n)]
        same = differ == 0
        lowest = differ[~same] & (~differ[~same] + np.uint64(1))
        shared[active[~same]] += np.log2(lowest.astype(np.float64)).astype(np.int64) // 16
        shared[active[same]] += 4
        active = active[same]
    values = np.zeros(n, np.int64)
    values[at] = shared
    start = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    return np.maximum(values[start] - (np.arange(n) - start), 0)
