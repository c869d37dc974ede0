"""Two-hop reach and friend suggestions against brute force, with hubs on the heavy path."""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import pytest

from tessera.operators import graph as g
from tessera.operators import reach

# Made-up friend lists for the test: two hubs (1 and 2) that know most users, a self-listing,
# a one-sided listing, a repeated entry, a repeated line, and null and empty lists.
LINES = [
    (1, [3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 2]),
    (2, [3, 5, 7, 9, 11, 13, 14, 1]),
    (3, [1, 2, 4, 4, 3]),
    (4, [1, 3, 5]),
    (5, [1, 2, 4, 6]),
    (6, [1, 5, 15]),
    (7, [1, 2]),
    (8, [1]),
    (9, [1, 2, 16]),
    (9, [1, 2, 16]),
    (10, [1, 17]),
    (11, [1, 2]),
    (12, None),
    (13, []),
    (15, [16, 17]),
    (18, None),
]


def _adjacency(lines):
    adj = {}
    for user, friends in lines:
        adj.setdefault(user, set())
        for f in friends or []:
            if f is None or f == user:
                continue
            adj.setdefault(user, set()).add(f)
            adj.setdefault(f, set()).add(user)
    return {u: fs for u, fs in adj.items() if fs}


def _brute(adj, k=10):
    reach_n, suggestions = {}, []
    for u, fs in adj.items():
        counts = {}
        for f in fs:
            for w in adj[f]:
                if w != u and w not in fs:
                    counts[w] = counts.get(w, 0) + 1
        reach_n[u] = len(counts)
        best = sorted(counts.items(), key=lambda t: (-t[1], t[0]))[:k]
        suggestions += [(u, v, n, i + 1) for i, (v, n) in enumerate(best)]
    return reach_n, sorted(suggestions)


def _random_lines(seed, n_users=40, hubs=(1, 2, 3)):
    rnd = random.Random(seed)
    lines = []
    for u in range(1, n_users + 1):
        if u in hubs:
            friends = [v for v in range(1, n_users + 1) if rnd.random() < 0.8]
        else:
            friends = [rnd.randint(1, n_users) for _ in range(rnd.randint(0, 4))]
        lines.append((u, friends if rnd.random() > 0.05 else None))
    return lines


def _check(spark, lines, threshold, k=10):
    df = spark.createDataFrame(lines, "user_id long, friends array<long>")
    friends = g.friendships(df)
    want_reach, want_sugg = _brute(_adjacency(lines), k)
    got_reach = {r.user_id: r.n_two_hop for r in reach.two_hop_reach(friends, threshold).collect()}
    assert got_reach == want_reach
    got_sugg = sorted(tuple(r) for r in reach.friend_suggestions(friends, k, threshold).collect())
    assert got_sugg == want_sugg


@pytest.mark.parametrize("threshold", [0, 2, 4, 100, None])
def test_fixed_graph(spark, threshold):
    _check(spark, LINES, threshold)


@pytest.mark.parametrize("seed,threshold,k", [(1, 5, 10), (2, 8, 3), (3, 0, 10)])
def test_random_hub_graphs(spark, seed, threshold, k):
    _check(spark, _random_lines(seed), threshold, k)


def test_suggestions_are_symmetric_in_count(spark):
    lines = _random_lines(7)
    df = spark.createDataFrame(lines, "user_id long, friends array<long>")
    rows = reach.friend_suggestions(g.friendships(df), 10, 5).collect()
    adj = _adjacency(lines)
    for r in rows:
        common = adj[r.user_id] & adj[r.suggested_id]
        assert r.n_mutual == len(common)
    assert not list(itertools.islice((r for r in rows if r.suggested_id in adj[r.user_id]), 1))


def _discounted(adj, k):
    """(user, suggestion) by the sum of 1 / ln(friends) over the common friends."""
    best = []
    for u, fs in adj.items():
        scores = {}
        for f in fs:
            for w in adj[f] - fs - {u}:
                scores[w] = scores.get(w, 0) + 1 / math.log(len(adj[f]))
        best += [(u, v) for v, _ in sorted(scores.items(), key=lambda t: (-round(t[1], 9), t[0]))[:k]]
    return best


@pytest.mark.parametrize("seed,threshold", [(4, 0), (5, 6), (6, 100)])
def test_discounted_suggestions_and_hidden_friendships(spark, seed, threshold):
    lines, k = _random_lines(seed), 4
    friends = g.friendships(spark.createDataFrame(lines, "user_id long, friends array<long>"))
    rows = reach.friend_suggestions(friends, k, threshold, "discounted").collect()
    assert sorted((r.user_id, r.suggested_id) for r in rows) == sorted(_discounted(_adjacency(lines), k))

    pairs = {(min(u, v), max(u, v)) for u, fs in _adjacency(lines).items() for v in fs}
    hidden = {p for p in pairs if hashlib.md5(f"{p[0]}:{p[1]}:12345".encode()).hexdigest() >= "9999"}
    known = _adjacency([(u, [v]) for u, v in pairs - hidden])
    found = {"shared": [(u, v) for u, v, _, _ in _brute(known, k)[1]], "discounted": _discounted(known, k)}
    got = {r.ranking: r for r in reach.evaluate_friend_suggestions(friends, k, threshold=threshold).collect()}
    assert got.keys() == found.keys()
    for ranking, suggested in found.items():
        n = sum((min(p), max(p)) in hidden for p in suggested)
        assert (got[ranking].n_hidden, got[ranking].n_found) == (2 * len(hidden), n)
        assert got[ranking].recall == n / (2 * len(hidden))


def test_nothing_hidden_has_no_recall(spark):
    rows = reach.evaluate_friend_suggestions(spark.createDataFrame([], "user_a long, user_b long")).collect()
    assert sorted(tuple(r) for r in rows) == [("discounted", 0, 0, None), ("shared", 0, 0, None)]
