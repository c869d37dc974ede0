"""Distances between users against a breadth-first search in plain Python."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from tessera.operators import distance
from tessera.operators.distance import friend_distances
from tessera.plans import graph


def searched(friends: set[tuple[int, int]], a: int, b: int) -> int | None:
    near = defaultdict(set)
    for x, y in friends:
        near[x].add(y)
        near[y].add(x)
    distance, waiting = {a: 0}, deque([a])
    while waiting:
        at = waiting.popleft()
        for other in near[at] - distance.keys():
            distance[other] = distance[at] + 1
            waiting.append(other)
    return distance.get(b)


def test_long_chains_hubs_and_unknown_users(spark):
    # a chain of seven, a hub with eighty friends that ends the chain, and a separate pair
    friends = {(i, i + 1) for i in range(1, 7)} | {(7, i) for i in range(100, 180)} | {(900, 901)}
    asked = [(1, 179), (179, 1), (1, 1), (2, 1), (900, 1), (5, 5_000), (901, 900), (3, 6)]
    asked += [(i, i + 1) for i in range(100, 179)]
    rows = friend_distances(spark.createDataFrame(sorted(friends), "user_a long, user_b long"),
                            spark.createDataFrame(asked, "user_a long, user_b long")).collect()
    wanted = {(min(p), max(p)) for p in asked if p[0] != p[1]}
    assert sorted((r.user_a, r.user_b) for r in rows) == sorted(wanted)
    assert all(r.distance == searched(friends, r.user_a, r.user_b) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_requested_pairs_of_the_tables(spark, data_root, scale):
    folder = str(data_root / scale)
    friends = {(r.user_id, r.friend_id) for r in graph.friend_edges(spark, folder).collect()}
    rows = graph.friend_distance_for_pairs(spark, folder).collect()
    assert rows and all(r.distance == searched(friends, r.user_a, r.user_b) for r in rows)


def test_chains_between_users_with_few_friends_avoid_landmarks(spark):
    # a ring of twelve with shortcuts over two hubs, searched with few and with many landmarks
    friends = {(i, i + 1) for i in range(1, 12)} | {(1, 12)} | {(i, 50) for i in (1, 4, 7)} | {(i, 51) for i in (2, 9)}
    asked = [(a, b) for a in range(1, 13) for b in range(a + 1, 13)] + [(3, 50), (50, 51)]
    for n in (1, 2, 63):
        rows = friend_distances(spark.createDataFrame(sorted(friends), "user_a long, user_b long"),
                                spark.createDataFrame(asked, "user_a long, user_b long"), n).collect()
        assert len(rows) == len(asked)
        assert all(r.distance == searched(friends, r.user_a, r.user_b) for r in rows)


def test_a_search_keeps_no_row_per_user_and_request(spark, monkeypatch):
    # a hub with 3,000 friends in pairs: who asks about two of them needs no list of all
    friends = [(0, i) for i in range(1, 3001)] + [(i, i + 1) for i in range(1, 3001, 2)]
    asked = [(i, i + 1500) for i in range(1, 1501)]
    sizes, stored = [], distance.stored

    def counting(df):
        kept = stored(df)
        sizes.append(kept.count())
        return kept

    monkeypatch.setattr(distance, "stored", counting)
    rows = friend_distances(spark.createDataFrame(friends, "user_a long, user_b long"),
                            spark.createDataFrame(asked, "user_a long, user_b long"), 1).collect()
    assert {r.distance for r in rows} == {2} and max(sizes) <= 2 * len(friends)
