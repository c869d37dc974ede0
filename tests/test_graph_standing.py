"""Influence, core numbers and communities against plain Python on small graphs, and their laws."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tessera.operators.communities import friend_communities
from tessera.operators.standing import core_numbers, influence
from tessera.session import kept_by, stored


def planted(seed: int) -> list[tuple[int, int]]:
    """Made-up friendships: four groups of twelve, a hub with friends in all of them, and a pair apart."""
    pick, pairs = random.Random(seed), {(100, 101)}
    for a, b in itertools.combinations(range(48), 2):
        if pick.random() < (0.5 if a // 12 == b // 12 else 0.02):
            pairs.add((a, b))
    return sorted(pairs | {(u, 60) for u in range(0, 48, 3)})


@pytest.fixture(scope="module")
def graph(spark):
    pairs = planted(3)
    return pairs, spark.createDataFrame(pairs, "user_a long, user_b long")


def test_influence_solves_the_walk(spark, graph):
    pairs, friends = graph
    users = sorted({u for p in pairs for u in p})
    links = np.zeros((len(users), len(users)))
    for a, b in pairs:
        links[users.index(a), users.index(b)] = links[users.index(b), users.index(a)] = 1
    n = len(users)
    expected = np.linalg.solve(np.eye(n) - 0.85 * links / links.sum(axis=0), np.full(n, 0.15 / n))
    found = {r.user_id: r.score for r in influence(friends).collect()}
    assert sorted(found) == users and sum(found.values()) == pytest.approx(1)
    assert [found[u] for u in users] == pytest.approx(expected.tolist(), rel=1e-5)


def test_core_numbers_equal_peeling(spark, graph):
    pairs, friends = graph
    near = {u: {a if b == u else b for a, b in pairs if u in (a, b)} for p in pairs for u in p}
    expected, core = {}, 0
    while near:
        user = min(near, key=lambda u: len(near[u]))
        core = max(core, len(near[user]))
        expected[user] = core
        for friend in near.pop(user):
            near[friend].discard(user)
    assert {r.user_id: r.core for r in core_numbers(friends).collect()} == expected


def test_communities_are_the_planted_groups(spark, graph):
    pairs, friends = graph
    found = {r.user_id: r.community for r in friend_communities(friends).collect()}
    assert sorted(found) == sorted({u for p in pairs for u in p})
    assert all(found[u] == 12 * (u // 12) for u in range(48))
    assert found[100] == found[101] == 100 and all(found[c] == c for c in found.values())


def test_graphs_without_friendships(spark, graph):
    nobody = graph[1].limit(0)
    assert influence(nobody).count() == core_numbers(nobody).count() == friend_communities(nobody).count() == 0


def test_repeated_joins_keep_true_sizes(spark, graph):
    size = lambda df: df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    table = other = graph[1]
    for _ in range(12):
        table = stored(table.join(other, ["user_a", "user_b"]))
        other = table
    assert table.count() == len(graph[0]) and size(table) < 1_000_000


def test_joins_on_a_kept_table_move_only_the_other(spark):
    kept = kept_by(spark.range(1000).selectExpr("id % 50 AS k", "id AS v"), "k")
    joined = kept.join(spark.range(50).withColumnRenamed("id", "k").hint("merge"), "k")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ENSURE_REQUIREMENTS") == 1 and joined.count() == 1000
    kept.unpersist()
