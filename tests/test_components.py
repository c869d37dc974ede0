"""Connected components checked against a union-find over the same friend lists."""

from __future__ import annotations

import pandas as pd
import pytest

from tessera.operators import components as cc

SCHEMA = "user_id long, friends array<long>"


def _union_find_components(rows) -> dict[int, int]:
    """Size of each component, keyed by its smallest id, over every id seen in the rows."""
    parent: dict[int, int] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for user, friends in rows:
        find(user)
        for f in friends or []:
            if f is None:
                continue
            a, b = find(user), find(f)
            if a != b:
                parent[max(a, b)] = min(a, b)
    sizes: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    for group in members.values():
        sizes[min(group)] = len(group)
    return sizes


def _spark_components(df) -> dict[int, int]:
    return {r["component"]: r["n_members"] for r in cc.friend_components(df).collect()}


GRAPHS = {
    # A path listed from its far end: the worst case for passing labels along edges.
    "long_path": [(i, [i - 1]) for i in range(200, 0, -1)],
    # A hub friends with everyone, plus a separate triangle and a pair.
    "hub": [(0, list(range(1, 60)))] + [(100, [101, 102]), (101, [102]), (300, [301])],
    # Odd rows: self-listing, one-sided listing, null entries, null and empty lists,
    # repeated lines, a user alone, and ids far apart.
    "odd": [(5, [5]), (6, [7, None]), (7, None), (8, []), (6, [7, None]), (9, [10**12]),
            (10**12, [3]), (11, [12]), (12, [11]), (13, [14]), (14, [])],
    # Two interleaved combs, joined at one end.
    "combs": ([(i, [i + 2]) for i in range(0, 80, 2)] + [(i, [i + 2]) for i in range(1, 80, 2)]
              + [(79, [80])]),
}


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_components_match_union_find(spark, name):
    rows = GRAPHS[name]
    df = spark.createDataFrame(rows, SCHEMA)
    assert _spark_components(df) == _union_find_components(rows)


def test_membership_names_the_smallest_member(spark):
    rows = GRAPHS["odd"]
    got = {r["user_id"]: r["component"]
           for r in cc.component_membership(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {5: 5, 6: 6, 7: 6, 8: 8, 9: 3, 10**12: 3, 3: 3, 11: 11, 12: 11, 13: 13, 14: 13}


def test_round_limit_fails_instead_of_returning_partial_result(spark):
    df = spark.createDataFrame(GRAPHS["long_path"], SCHEMA)
    with pytest.raises(RuntimeError):
        cc.friend_components(df, max_rounds=1).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_of_test_tables(spark, data_root, scale):
    path = data_root / scale / "friend_lists.parquet"
    table = pd.read_parquet(path)
    rows = [(int(u), None if f is None else [None if x is None or pd.isna(x) else int(x) for x in f])
            for u, f in zip(table["user_id"], table["friends"])]
    df = spark.read.parquet(str(path))
    assert _spark_components(df) == _union_find_components(rows)
