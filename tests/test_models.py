"""Fitted models checked on planted data: recovered clusters, held-out error, brute-force top-k."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import clustering as cl
from tessera.operators import factor_search as fs
from tessera.operators import ratings as rt
from tessera.operators import recommend as rc

DIM = 48


def _planted_vectors(n_clusters: int = 10, per_cluster: int = 12, seed: int = 7):
    """Rows (movie_id, features) around well-separated centres, and the planted label of each id.

    Ids are interleaved across clusters so that no cluster is a contiguous id range.
    """
    rng = np.random.default_rng(seed)
    centres = np.zeros((n_clusters, DIM))
    for c in range(n_clusters):
        centres[c, c * 4:(c + 1) * 4] = 40.0
    rows, label = [], {}
    for j in range(per_cluster):
        for c in range(n_clusters):
            movie_id = 1000 + j * n_clusters + c
            point = centres[c] + rng.normal(0.0, 0.5, DIM)
            rows.append((movie_id, [float(x) for x in point]))
            label[movie_id] = c
    return rows, label


def test_kmeans_recovers_planted_clusters_numbered_by_smallest_member(spark):
    rows, label = _planted_vectors()
    valid = spark.createDataFrame(rows, "movie_id long, features array<double>")
    model = cl.fit_clusters(valid, k=10, max_iter=20, seed=42)
    got = cl.assign_clusters(model, valid).toPandas()
    got["planted"] = got["movie_id"].map(label)
    # every planted group lands in exactly one cluster and no cluster mixes groups
    assert got.groupby("planted")["cluster"].nunique().eq(1).all()
    assert got.groupby("cluster")["planted"].nunique().eq(1).all()
    firsts = got.groupby("cluster")["movie_id"].min().sort_index()
    assert list(firsts.index) == list(range(10))
    assert firsts.is_monotonic_increasing


def test_cluster_showcase_members_and_sizes_match_brute_force(spark):
    rows, _ = _planted_vectors(n_clusters=3, per_cluster=9)
    valid = spark.createDataFrame(rows, "movie_id long, features array<double>")
    assigned = cl.assign_clusters(cl.fit_clusters(valid, k=3, seed=42), valid)
    ids = [r[0] for r in rows]
    # details for every other movie, one repeated, plus a movie that has no vector
    details = [(i, f"title {i}", "Drama") for i in ids[::2]] + [(ids[0], f"title {ids[0]}", "Drama"),
                                                                (1, "no vector", "Comedy")]
    movies = spark.createDataFrame(details, "movie_id long, title string, genres string")
    a = assigned.toPandas()
    with_details = a[a["movie_id"].isin({d[0] for d in details})]

    shown = cl.cluster_showcase(assigned, movies, per_cluster=5).toPandas()
    expected = (with_details.sort_values("movie_id").groupby("cluster").head(5)
                .sort_values(["cluster", "movie_id"]).reset_index(drop=True))
    assert (shown.sort_values(["cluster", "movie_id"])[["cluster", "movie_id"]]
            .reset_index(drop=True).equals(expected[["cluster", "movie_id"]]))

    members = cl.cluster_members(assigned).toPandas()
    for _, row in members.iterrows():
        assert list(row["members"]) == sorted(a.loc[a["cluster"] == row["cluster"], "movie_id"])

    sizes = cl.cluster_sizes(assigned, movies).toPandas().set_index("cluster")
    assert sizes["n_members"].to_dict() == a.groupby("cluster").size().to_dict()
    assert sizes["n_with_details"].to_dict() == with_details.groupby("cluster").size().to_dict()


def _planted_ratings(n_users: int = 80, n_items: int = 60, rank: int = 2, seed: int = 3):
    """Every (user, movie) rating of a planted rank-2 model, 3 plus an inner product."""
    rng = np.random.default_rng(seed)
    u = rng.normal(0.0, 0.8, (n_users, rank))
    v = rng.normal(0.0, 0.8, (n_items, rank))
    full = 3.0 + u @ v.T
    return [(int(i + 1), int(j + 1), float(full[i, j]), 1_000_000 + i * n_items + j)
            for i in range(n_users) for j in range(n_items)]


@pytest.fixture(scope="module")
def planted_split(spark):
    rows = _planted_ratings()
    current = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    return rt.split_ratings(current).cache()


def test_als_held_out_error_on_planted_low_rank_ratings(planted_split):
    m = rc.evaluate_recommender(planted_split).first()
    n_test = planted_split.where(~F.col("is_train")).count()
    assert m["n_test"] == n_test and m["n_scored"] == n_test
    assert m["mse"] < 0.05
    assert m["accuracy"] > 0.99
    baseline = rc.baseline_metrics(planted_split).first()
    assert baseline["n_test"] == n_test
    assert m["mse"] < baseline["mse"] / 10


@pytest.mark.parametrize("layer_movies", [1, 7, 4_096])
def test_recommendations_match_brute_force_over_fitted_factors(spark, layer_movies):
    # a sparse planted matrix, so every rater has unseen movies; rater 1 has rated almost all
    full = _planted_ratings(n_users=30, n_items=40)
    rows = [r for r in full if (r[0] * 7 + r[1] * 3) % 4 == 0 or (r[0] == 1 and r[1] > 3)]
    current = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    model = rc.fit_als(current)
    k = 5
    got = rc.recommend_unseen(model, current, k=k, layer_movies=layer_movies).toPandas()

    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    seen = {(r[0], r[1]) for r in rows}
    expected = []
    for user, uf in users.items():
        scores = [(-float(np.float32(uf @ vf)), item) for item, vf in items.items()
                  if (user, item) not in seen]
        for rank, (_, item) in enumerate(sorted(scores)[:k], start=1):
            expected.append((user, item, rank))
    exp = pd.DataFrame(expected, columns=["user_id", "movie_id", "rank"])
    # rank order among near-equal float32 scores may differ; compare the sets of movies per rater
    got_sets = got.groupby("user_id")["movie_id"].apply(frozenset).to_dict()
    exp_sets = exp.groupby("user_id")["movie_id"].apply(frozenset).to_dict()
    assert got_sets == exp_sets
    assert got.groupby("user_id")["rank"].apply(lambda s: sorted(s) == list(range(1, len(s) + 1))).all()
    assert not any((u, m) in seen for u, m in zip(got["user_id"], got["movie_id"]))
    ordered = got.sort_values(["user_id", "rank"])
    assert ordered.groupby("user_id")["predicted_rating"].apply(
        lambda s: s.is_monotonic_decreasing).all()


def test_search_by_factors_skips_layers_and_loses_no_movie(spark):
    random = np.random.default_rng(5)
    users, items = random.normal(1, 1, (40, 4)), random.normal(1, 1, (300, 4)) * random.exponential(1, (300, 1))
    items[7] = items[3]  # equal scores
    users, items = users.astype(np.float32), items.astype(np.float32)
    seen = {(u, i) for u in range(40) for i in range(300) if (u * i) % 5 == 1 or (u == 2 and i > 4)}
    table = lambda rows, name: spark.createDataFrame(
        [(i, row.tolist()) for i, row in enumerate(rows)], f"{name} int, features array<float>")
    raters, movies = table(users, "user"), table(items, "item")
    found = fs.best_unseen(raters, movies, spark.createDataFrame(list(seen), "user int, item int"), 6, 20)
    expected = set()
    for u in range(40):
        best = sorted((-float(users[u] @ items[i]), i) for i in range(300) if (u, i) not in seen)[:6]
        expected |= {(u, i, rank) for rank, (_, i) in enumerate(best, 1)}
    assert {(r.user, r.item, r.rank) for r in found.collect()} == expected

    layers = fs.in_layers(movies, 20)
    raters = raters.withColumn("part", F.lit(0))
    first = fs.best_in_layers(raters.withColumn("layer", F.lit(0)), layers,
                              spark.createDataFrame(list(seen), "user int, item int"), 6)
    assert 0 < fs.open_layers(raters, first, layers, 6).count() < 40 * 14 / 2


@pytest.mark.parametrize("users, movies", [(2**40, 3 * 2**33), (2**31, 0), (0, -2**35)])
def test_ids_beyond_32_bits_give_the_same_results(spark, users, movies):
    rows = [r for r in _planted_ratings(30, 40) if (r[0] * 7 + r[1] * 3) % 4]
    schema = "user_id long, movie_id long, rating double, ts long"
    small = spark.createDataFrame(rows, schema)
    large = spark.createDataFrame([(u + users, m + movies, *rest) for u, m, *rest in rows], schema)
    split = lambda df, u, m: df.withColumn("is_train", (F.col("user_id") - u + F.col("movie_id") - m) % 5 > 0)
    expected, found = (rc.evaluate_recommender(df).first()
                       for df in (split(small, 0, 0), split(large, users, movies)))
    assert found.n_scored == found.n_test == expected.n_test and found.mse == pytest.approx(expected.mse)

    best = {(r.user_id + users, r.movie_id + movies, r.rank) for r in rc.recommend_movies(small, 3).collect()}
    assert len(best) == 90
    assert {(r.user_id, r.movie_id, r.rank) for r in rc.recommend_movies(large, 3).collect()} == best
