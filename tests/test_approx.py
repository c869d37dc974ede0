"""Approximate and fitted-cost queries checked against exact answers computed from the tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tessera.plans import movies, reviews

SCALES = ["sf0.01", "odd"]


def _raw_reviews(folder) -> pd.DataFrame:
    return pd.read_parquet(folder / "reviews.parquet")


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_reviewers_within_ten_percent(spark, data_root, scale):
    folder = data_root / scale
    raw = _raw_reviews(folder)
    named = raw[raw["business_id"].notna()]
    exact = named.groupby("business_id")["user_id"].nunique()
    got = reviews.approx_distinct_reviewers(spark, str(folder)).toPandas().set_index("business_id")
    assert got.index.is_unique and set(got.index) == set(exact.index)
    est = got["n_reviewers_est"].reindex(exact.index)
    assert (est >= 1).all()
    assert ((est - exact).abs() <= 0.10 * exact).all()


@pytest.mark.parametrize("scale", SCALES)
def test_median_stars_meets_the_rank_bound(spark, data_root, scale):
    folder = data_root / scale
    valid = reviews.reviews_validated(spark, str(folder)).toPandas()
    got = reviews.approx_median_stars(spark, str(folder)).toPandas().set_index("business_id")
    stars = valid.groupby("business_id")["stars"].apply(np.asarray)
    assert got.index.is_unique and set(got.index) == set(stars.index)
    for business, values in stars.items():
        m = got.at[business, "median_stars"]
        n = len(values)
        assert m in set(values)
        assert (values < m).sum() <= 0.51 * n and (values > m).sum() <= 0.51 * n


@pytest.mark.parametrize("scale", SCALES)
def test_most_reviewed_estimates_cover_the_top_ten(spark, data_root, scale):
    folder = data_root / scale
    raw = _raw_reviews(folder)
    exact = raw[raw["business_id"].notna()].groupby("business_id")["review_id"].nunique()
    got = reviews.approx_most_reviewed_businesses(spark, str(folder)).toPandas()
    assert len(got) == min(10, len(exact)) and got["business_id"].is_unique
    c10 = exact.sort_values(ascending=False).iloc[min(10, len(exact)) - 1]
    chosen = exact.reindex(got["business_id"]).to_numpy()
    assert (np.abs(got["n_reviews_est"].to_numpy() - chosen) <= 0.01 * chosen).all()
    assert (chosen >= 0.99 * c10).all()
    assert set(exact[exact > 1.01 * c10].index) <= set(got["business_id"])


def _lloyd_cost(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 100) -> float:
    """Within-cluster squared error of one k-means++ seeded Lloyd fit, written out directly."""
    centres = [points[rng.integers(len(points))]]
    for _ in range(1, k):
        d2 = ((points[:, None, :] - np.array(centres)[None]) ** 2).sum(-1).min(1)
        centres.append(points[rng.choice(len(points), p=d2 / d2.sum())] if d2.sum() > 0
                       else points[rng.integers(len(points))])
    centres = np.array(centres)
    for _ in range(rounds):
        label = ((points[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
        moved = np.array([points[label == c].mean(0) if (label == c).any() else centres[c]
                          for c in range(k)])
        if np.allclose(moved, centres):
            break
        centres = moved
    label = ((points[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
    return float(((points - centres[label]) ** 2).sum())


def test_kmeans_costs_are_within_five_percent_of_the_best_of_five_fits(spark, data_root):
    folder = data_root / "sf0.01"
    valid = movies.movie_vectors_validated(spark, str(folder)).toPandas()
    points = np.array([np.asarray(v, dtype=float) for v in valid["features"]])
    got = movies.kmeans_cost_by_k(spark, str(folder)).toPandas().set_index("k")["cost"]
    assert list(got.index) == list(range(2, 21))
    rng = np.random.default_rng(0)
    for k in (2, 5, 10, 20):
        best = min(_lloyd_cost(points, k, rng) for _ in range(5))
        assert got[k] <= 1.05 * best
