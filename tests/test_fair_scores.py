"""Fair movie scores against a dense solution of the same equations, and their laws."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.operators.fair_scores import fair_movie_scores

SCHEMA = "user_id long, movie_id long, rating double"


def made_up_ratings() -> list[tuple[int, int, float]]:
    """A movie that everybody rated, one with a single rating, and raters with few and many ratings."""
    pick = random.Random(5)
    rows = {(u, 0): pick.randint(1, 5) for u in range(60)} | {(3, 2 ** 40): 5}
    rows |= {(u, m): pick.randint(1, 5) for u in range(60) for m in range(1, 15) if pick.random() < u / 60}
    return [(u, m, float(r)) for (u, m), r in rows.items()]


def scores(spark, rows) -> dict[int, tuple[int, float]]:
    return {r.movie_id: (r.n_ratings, r.score) for r in fair_movie_scores(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_scores_minimise_the_errors(spark):
    rows = made_up_ratings()
    movies, users = (sorted({r[i] for r in rows}) for i in (1, 0))
    design = np.zeros((len(rows), len(movies) + len(users)))
    for i, (user, movie, _) in enumerate(rows):
        design[i, movies.index(movie)] = design[i, len(movies) + users.index(user)] = 1
    given = np.array([r[2] for r in rows])
    solved = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (given - given.mean()))
    found = scores(spark, rows)
    assert sorted(found) == movies
    assert [found[m][1] for m in movies] == pytest.approx((given.mean() + solved[:len(movies)]).tolist(), abs=1e-9)
    assert [found[m][0] for m in movies] == [sum(r[1] == m for r in rows) for m in movies]


def test_one_more_star_everywhere_raises_every_score_by_one(spark):
    rows = made_up_ratings()[:200]
    before, after = scores(spark, rows), scores(spark, [(u, m, r + 1) for u, m, r in rows])
    assert {m: s + 1 for m, (_, s) in before.items()} == pytest.approx({m: s for m, (_, s) in after.items()})


def test_no_ratings_and_equal_ratings(spark):
    assert scores(spark, []) == {}
    assert scores(spark, [(1, 1, 4.0), (2, 1, 4.0), (2, 2, 4.0)]) == {1: (2, 4.0), 2: (1, 4.0)}
