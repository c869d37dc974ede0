"""Movies of very different size are only compared if they could be similar."""

from __future__ import annotations

from tessera.operators import similarity


def test_popular_movies_are_not_paired_with_every_small_one(spark, monkeypatch):
    # Made up: one movie that everybody rated, and forty groups of four movies with ten raters of their own.
    rows = [(u, 0, 3.0) for u in range(2_000)]
    rows += [(u, 4 * g + m + 1, float(1 + (u + m) % 5)) for g in range(40) for u in range(10 * g, 10 * g + 10)
             for m in range(4)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    compared, dot = [], similarity._dot

    def counting(pairs):
        compared.append(pairs.where("movie_id > 0 AND similar_id = 0").count())
        return dot(pairs)

    monkeypatch.setattr(similarity, "_dot", counting)
    found = {(r.movie_id, r.similar_id) for r in similarity.similar_movies(ratings, 3).collect()}
    assert {(m, x) for m, x in found if m} == {
        (4 * g + m, 4 * g + x) for g in range(40) for m in range(1, 5) for x in range(1, 5) if m != x}
    assert compared[-1] == 0


def test_pairs_of_movies_do_not_move(spark):
    rows = [(u, m, float(1 + (u * m) % 5)) for u in range(30) for m in range(40) if (u + m) % 3]
    found = similarity.similar_movies(spark.createDataFrame(rows, "user_id long, movie_id long, rating double"), 3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange" in line and "similar_id" in line.split("ENSURE")[0]]
    assert "similar_id" in plan and not moved and found.count() == 120


def test_no_ratings_and_lone_movies(spark):
    schema = "user_id long, movie_id long, rating double"
    assert similarity.similar_movies(spark.createDataFrame([], schema)).count() == 0
    assert similarity.similar_movies(spark.createDataFrame([(1, 1, 5.0), (2, 2, 4.0)], schema)).count() == 0
