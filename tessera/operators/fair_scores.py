"""Score movies by their ratings, allowing for strict raters and for movies with few ratings.

A rating is explained as the overall mean, plus the movie's quality, plus the rater's generosity. The two sets
of numbers minimise the squared errors plus a pull towards zero, which keeps a movie with few ratings near the
mean. Their equations are linear. Raters are eliminated from them, and the movies' part is solved by conjugate
gradients: each round sends one number per movie to its raters and one back, as two joins with partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

PULL = 5.0          # weight of the squared qualities and generosities
PRECISION = 1e-11   # remaining share of the first error at which the scores are final
MAX_ROUNDS = 1000


def fair_movie_scores(current: DataFrame, pull: float = PULL, precision: float = PRECISION) -> DataFrame:
    """(movie_id, n_ratings, score) of every movie in ``current``, which has one rating per rater and movie.

    The score is the mean of all ratings plus the movie's quality, and may leave the range of ratings.
    """
    mean = current.agg(F.avg("rating")).first()[0]
    if mean is None:
        return current.select("movie_id", F.lit(0).cast("bigint").alias("n_ratings"), "rating").toDF(
            "movie_id", "n_ratings", "score").limit(0)
    raters = current.groupBy("user_id").agg(
        (1 / (F.count(F.lit(1)) + pull)).alias("weight"), F.sum(F.col("rating") - mean).alias("given"))
    ratings = materialize(current.join(raters, "user_id").select(
        "user_id", "movie_id", "weight",
        (F.col("rating") - mean - F.col("given") * F.col("weight")).alias("surprise")))

    def through_raters(movies: DataFrame) -> DataFrame:
        """What each movie gets back when every rater averages the steps of the movies they rated."""
        shares = (ratings.join(movies.select("movie_id", "step"), "movie_id").groupBy("user_id")
                  .agg(F.sum(F.col("step") * F.col("weight")).alias("share")))
        return ratings.join(shares, "user_id").groupBy("movie_id").agg(F.sum("share").alias("returned"))

    movies = materialize(
        ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("surprise").alias("error"))
        .withColumns({"size": F.col("n_ratings") + pull, "quality": F.lit(0.0)})
        .withColumn("step", F.col("error") / F.col("size")))
    left = F.sum(F.col("error") * F.col("error") / F.col("size"))
    first = remaining = movies.agg(left).first()[0]
    for _ in range(MAX_ROUNDS):
        if remaining <= precision ** 2 * first:
            return movies.select("movie_id", "n_ratings", (mean + F.col("quality")).alias("score"))
        moved = materialize(movies.join(through_raters(movies), "movie_id").withColumn(
            "change", F.col("size") * F.col("step") - F.col("returned")))
        length = remaining / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        moved = moved.withColumns({"quality": F.col("quality") + length * F.col("step"),
                                   "error": F.col("error") - length * F.col("change")})
        before, remaining = remaining, moved.agg(left).first()[0]
        step = F.col("error") / F.col("size") + remaining / before * F.col("step")
        movies = moved.withColumn("step", step).drop("returned", "change")
    raise RuntimeError(f"scores did not settle in {MAX_ROUNDS} rounds")
