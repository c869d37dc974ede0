"""Movies that the same raters rate alike: an exact search for the most similar ones.

A movie is the vector of its ratings, and two movies are as similar as the angle between their vectors is
small. Comparing all pairs with a common rater would pair a popular movie with nearly every other one.
But few common raters cannot make up a long vector: with n raters and ratings up to R, a movie reaches at
most ``R * sqrt(n) / length`` in similarity to a longer one. So each movie only meets movies of a size
that could still enter its list:

1. Raters with few ratings show a part of each similarity cheaply. As ratings are positive, the whole is
   never less, so these parts give each movie a similarity that its list reaches in any case.
2. Movies are divided into levels by their number of raters. The bound above tells which levels can reach
   that similarity, and a movie only meets its raters' other ratings on those levels.

Pairs are by far the largest table. They never move between executors: each rating takes its rater's list of
other ratings to the task that holds the movie, and pairs are formed, summed and ranked there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, partition_count
from .topk import take_per_group

SMALL_RATER = 32            # raters with at most this many ratings give the first bound
TASK_PAIRS = 2_000_000      # pairs that a task sums up on average, at most: they fit in its memory
SLACK = 1 - 1e-9            # allows for rounding where squared similarities are compared


def _dot(pairs: DataFrame) -> DataFrame:
    """(movie_id, similar_id, dot, n_common, other_squares) over the common ratings in ``pairs``."""
    return pairs.groupBy("movie_id", "similar_id").agg(
        F.sum(F.col("rating") * F.col("other_rating")).alias("dot"), F.count(F.lit(1)).alias("n_common"),
        F.max("other_squares").alias("other_squares"))


def _most_similar(searching: DataFrame, raters: DataFrame, k: int) -> DataFrame:
    """The ``k`` best partners of each movie among its ``raters``' ratings on its ``open`` levels.

    ``square`` is the squared similarity times the movie's own squared length. For whole ratings both terms
    are whole numbers, so equal similarities compare as equal.
    """
    n_pairs = raters.agg(F.sum(F.size("rated").cast("long") * F.size("rated"))).first()[0] or 0
    tasks = max(partition_count(raters.sparkSession), -(-n_pairs // TASK_PAIRS))
    others = F.filter("rated", lambda other: F.array_contains("open", other["level"])
                      & (other["movie_id"] != F.col("movie_id")))
    lists = (searching.join(raters, "user_id").select("movie_id", "rating", others.alias("others"))
             .select("movie_id", "rating", F.col("others.movie_id").alias("similar_id"),
                     F.col("others.rating").alias("other_rating"), F.col("others.squares").alias("other_squares"))
             .repartition(tasks, "movie_id"))
    pairs = lists.select("movie_id", "rating", F.inline(F.arrays_zip("similar_id", "other_rating", "other_squares")))
    squared = _dot(pairs).withColumn("square", F.col("dot") * F.col("dot") / F.col("other_squares"))
    return take_per_group(squared, "movie_id", [F.desc("square"), F.asc("similar_id")], k, "rank")


def similar_movies(current: DataFrame, k: int = 10, small: int = SMALL_RATER) -> DataFrame:
    """(movie_id, rank, similar_id, similarity, n_common): the ``k`` most similar movies of each movie.

    ``current`` holds one positive rating per rater and movie. Similarity is the cosine of the rating
    vectors, unrated being 0; only movies with a common rater count. Ties go to the smaller id.
    """
    ratings = materialize(current.where("rating > 0").select("user_id", "movie_id", "rating"))
    movies = materialize(
        ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.max("rating").alias("highest"),
                                        F.sum(F.col("rating") * F.col("rating")).alias("squares"))
        .withColumn("level", F.floor(F.log2("n")).cast("int")))
    # at most 64 levels, since counts are 64-bit numbers
    levels = movies.groupBy("level").agg(F.max("n").alias("n"), F.min("squares").alias("squares"),
                                         F.max("highest").alias("highest")).collect()
    raters = materialize(ratings.where("user_id IS NOT NULL")
                         .join(movies.select("movie_id", "level", "squares"), "movie_id").groupBy("user_id")
                         .agg(F.collect_list(F.struct("movie_id", "rating", "squares", "level")).alias("rated")))
    every = F.array(*(F.lit(level.level) for level in levels)).cast("array<int>")
    part = _most_similar(ratings.withColumn("open", every), raters.where(F.size("rated") <= small), k)
    reached = (part.groupBy("movie_id").agg(F.min("square").alias("reached"), F.count(F.lit(1)).alias("n"))
               .where(F.col("n") == k).drop("n"))
    known = (movies.join(reached, "movie_id", "left")
             .withColumn("least", F.coalesce("reached", F.lit(0.0)) * SLACK))
    # dot^2 <= n * highest^2 * squares, with the count and highest rating of one movie and the squares of
    # the other; the squared similarity is dot^2 over both movies' squares
    open_levels = F.array_compact(F.array(*(
        F.when((F.col("least") * level.squares <= F.col("squares") * F.col("n") * level.highest ** 2)
               & (F.col("least") <= level.n * F.col("highest") * F.col("highest")),
               F.lit(level.level)) for level in levels))) if levels else every
    searching = ratings.join(known.select("movie_id", open_levels.alias("open")), "movie_id")
    best = _most_similar(searching, raters, k)
    length = F.sqrt(F.col("squares") * F.col("other_squares"))
    return best.join(movies.select("movie_id", "squares"), "movie_id").select(
        "movie_id", "rank", "similar_id", (F.col("dot") / length).alias("similarity"), "n_common")
