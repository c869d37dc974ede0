"""Movie-rating operators: current ratings, the repeatable split, and per-rater and per-movie stats.

Raw ratings may rate a (user, movie) pair again later, or repeat a row exactly. The current
rating of a pair is its row with the largest ts, and among those the largest rating; the rule
is associative, so it gives the same rows in any order or when batches are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import md5_split_flag
from .topk import top_k

SPLIT_SEED = 12345
DAY = 86_400


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user_id, movie_id); rows with a null rating are ignored.

    ``max(struct(ts, rating))`` is a partial aggregate, and the key (user, movie) spreads a
    popular movie's ratings over all tasks.
    """
    latest = (ratings.where(F.col("rating").isNotNull())
              .groupBy("user_id", "movie_id")
              .agg(F.max(F.struct("ts", "rating")).alias("_last")))
    return latest.select("user_id", "movie_id", F.col("_last.rating").alias("rating"),
                         F.col("_last.ts").alias("ts"))


def merge_ratings(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw ratings into a table of current ratings by the same rule."""
    cols = ["user_id", "movie_id", "rating", "ts"]
    return latest_ratings(current.select(*cols).unionByName(batch.select(*cols)))


def split_ratings(current: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Current ratings with ``is_train``, a hash of (user, movie, seed): about 60% train."""
    return current.select("user_id", "movie_id", "rating",
                          md5_split_flag(F.col("user_id"), F.col("movie_id"), seed).alias("is_train"))


def ratings_with_history(ratings: DataFrame) -> DataFrame:
    """Every rating with ``n_before`` and ``avg_before``: the movie's current ratings just before it.

    One row per (user_id, movie_id, ts), with the largest rating given then; null ratings are ignored. A
    rater's newer rating replaces the older one, so each row changes the movie's count and sum by its
    difference to the rater's last one. The state before a second is the sum of all earlier changes. They are
    summed per second and per day first, so a popular movie's history is a window over its days and, for each
    day, one over its seconds, and never one over all its ratings.
    """
    given = ratings.where("rating IS NOT NULL").groupBy("user_id", "movie_id", "ts").agg(F.max("rating").alias("rating"))
    last = F.lag("rating").over(Window.partitionBy("user_id", "movie_id").orderBy("ts"))
    changes = (given.withColumn("last", last).groupBy("movie_id", F.floor(F.col("ts") / DAY).alias("day"), "ts")
               .agg(F.count(F.when(F.col("last").isNull(), 1)).alias("n"),
                    F.sum(F.col("rating") - F.coalesce("last", F.lit(0.0))).alias("sum")))

    def earlier(rows: DataFrame, keys: list[str], order: str, name: str) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns({f"{name}_{c}": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("n", "sum")})

    days = changes.groupBy("movie_id", "day").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    days = earlier(days, ["movie_id"], "day", "days").drop("n", "sum")
    state = (earlier(changes, ["movie_id", "day"], "ts", "seconds").join(days, ["movie_id", "day"])
             .select("movie_id", "ts", (F.col("days_n") + F.col("seconds_n")).alias("n_before"),
                     (F.col("days_sum") + F.col("seconds_sum")).alias("sum_before")))
    return given.join(state, ["movie_id", "ts"]).select(
        "user_id", "movie_id", "ts", "rating", "n_before",
        F.when(F.col("n_before") > 0, F.col("sum_before") / F.col("n_before")).alias("avg_before"))


def rater_stats(current: DataFrame) -> DataFrame:
    """Per rater: movies rated, mean rating, first and last rating time."""
    return current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def dedupe_movies(movies: DataFrame) -> DataFrame:
    """One row per movie_id (repeats are exact copies)."""
    return movies.dropDuplicates(["movie_id"])


def movie_stats(current: DataFrame) -> DataFrame:
    """Per rated movie: number of raters and mean rating."""
    return current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                           F.avg("rating").alias("avg_rating"))


def movie_rating_stats(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: details (null without a movies row), raters and mean rating."""
    return (movie_stats(current).join(dedupe_movies(movies), "movie_id", "left")
            .select("movie_id", "title", "genres", "n_ratings", "avg_rating"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre) for every distinct, non-empty genre of the ``|``-separated list."""
    genres = F.array_distinct(F.filter(F.transform(F.split("genres", r"\|"), F.trim),
                                       lambda g: g != ""))
    return dedupe_movies(movies).select("movie_id", F.explode(genres).alias("genre"))


def genre_rating_stats(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: movies listing it, their current ratings and the mean of those.

    Ratings are first reduced to one (count, sum) row per movie by partial aggregation, so a
    popular movie never travels as ratings; the genre join then runs on one row per movie and
    genre. A genre whose movies are all unrated has ``n_ratings`` 0 and a null mean.
    """
    per_movie = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"),
                                                F.sum("rating").alias("_sum"))
    joined = movie_genres(movies).join(per_movie, "movie_id", "left")
    return (joined.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n_movies"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_ratings"),
                 (F.sum("_sum") / F.sum("_n")).alias("avg_rating")))


def most_rated_movies(current: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k movies with details rated by the most raters, ties by smaller id."""
    joined = movie_stats(current).join(dedupe_movies(movies), "movie_id")
    top = top_k(joined, [F.desc("n_ratings"), F.asc("movie_id")], k)
    return top.select("rank", "movie_id", "title", "genres", "n_ratings")


def top_rated_movies(current: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k movies with details with the highest mean rating, ties by smaller id."""
    joined = movie_stats(current).join(dedupe_movies(movies), "movie_id")
    top = top_k(joined, [F.desc("avg_rating"), F.asc("movie_id")], k)
    return top.select("rank", "movie_id", "title", "genres", "avg_rating", "n_ratings")
