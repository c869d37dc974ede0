"""Rating prediction: ALS fit, hold-out metrics, a mean baseline, and top-N recommendations."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .factor_search import LAYER_MOVIES, best_unseen
from .topk import rank_within

TOLERANCE = 1.0
VALIDATION_SEED = 54321
ID_COLUMNS = ("user_id", "movie_id")
MAX_ID = 2**31 - 1
RATINGS_PER_BLOCK = 20_000_000


def short_ids(ratings: DataFrame) -> dict[str, DataFrame]:
    """For each id column with values beyond 32 bits: a table of its values and their ranks by value.

    ALS takes 32-bit ids only. Ranks keep the order of the ids, so ties between movies fall as before.
    """
    extent = ratings.agg(*[F.max(F.when(F.col(c).between(-MAX_ID, MAX_ID), 0).otherwise(1)).alias(c)
                           for c in ID_COLUMNS]).first()
    values = {c: ratings.select(c).distinct().withColumn("_all", F.lit(1)) for c in ID_COLUMNS if extent[c]}
    return {c: materialize(rank_within(ids, "_all", c, "_short").select(c, "_short"))
            for c, ids in values.items()}


def with_short_ids(ratings: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """``ratings`` with the ids that ``ids`` lists replaced by their ranks."""
    for column, ranks in ids.items():
        ratings = ratings.join(ranks, column).withColumn(column, F.col("_short")).drop("_short")
    return ratings


def with_own_ids(rows: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """Undo :func:`with_short_ids`."""
    for column, ranks in ids.items():
        rows = rows.withColumnRenamed(column, "_short").join(ranks, "_short").drop("_short")
    return rows


def fit_als(train: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.01,
            seed: int = 12345, blocks: int = 10) -> ALSModel:
    """Explicit-feedback ALS on (user_id, movie_id, rating); ids must fit in 32 bits.

    Users and movies are divided into ``blocks`` each, which are fitted at the same time. Every iteration
    sends a user's factors to each block with a movie that the user rated, and the other way round.
    """
    data = train.select(F.col("user_id").cast("int").alias("user"),
                        F.col("movie_id").cast("int").alias("item"), "rating")
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="user",
              itemCol="item", ratingCol="rating", coldStartStrategy="nan",
              implicitPrefs=False, nonnegative=False, numUserBlocks=blocks, numItemBlocks=blocks)
    return als.fit(data)


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``prediction``, unclipped; NaN where user or movie was not trained."""
    data = pairs.withColumn("user", F.col("user_id").cast("int")).withColumn(
        "item", F.col("movie_id").cast("int"))
    return model.transform(data).drop("user", "item")


def holdout_metrics(scored: DataFrame, prediction: str = "prediction",
                    scored_flag: str | None = None) -> DataFrame:
    """One row: n_test, n_scored, mse and accuracy (|error| <= 1) over the scored rows."""
    pred = F.col(prediction)
    is_scored = (~F.isnan(pred) & pred.isNotNull()) if scored_flag is None else F.col(scored_flag)
    err = F.col("rating") - pred
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(is_scored, 1)).alias("n_scored"),
        F.avg(F.when(is_scored, err * err)).alias("mse"),
        F.avg(F.when(is_scored, (F.abs(err) <= TOLERANCE).cast("double"))).alias("accuracy"))


def evaluate_recommender(split: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.01,
                         seed: int = 12345, blocks: int = 10) -> DataFrame:
    """Fit ALS on the training rows and score every test row once; ids may take 64 bits."""
    ids = short_ids(split)
    if ids:
        split = materialize(with_short_ids(split, ids))
    train = split.where(F.col("is_train"))
    test = split.where(~F.col("is_train"))
    model = fit_als(train, rank, max_iter, reg, seed, blocks)
    return holdout_metrics(predict(model, test.select("user_id", "movie_id", "rating")))


def few_blocks(n_ratings: int) -> int:
    """The fewest blocks, two at least, that hold no more than ``RATINGS_PER_BLOCK`` ratings on average."""
    return max(2, -(-n_ratings // RATINGS_PER_BLOCK))


def tune(split: DataFrame, ranks: tuple[int, ...] = (5, 10, 20),
         regs: tuple[float, ...] = (0.01, 0.1, 0.3), parallelism: int = 6) -> DataFrame:
    """(rank, regularisation, n_scored, validation_mse, chosen, test_mse), one row per setting.

    A fifth of the training rows, picked by a hash of their ids, validates fits on the others. The
    setting with the least error there (ties: smaller rank, then regularisation) is fitted on all
    training rows and scored once on the test rows.

    Up to ``parallelism`` fits run at the same time. That keeps the executors busy with few blocks a fit,
    so that the factors, by far the most of what is shuffled, are sent to few places.
    """
    digest = F.md5(F.concat_ws(":", "user_id", "movie_id", F.lit(VALIDATION_SEED)).cast("binary"))
    split = split.withColumn("_fits", digest >= "3333")
    ids = short_ids(split)  # once for all settings
    if ids:
        split = materialize(with_short_ids(split, ids))
    train = split.where("is_train").withColumn("is_train", F.col("_fits"))
    in_order = ("user_id", "movie_id")  # every fit shuffles the ratings; in order, they compress better
    train = materialize(train.repartitionByRange(*in_order).sortWithinPartitions(*in_order))
    n_train, n_fitted = train.agg(F.count(F.lit(1)), F.count_if("is_train")).first()

    def validated(setting: tuple[int, float]) -> tuple[int, float, int, float | None]:
        rank, reg = setting
        found = evaluate_recommender(train, rank, reg=reg, blocks=few_blocks(n_fitted)).first()
        return rank, reg, found.n_scored, found.mse

    settings = [(rank, reg) for rank in ranks for reg in regs]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = [*pool.map(validated, settings[::-1])][::-1]  # the last ranks, the largest, take longest
    scored = [r for r in rows if r[3] is not None]
    best = min(scored, key=lambda r: (r[3], r[0], r[1])) if scored else None
    test = (evaluate_recommender(split, best[0], reg=best[1], blocks=few_blocks(n_train)).first().mse
            if best else None)
    return split.sparkSession.createDataFrame(
        [(*r, r is best, test if r is best else None) for r in rows],
        "rank int, regularisation double, n_scored bigint, validation_mse double, chosen boolean, "
        "test_mse double")


def baseline_metrics(split: DataFrame) -> DataFrame:
    """Predict the training mean for every test row; scored rows as for the ALS evaluation."""
    train = split.where(F.col("is_train"))
    test = split.where(~F.col("is_train"))
    mean = train.agg(F.avg("rating")).scalar()
    users = train.select("user_id").distinct().withColumn("_u", F.lit(True))
    items = train.select("movie_id").distinct().withColumn("_i", F.lit(True))
    flagged = (test.join(users, "user_id", "left").join(items, "movie_id", "left")
               .withColumn("_scored", F.col("_u").isNotNull() & F.col("_i").isNotNull())
               .withColumn("mean_rating", mean))
    metrics = holdout_metrics(flagged, prediction="mean_rating", scored_flag="_scored")
    return metrics.select("n_test", "n_scored", F.lit(mean).alias("mean_rating"), "mse", "accuracy")


def recommend_movies(current: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, movie_id, predicted_rating, rank): each rater's k best unseen movies; ids may take 64 bits."""
    ids = short_ids(current)
    ratings = materialize(with_short_ids(current, ids)) if ids else current
    best = with_own_ids(recommend_unseen(fit_als(ratings), ratings, k), ids)
    return best.select("user_id", "movie_id", "predicted_rating", "rank")


def recommend_unseen(model: ALSModel, current: DataFrame, k: int = 10,
                     layer_movies: int = LAYER_MOVIES) -> DataFrame:
    """Top-k movies per rater by predicted rating, excluding movies the rater has rated."""
    seen = current.select(F.col("user_id").cast("int").alias("user"),
                          F.col("movie_id").cast("int").alias("item"))
    best = best_unseen(model.userFactors.withColumnRenamed("id", "user"),
                       model.itemFactors.withColumnRenamed("id", "item"), seen, k, layer_movies)
    return best.select(F.col("user").cast("long").alias("user_id"),
                       F.col("item").cast("long").alias("movie_id"),
                       F.col("score").cast("double").alias("predicted_rating"), "rank")
