"""Each rater's best unseen movies by fitted factors: an exact search that skips most of the movies.

A predicted rating is the product of two factor vectors, so it is at most the product of their lengths.
Movies are sorted by length and cut into layers of a fixed size. Every rater first meets the layer of the
longest movies; the ``k`` best ratings found there tell which other layers can still hold a better one.
Only those are searched, and no task ever holds more than one layer and a fixed number of raters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .topk import rank_within, take_per_group

LAYER_MOVIES = 4_096
TASK_RATERS = 5_000
SLACK = 1 + 1e-5  # predictions are 32-bit numbers and may be rounded up


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def in_layers(movies: DataFrame, size: int = LAYER_MOVIES) -> DataFrame:
    """(item, features, length, layer) of every movie; layer 0 holds the ``size`` longest vectors."""
    measured = movies.select("item", "features", _length("features").alias("length"), F.lit(1).alias("_all"))
    ordered = measured.withColumn("_order", F.struct((-F.col("length")).alias("length"), "item"))
    return materialize(rank_within(ordered, "_all", "_order", "_place").select(
        "item", "features", "length", F.floor((F.col("_place") - 1) / size).cast("int").alias("layer")))


def best_in_layers(asked: DataFrame, layers: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """(user, item, score): up to ``k`` best unseen movies for each (user, features, part, layer) of ``asked``."""
    def run(raters: pa.Table, movies: pa.Table) -> pa.Table:
        movies = movies.sort_by("item")
        ids = movies.column("item").to_numpy()
        vectors = _matrix(movies)
        found = []
        for at in range(0, raters.num_rows, 256):
            some = raters.slice(at, 256)
            for user, scores, rated in zip(some.column("user").to_pylist(), _matrix(some) @ vectors.T,
                                           some.column("rated")):
                if rated.is_valid:
                    scores[np.searchsorted(ids, rated.values.to_numpy())] = -np.inf
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                near = np.nonzero((scores >= least) & (scores > -np.inf))[0]
                best = near[np.argsort(-scores[near], kind="stable")[:k]]
                found.append((np.full(len(best), user), ids[best], scores[best]))
        users, items, scores = (np.concatenate(c) for c in zip(*found)) if found else ([], [], [])
        return pa.table({"user": pa.array(users, pa.int32()), "item": pa.array(items, pa.int32()),
                         "score": pa.array(scores, pa.float32())})

    rated = (seen.join(layers.select("item", "layer"), "item").groupBy("user", "layer")
             .agg(F.collect_list("item").alias("rated")))  # at most one layer's movies each
    groups = asked.select("layer", F.col("part").alias("for_part")).distinct()
    offered = layers.join(groups, "layer").select(F.col("layer").alias("of_layer"), "for_part", "item", "features")
    return (asked.join(rated, ["user", "layer"], "left").select("layer", "part", "user", "features", "rated")
            .groupBy("layer", "part").cogroup(offered.groupBy("of_layer", "for_part"))
            .applyInArrow(run, "user int, item int, score float"))


def _matrix(rows: pa.Table) -> np.ndarray:
    flat = rows.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float32, copy=False).reshape(rows.num_rows, -1)


def open_layers(raters: DataFrame, first: DataFrame, layers: DataFrame, k: int) -> DataFrame:
    """``raters`` once for each further layer that can hold a movie better than their ``k`` in ``first``."""
    reached = (first.groupBy("user").agg(F.min("score").alias("reached"), F.count(F.lit(1)).alias("n"))
               .where(F.col("n") == k).drop("n"))
    # at most 2^31 movies, so with layers of 4,096 this is below 10 MB
    longest = layers.where("layer > 0").groupBy("layer").agg(F.max("length").alias("longest"))
    can_hold = (F.col("longest") * F.col("length") * SLACK >= F.coalesce("reached", F.lit(float("-inf"))))
    return (raters.withColumn("length", _length("features")).join(reached, "user", "left")
            .join(F.broadcast(longest), can_hold).select("user", "features", "part", "layer"))


def best_unseen(raters: DataFrame, movies: DataFrame, seen: DataFrame, k: int,
                layer_movies: int = LAYER_MOVIES) -> DataFrame:
    """(user, item, score, rank): the ``k`` unseen movies with the highest products of factors.

    ``raters`` holds (user, features), ``movies`` (item, features) and ``seen`` (user, item). Equal scores
    go to the smaller item. A rater who has seen nearly all movies gets those that are left.
    """
    layers = in_layers(movies, layer_movies)
    parts = raters.count() // TASK_RATERS + 1
    raters = raters.withColumn("part", F.pmod(F.xxhash64("user"), F.lit(parts)).cast("int"))
    first = materialize(best_in_layers(raters.withColumn("layer", F.lit(0)), layers, seen, k))
    rest = best_in_layers(open_layers(raters, first, layers, k), layers, seen, k)
    return take_per_group(first.unionByName(rest), "user", [F.desc("score"), F.asc("item")], k, "rank")
