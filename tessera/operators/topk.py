"""Top-k selection with a rank column.

``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every task keeps only its own k best
rows and a single task merges k x (number of tasks) rows, so no full sort or shuffle of the
input happens. The rank is numbered over those k rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_base


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``; with a 1-based ``rank_col`` when given.

    ``order`` must be a total order (end it with the key) for the result to be determined.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # The window runs over at most k rows, in one partition by construction.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def take_per_group(df: DataFrame, key: str, order: Sequence[Column], n: int,
                   rank_col: str | None = None) -> DataFrame:
    """Up to ``n`` rows per ``key`` in ``order``, with their 1-based rank when ``rank_col`` is given.

    Spark plans the ``row_number() <= n`` filter with a partial WindowGroupLimit before the
    shuffle, so a large group sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(key).orderBy(*order)
    top = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    if rank_col is None:
        return top.drop("_rn")
    return top.withColumn(rank_col, F.col("_rn").cast("int")).drop("_rn")


def rank_within(df: DataFrame, key: str, order: str, rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """``df`` with the 1-based position of each row within its ``key`` by ``order``.

    ``order`` must be unique within a key. Rows are range-partitioned on (key, order) and
    sorted inside each partition, so a key holding a large share of all rows is spread over
    many tasks instead of gathered into one, as a window over the key would do. Inside a
    partition ``monotonically_increasing_id`` numbers rows consecutively (partition number in
    the upper bits); a small table of per-(partition, key) counts turns these numbers into
    positions within the key. The numbered rows are checkpointed to the shared checkpoint
    folder so that every later use, and any retried task, sees the same numbering.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_base(spark)
    laid = (df.repartitionByRange(n, key, order).sortWithinPartitions(key, order)
            .withColumn("_id", F.monotonically_increasing_id())
            .withColumn("_part", F.shiftright("_id", 33))
            .checkpoint())
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = (laid.groupBy("_part", key)
             .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    return (laid.join(spans.select("_part", key, "_first", "_before"), ["_part", key])
            .withColumn(rank_col, (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("long"))
            .drop("_id", "_part", "_first", "_before"))
