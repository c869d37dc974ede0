"""A table of everyone's current movie ratings, kept up to date while ratings arrive in any order.

Spark keeps one value per rater and movie in its state store: the largest (time, rating). That rule gives the
same result in any order, so late, repeated and superseded ratings need no care. Each micro-batch writes the
keys that it touched into a folder of its own; the table is the newest row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.ratings import latest_ratings
from .posts import BATCH_INTERVAL, read_stream, trigger


def current_ratings_job(spark: SparkSession, ratings_path: str, out: str, checkpoint: str, *,
                        available_now: bool = False, interval: str = BATCH_INTERVAL,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the current ratings in ``out`` up to date as ratings stream in."""
    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    current = latest_ratings(read_stream(spark, "ratings", ratings_path, max_files_per_trigger))
    return (current.writeStream.foreachBatch(write_batch).outputMode("update")
            .option("checkpointLocation", checkpoint).queryName("current_ratings")
            .trigger(**trigger(available_now, interval)).start())


def read_current_ratings(spark: SparkSession, out: str) -> DataFrame:
    """The current ratings kept in ``out`` by ``current_ratings_job``."""
    return latest_ratings(spark.read.parquet(out))
