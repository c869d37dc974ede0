"""Structured Streaming jobs over posts that arrive as Parquet files.

Redelivered posts are exact copies of an earlier row. Streaming deduplication remembers every
``post_id``, so each post counts once, at its first delivery, however late that is. The state grows by
one id per post; the session's default settings keep it in RocksDB on the executors' disks instead of
their memory. A job that may forget old posts can set ``lateness``: state older than that is dropped,
and so is **every post that arrives later**.

Sentiment is computed per micro-batch by the same code as for a table, with the lexicon as it is at
that time. Each micro-batch writes a folder of its own in overwrite mode, so one that is repeated after
a failure replaces what it had written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import all_hashtags
from ..operators import sentiment as st
from ..operators.topk import take_per_group
from ..sources.tables import SCHEMAS

BATCH_INTERVAL = "5 seconds"
WINDOW = "1 hour"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_post_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts as a stream from ``path``."""
    return read_stream(spark, "posts", path, max_files_per_trigger)


def read_stream(spark: SparkSession, table: str, path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's rows as a stream from ``path``: a folder that receives Parquet files, or one file.

    A single file is watched through its folder with a file-name filter, since a file
    source lists folders.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def dedupe_post_stream(posts: DataFrame, lateness: str | None = None) -> DataFrame:
    """Each post once, at its first delivery (see the module notes on ``lateness``)."""
    if lateness is None:
        return posts.dropDuplicates(["post_id"])
    return posts.withWatermark("ts", lateness).dropDuplicates(["post_id", "ts"])


CONSOLE_ROWS = 10


def trigger(available_now: bool, interval: str) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": interval}


def _each_batch(posts: DataFrame, compute: Callable[[DataFrame], DataFrame], out: str | None,
                checkpoint: str, name: str, when: dict) -> StreamingQuery:
    """Apply ``compute`` to each micro-batch and keep its rows in ``out/batch_id=<number>``.

    With ``out=None`` the first ``CONSOLE_ROWS`` rows of every micro-batch are printed instead. The
    first batch is written even if it is empty, so the folder can always be read.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        if batch.count() or not batch_id:
            rows = compute(batch)
            if out is None:
                rows.show(CONSOLE_ROWS, truncate=False)
            else:
                rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        batch.unpersist()

    return (posts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .queryName(name).trigger(**when).start())


def posts_deduplicated_job(spark: SparkSession, posts_path: str, out: str, checkpoint: str, *,
                           available_now: bool = False, interval: str = BATCH_INTERVAL,
                           lateness: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each arriving post once to the Parquet folder ``out``."""
    posts = dedupe_post_stream(read_post_stream(spark, posts_path, max_files_per_trigger), lateness)
    return (posts.writeStream.outputMode("append").format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).queryName("posts_deduplicated")
            .trigger(**trigger(available_now, interval)).start())


def keyword_sentiment_job(spark: SparkSession, posts_path: str, lexicon: DataFrame, out: str | None,
                          checkpoint: str, keyword: str, *, available_now: bool = False,
                          interval: str = BATCH_INTERVAL, lateness: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Continuously add labelled posts mentioning ``keyword`` to the folder ``out``, or print them.

    Filters run before deduplication, so only qualifying posts take up state.
    """
    posts = st.qualifying(read_post_stream(spark, posts_path, max_files_per_trigger), st.ENGLISH,
                          keyword)
    return _each_batch(dedupe_post_stream(posts, lateness),
                       lambda batch: st.keyword_sentiment(batch, keyword, lexicon), out, checkpoint,
                       "keyword_sentiment", trigger(available_now, interval))


def read_keyword_table(spark: SparkSession, out: str) -> DataFrame:
    """The labelled posts kept in ``out`` by ``keyword_sentiment_job``."""
    return spark.read.parquet(out).drop("batch_id")


def hourly_sentiment_job(spark: SparkSession, posts_path: str, lexicon: DataFrame, out: str,
                         checkpoint: str, *, available_now: bool = False,
                         interval: str = BATCH_INTERVAL, lateness: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep hourly counts per country and sentiment in ``out`` up to date as posts stream in.

    Each micro-batch adds the counts of its new posts to the one-hour windows (UTC) that their ``ts``
    falls in; the table is the sum over all of them (``read_hourly_table``).
    """
    def count(batch: DataFrame) -> DataFrame:
        return (st.with_sentiment(batch, lexicon)
                .groupBy(F.window("ts", WINDOW).start.alias("window_start"), "country", "sentiment")
                .agg(F.count(F.lit(1)).alias("n_added")))

    posts = st.qualifying(read_post_stream(spark, posts_path, max_files_per_trigger), st.ENGLISH)
    return _each_batch(dedupe_post_stream(posts, lateness), count, out, checkpoint,
                       "hourly_sentiment", trigger(available_now, interval))


def read_hourly_table(spark: SparkSession, out: str) -> DataFrame:
    """The current hourly counts kept in ``out`` by ``hourly_sentiment_job``."""
    return (spark.read.parquet(out).groupBy("window_start", "country", "sentiment")
            .agg(F.sum("n_added").alias("n_posts")))


def trending_job(spark: SparkSession, posts_path: str, out: str, checkpoint: str, *,
                 available_now: bool = False, interval: str = BATCH_INTERVAL,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep hourly counts of posts per hashtag in ``out`` up to date as posts stream in.

    Sliding windows are added up from these hours when they are read, so a post is counted once and not
    once per window that it falls in.
    """
    def count(batch: DataFrame) -> DataFrame:
        return (batch.select(F.date_trunc("hour", "ts").alias("hour"), F.explode(all_hashtags("text")).alias("hashtag"))
                .groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("n_added")))

    posts = dedupe_post_stream(read_post_stream(spark, posts_path, max_files_per_trigger))
    return _each_batch(posts, count, out, checkpoint, "trending_hashtags", trigger(available_now, interval))


def read_trending(spark: SparkSession, out: str, k: int = 10, hours: int = 6) -> DataFrame:
    """(window_start, hashtag, n_posts_est): the ``k`` most used hashtags of each window of ``hours``.

    A window starts at every full hour. Counts are exact; ties go to the hashtag that sorts first.
    """
    starts = F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda h: F.col("hour") - F.make_dt_interval(hours=h))
    hourly = spark.read.parquet(out).groupBy("hour", "hashtag").agg(F.sum("n_added").alias("n"))
    windows = (hourly.select(F.explode(starts).alias("window_start"), "hashtag", "n")
               .groupBy("window_start", "hashtag").agg(F.sum("n").cast("double").alias("n_posts_est")))
    return take_per_group(windows, "window_start", [F.desc("n_posts_est"), F.asc("hashtag")], k)
