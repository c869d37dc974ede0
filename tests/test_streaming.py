"""Streams over several micro-batches and a restart give the batch result, whatever the order of arrival."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tessera.plans import movies
from tessera.sources.tables import read_table
from tessera.streaming import posts as stream
from tessera.streaming import ratings as rating_stream

FILES = 8


@pytest.fixture()
def arriving(spark, data_root, scratch):
    """Delivers a range of the posts' files, in table order; some first arrive days late."""
    rows = pq.read_table(data_root / "odd" / "posts.parquet")
    folder = Path(scratch) / "arriving"
    folder.mkdir()

    def deliver(first: int, last: int) -> str:
        size = -(-rows.num_rows // FILES)
        for i in range(first, last):
            pq.write_table(rows.slice(i * size, size), folder / f"part-{i}.parquet")
        return str(folder)

    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield deliver
    spark.conf.set("spark.sql.shuffle.partitions", partitions)


def _run(job, *args):
    query = job(*args, available_now=True, max_files_per_trigger=1)
    query.awaitTermination()
    assert query.exception() is None
    return query


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_keyword_stream_can_print_batches(spark, data_root, scratch, arriving, capsys):
    lexicon = read_table(spark, str(data_root / "odd"), "lexicon")
    _run(stream.keyword_sentiment_job, spark, arriving(0, 2), lexicon, None, f"{scratch}/state", "tea")
    assert "sentiment" in capsys.readouterr().out


@pytest.mark.parametrize("newest_first", [False, True])
def test_current_ratings_do_not_depend_on_arrival(spark, data_root, scratch, newest_first):
    folder, out, source = str(data_root / "odd"), f"{scratch}/out", Path(scratch) / "arriving"
    rows = pq.read_table(data_root / "odd" / "ratings.parquet")
    rows = rows.sort_by([("ts", "descending" if newest_first else "ascending")])
    source.mkdir()
    for i in range(4):
        size = -(-rows.num_rows // 4)
        pq.write_table(rows.slice(i * size, size), source / f"part-{i}.parquet")
        if i % 2:
            _run(rating_stream.current_ratings_job, spark, str(source), out, f"{scratch}/state")
    assert _rows(rating_stream.read_current_ratings(spark, out)) == _rows(movies.latest_ratings(spark, folder))
