"""Text layouts: round trips through the writer and readers, and bad-line handling."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tessera import jobs
from tessera.sources import text


def _lines(folder: str) -> list[str]:
    return sorted(line for f in Path(folder).glob("part-*") for line in f.read_text().splitlines())


def _write(tmp: str, name: str, lines: list[str]) -> str:
    path = Path(tmp) / name
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_adjacency_round_trip(spark, scratch):
    rows = [(1, [2, 9, 10]), (2, [1, 9, 9]), (11, []), (12, None)]
    df = spark.createDataFrame(rows, "user_id long, friends array<long>")
    out = f"{scratch}/adj"
    text.write_lines(df, out)
    assert _lines(out) == ["1\t2,9,10", "11\t", "12\t", "2\t1,9,9"]
    back = {r.user_id: r.friends for r in text.read_adjacency(spark, out).collect()}
    assert back == {1: [2, 9, 10], 2: [1, 9, 9], 11: [], 12: []}


def test_adjacency_line_without_tab_is_friendless(spark, scratch):
    path = _write(scratch, "adj.txt", ["1\t2,9", "12", "9\t1, 2 ,"])
    got = {r.user_id: r.friends for r in text.read_adjacency(spark, path).collect()}
    assert got == {1: [2, 9], 12: [], 9: [1, 2]}


def test_bad_lines_fail_or_drop(spark, scratch):
    path = _write(scratch, "ratings.txt", ["1::7::4::1000000000", "1::x::4::5", "2::7::5", "3::8::2::9::1"])
    kept = text.read_ratings(spark, path, on_bad=text.DROP).collect()
    assert [tuple(r) for r in kept] == [(1, 7, 4.0, 1000000000)]
    with pytest.raises((PySparkException, Py4JJavaError)):
        text.read_ratings(spark, path).collect()


def test_users_ignore_extra_fields_and_keep_text(spark, scratch):
    path = _write(scratch, "users.txt", ["1,Ada,Reed,5 Elm Street,Dover,Maine,04426,US,ignored",
                                         "2,Bo,,1 Main St,Lee,Ohio,,US"])
    got = [tuple(r) for r in text.read_users(spark, path).orderBy("user_id").collect()]
    assert got == [(1, "Ada", "Reed", "5 Elm Street", "Dover", "Maine", "04426", "US"),
                   (2, "Bo", "", "1 Main St", "Lee", "Ohio", "", "US")]


def test_double_colon_layouts(spark, scratch):
    biz = _write(scratch, "b.txt", ["b1::1 Oak StPalo Alto, CA::List(Food, Thai (New))"])
    assert [tuple(r) for r in text.read_business(spark, biz).collect()] == [
        ("b1", "1 Oak StPalo Alto, CA", "List(Food, Thai (New))")]
    rev = _write(scratch, "r.txt", ["r1::u1::b1::5.0", "r2::u2::b1:: 4 "])
    assert [tuple(r) for r in text.read_reviews(spark, rev).orderBy("review_id").collect()] == [
        ("r1", "u1", "b1", 5.0), ("r2", "u2", "b1", 4.0)]
    items = _write(scratch, "i.txt", ["7::Quiet Harbour (1999)::Drama|War"])
    assert [tuple(r) for r in text.read_items(spark, items).collect()] == [
        (7, "Quiet Harbour (1999)", "Drama|War")]


def test_item_vectors_and_key_values(spark, scratch):
    vec = _write(scratch, "v.txt", ["7 0 4 5 0", "8 1.5  2"])
    got = {r.movie_id: r.features for r in text.read_item_vectors(spark, vec).collect()}
    assert got == {7: [0.0, 4.0, 5.0, 0.0], 8: [1.5, 2.0]}
    kv = _write(scratch, "kv.txt", ["b1\t4.5\textra", "b2\t3"])
    assert sorted(tuple(r) for r in text.read_key_values(spark, kv).collect()) == [
        ("b1", "4.5\textra"), ("b2", "3")]


def test_key_columns_and_refusal_to_overwrite(spark, scratch):
    df = spark.createDataFrame([(1, 2, [9]), (10, 11, [])], "user_a long, user_b long, mutual array<long>")
    out = f"{scratch}/mf"
    text.write_lines(df, out, key_cols=["user_a", "user_b"])
    assert _lines(out) == ["1,2\t9", "10,11\t"]
    with pytest.raises((PySparkException, Py4JJavaError)):
        text.write_lines(df, out, key_cols=["user_a", "user_b"])


def test_named_job_writes_lines(spark, data_root, scratch):
    out = f"{scratch}/top"
    jobs.run_batch(spark, "most_reviewed_businesses", str(data_root / "sf0.001"), out, k=3)
    lines = _lines(out)
    assert len(lines) == 3 and all(len(line.split("\t")) == 5 for line in lines)
    with pytest.raises(FileExistsError):
        jobs.run_batch(spark, "most_reviewed_businesses", str(data_root / "sf0.001"), out, k=3)
