"""Named jobs: typed parameters, escaped text, sorted pairs, and no overwriting."""

from __future__ import annotations

from pathlib import Path

import pytest

from tessera import jobs
from tessera.sources.text import read_key_values, write_lines


def test_text_with_tabs_and_line_breaks_comes_back(spark, scratch):
    # Made-up texts with every character that is escaped.
    texts = {"a": "one\ntwo\tthree", "b": "back\\slash \\n \\\\t\r", "c": "", "d\te": "\\"}
    write_lines(spark.createDataFrame(list(texts.items()), "key string, value string"), f"{scratch}/o")
    assert {r.key: r.value for r in read_key_values(spark, f"{scratch}/o").collect()} == texts


def test_pairs_are_written_in_order(spark, data_root, scratch):
    jobs.run_batch(spark, "mutual_friends", str(data_root / "sf0.001"), f"{scratch}/out")
    files = sorted(Path(scratch, "out").glob("part-*"))
    pairs = [tuple(map(int, line.split("\t")[0].split(","))) for f in files
             for line in f.read_text().splitlines()]
    assert pairs and pairs == sorted(pairs)


@pytest.mark.parametrize("job", ["reviews_validated", "top_friend_pairs", "friend_edges"])
def test_an_existing_folder_stays_as_it_is(spark, data_root, scratch, job):
    with pytest.raises(FileExistsError):
        jobs.run_batch(spark, job, str(data_root / "sf0.001"), scratch)
    assert not list(Path(scratch).iterdir())
