"""Text files become typed tables; malformed lines are kept with a reason."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tessera import jobs
from tessera.sources.tables import read_table

# Made up; the second part of each table is malformed, with the reasons that it should get.
LINES = {
    "friend_lists": (["1\t2,3", "2\t", "3"], {"x\t1": "no number in user_id", "4\t1,b": "no number in friends"}),
    "profiles": (["1,Ada,Reed,5 Elm St,Dover,ME,04426,US", "2,,,,,,,,more"], {"3,Bo": "2 fields instead of 8"}),
    "businesses": (["b1::1 Oak St::List(Food)", "::::"], {"b2::a::b::c": "4 fields instead of 3", "": "1 fields instead of 3"}),
    "reviews": (["r1::u1::b1::five"], {"r2::u1::b1": "3 fields instead of 4"}),
    "movies": (["7::Quiet: Harbour::Drama"], {"7::Quiet:::: Harbour::Drama": "5 fields instead of 3"}),
    "ratings": (["1::7::4.5::1000"], {"1::7::::1000": "no number in rating", "1::7::4::": "no number in ts"}),
    "movie_vectors": (["7 0.0 4.5", "8"], {"9 1.0  2.0": "no number in features", "x 1": "no number in movie_id"}),
}


@pytest.fixture()
def imported(spark, scratch) -> str:
    folder = Path(scratch) / "texts"
    folder.mkdir()
    for name, (sound, malformed) in LINES.items():
        (folder / f"{name}.txt").write_text("".join(f"{line}\n" for line in [*sound, *malformed]))
    jobs.run_batch(spark, "import_text_files", str(folder), f"{scratch}/out")
    return f"{scratch}/out"


def test_sound_lines_become_typed_rows(spark, imported):
    rows = lambda name: sorted(tuple(r) for r in spark.read.parquet(f"{imported}/{name}.parquet").collect())
    assert rows("friend_lists") == [(1, [2, 3]), (2, []), (3, [])]
    assert rows("profiles") == [(1, "Ada", "Reed", "5 Elm St", "Dover", "ME", "04426", "US"), (2, *[""] * 7)]
    assert rows("businesses") == [("", "", ""), ("b1", "1 Oak St", "List(Food)")]
    assert rows("reviews") == [("r1", "u1", "b1", "five")]
    assert rows("movies") == [(7, "Quiet: Harbour", "Drama")]
    assert rows("ratings") == [(1, 7, 4.5, 1000)]
    assert rows("movie_vectors") == [(7, [0.0, 4.5]), (8, [])]
    assert read_table(spark, imported, "ratings").count() == 1


def test_malformed_lines_are_kept_with_their_reason(spark, imported):
    for name, (_, malformed) in LINES.items():
        found = spark.read.parquet(f"{imported}/rejected/{name}.parquet").collect()
        assert {r.value: r.reason for r in found} == malformed, name


def test_nothing_is_overwritten(spark, scratch, imported):
    with pytest.raises((FileExistsError, AnalysisException)):
        jobs.run_batch(spark, "import_text_files", f"{scratch}/texts", imported)
