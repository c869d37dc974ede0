"""Current ratings are the same whether raw ratings arrive at once or in batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.ratings import latest_ratings, merge_ratings
from tessera.sources.tables import read_table


def test_merging_batches_equals_one_pass(spark, data_root):
    raw = read_table(spark, str(data_root / "odd"), "ratings")
    part = F.pmod(F.xxhash64("ts", "rating"), F.lit(3))
    current = latest_ratings(raw.where(part == 2))
    for number in (0, 1):
        current = merge_ratings(current, raw.where(part == number))
    assert sorted(current.collect()) == sorted(latest_ratings(raw).collect())
