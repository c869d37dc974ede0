"""Deterministic hashing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_split_flag(user: Column, item: Column, seed: int, threshold: str = "9999") -> Column:
    """True when md5('<user>:<item>:<seed>') sorts below ``threshold`` as text.

    The flag depends only on the ids and the seed, never on row order or partitioning, so a
    split made this way is repeatable on any cluster. With the default threshold about 60% of
    keys are flagged (0x9999 / 0x10000).
    """
    key = F.concat_ws(":", user.cast("string"), item.cast("string"), F.lit(str(seed)))
    return F.md5(key) < F.lit(threshold)
