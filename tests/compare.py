"""Compare a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ["profiles", "friend_lists", "pair_requests", "businesses", "reviews", "movies",
          "movie_vectors", "ratings", "posts", "lexicon"]


def duck_rows(folder: Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, folder: Path, sql: str, float_tol: float = 1e-9) -> int:
    """Assert equal column names and equal multisets of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    left = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=repr)
    right = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=repr)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
    return len(left)
