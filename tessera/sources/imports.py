"""Import raw text files as typed tables and set malformed lines aside.

A folder holds one text file or folder ``<table>.txt`` per table, one line per row:

* ``friend_lists``: the user, a tab, and their friends joined by commas
* ``profiles``: eight fields joined by commas; what follows them is ignored
* ``businesses``, ``reviews``, ``movies``, ``ratings``: exactly the table's fields, joined by ``::``
* ``movie_vectors``: the movie, then every value after one blank

A line is malformed if it has the wrong number of fields or if an id, rating, time or vector value is missing
or no number. Unlike the readers of :mod:`tessera.sources.text`, which fail on such a line or drop it, an import
keeps it, unchanged and with the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import SCHEMAS, table_path

PROFILE_FIELDS = 8
TABLES = ("friend_lists", "profiles", "businesses", "reviews", "movies", "ratings", "movie_vectors")


def _numbers(texts: Column, kind: str) -> tuple[Column, Column]:
    """A list of texts as numbers, and whether one of them is none."""
    numbers = F.transform(texts, lambda x: x.try_cast(kind))
    return numbers, F.exists(numbers, lambda x: x.isNull())


def _delimited(name: str) -> tuple[list[Column], Column]:
    fields = SCHEMAS[name].fields[:PROFILE_FIELDS]
    parts = F.split("value", "," if name == "profiles" else "::", -1)
    right = F.size(parts) >= len(fields) if name == "profiles" else F.size(parts) == len(fields)
    reason = F.when(~right, F.concat(F.size(parts), F.lit(f" fields instead of {len(fields)}")))
    columns = []
    for i, field in enumerate(fields):
        column = F.get(parts, i)
        if field.dataType != T.StringType():
            column = column.try_cast(field.dataType)
            reason = reason.when(column.isNull(), f"no number in {field.name}")
        columns.append(column.alias(field.name))
    return columns, reason


def parse_lines(lines: DataFrame, name: str) -> DataFrame:
    """The columns of table ``name`` from each line ``value``, and ``reason``, null if the line is sound."""
    if name == "friend_lists":
        parts = F.split("value", "\t", 2)
        listed = F.coalesce(F.get(parts, 1), F.lit(""))
        friends, bad = _numbers(F.filter(F.split(listed, ",", -1), lambda x: x != ""), "bigint")
        first, rest = F.get(parts, 0), friends.alias("friends")
    elif name == "movie_vectors":
        parts = F.split("value", " ", -1)
        values, bad = _numbers(F.slice(parts, 2, F.size(parts)), "double")
        first, rest = F.get(parts, 0), values.alias("features")
    else:
        columns, reason = _delimited(name)
        return lines.select("value", *columns, reason.alias("reason"))
    key = SCHEMAS[name].names[0]
    number = first.try_cast("bigint")
    reason = F.when(number.isNull(), f"no number in {key}").when(bad, f"no number in {SCHEMAS[name].names[1]}")
    return lines.select("value", number.alias(key), rest, reason.alias("reason"))


def import_text_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write each table of ``folder`` to ``out``, and malformed lines to ``out/rejected``.

    Returns (table, n_lines, n_accepted, n_rejected), counted in what was written. Nothing is overwritten.
    """
    counts = []
    for name in TABLES:
        parsed = parse_lines(spark.read.text(f"{folder.rstrip('/')}/{name}.txt"), name)
        written = {"n_accepted": (parsed.where("reason IS NULL").drop("value", "reason"), table_path(out, name)),
                   "n_rejected": (parsed.where("reason IS NOT NULL").select("value", "reason"),
                                  table_path(f"{out.rstrip('/')}/rejected", name))}
        for kind, (rows, path) in written.items():
            rows.write.mode("errorifexists").parquet(path)
            counts.append(spark.read.schema(rows.schema).parquet(path).agg(F.count(F.lit(1)).alias("n"))
                          .select(F.lit(name).alias("table"), F.lit(kind).alias("kind"), "n"))
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n"))).alias(kind)
    return (reduce(DataFrame.unionAll, counts).groupBy("table")
            .agg(F.sum("n").alias("n_lines"), of("n_accepted"), of("n_rejected")))
