"""Delimited text layouts: readers for raw input files and a writer for result lines.

Lines have no header, quoting or escaping. A reader splits each line on its separator,
keeps every field (trailing empty ones too), and parses typed fields with ``try_cast``.
A line is *bad* when it has too few fields, too many where the layout is exact, or a typed
field that does not parse. ``on_bad="fail"`` stops the job at the first bad line (checked
inside the tasks, with ``raise_error``, so nothing is collected); ``on_bad="drop"`` skips bad
lines. Everything stays in Spark expressions over ``spark.read.text``.

Layouts:

* adjacency    ``1<TAB>2,9,10``                         user_id, friends (a line without a tab is a friendless user)
* users        ``1,Ada,Reed,5 Elm St,Dover,ME,04426,US`` the first eight comma fields, later ones ignored
* business     ``b1::1 Oak StPalo Alto, CA::List(Food)``
* reviews      ``r1::u1::b1::5.0``
* ratings      ``1::7::4::1000000000``                  exactly four fields
* items        ``7::Quiet Harbour (1999)::Drama``
* item vectors ``7 0 4 5 0``                            an id, then the vector
* key values   ``key<TAB>value``                        the output of an earlier job
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAIL = "fail"
DROP = "drop"

USERS_FIELDS = [("user_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
                ("street", "string"), ("city", "string"), ("state", "string"), ("zip", "string"),
                ("country", "string")]
BUSINESS_FIELDS = [("business_id", "string"), ("address", "string"), ("categories", "string")]
REVIEW_FIELDS = [("review_id", "string"), ("user_id", "string"), ("business_id", "string"),
                 ("stars", "double")]
RATING_FIELDS = [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "double"), ("ts", "bigint")]
ITEM_FIELDS = [("movie_id", "bigint"), ("title", "string"), ("genres", "string")]


def _finish(lines: DataFrame, cols: list[Column], bad: Column, on_bad: str, what: str) -> DataFrame:
    if on_bad == DROP:
        return lines.where(~bad).select(*cols)
    if on_bad != FAIL:
        raise ValueError(f"on_bad must be {FAIL!r} or {DROP!r}")
    # A filter, not a projected column, so that column pruning cannot remove the check.
    checked = F.when(bad, F.raise_error(F.concat(F.lit(f"bad {what} line: "), F.col("value"))))
    return lines.where(checked.otherwise(F.lit(True))).select(*cols)


def read_delimited(spark: SparkSession, path: str, sep: str, fields: Sequence[tuple[str, str]],
                   exact: bool = True, on_bad: str = FAIL, what: str = "delimited") -> DataFrame:
    """Lines split on the literal ``sep`` into ``fields`` (name, Spark SQL type)."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), re.escape(sep), -1)
    n = F.size(parts)
    bad = (n < len(fields)) | (n > len(fields)) if exact else (n < len(fields))
    cols = []
    for i, (name, kind) in enumerate(fields):
        raw = F.get(parts, i)
        if kind == "string":
            cols.append(raw.alias(name))
            continue
        value = F.trim(raw).try_cast(kind)
        bad = bad | (raw.isNotNull() & value.isNull())
        cols.append(value.alias(name))
    return _finish(lines, cols, bad, on_bad, what)


def read_adjacency(spark: SparkSession, path: str, on_bad: str = FAIL) -> DataFrame:
    """``user<TAB>friend,friend,...`` lines as (user_id, friends array<bigint>)."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    user = F.trim(F.get(parts, 0)).try_cast("bigint")
    listed = F.filter(F.split(F.coalesce(F.get(parts, 1), F.lit("")), ",", -1),
                      lambda x: F.trim(x) != F.lit(""))
    friends = F.transform(listed, lambda x: F.trim(x).try_cast("bigint"))
    bad = user.isNull() | F.exists(friends, lambda x: x.isNull())
    return _finish(lines, [user.alias("user_id"), friends.alias("friends")], bad, on_bad, "adjacency")


def read_users(spark: SparkSession, path: str, on_bad: str = FAIL) -> DataFrame:
    """The first eight comma-separated fields of each line; later fields are ignored."""
    return read_delimited(spark, path, ",", USERS_FIELDS, exact=False, on_bad=on_bad, what="users")


def read_business(spark: SparkSession, path: str, on_bad: str = FAIL) -> DataFrame:
    return read_delimited(spark, path, "::", BUSINESS_FIELDS, on_bad=on_bad, what="business")


def read_reviews(spark: SparkSession, path: str, on_bad: str = FAIL) -> DataFrame:
    return read_delimited(spark, path, "::", REVIEW_FIELDS, on_bad=on_bad, what="reviews")


def read_ratings(spark: SparkSession, path: str, on_bad: str = FAIL) -> DataFrame:
    return read_delimited(spark, path, "::", RATING_FIELDS, on_bad=on_bad, what="ratings")


def read_items(spark: SparkSession, path: str, on_bad: str = FAIL) -> DataFrame:
    return read_delimited(spark, path, "::", ITEM_FIELDS, on_bad=on_bad, what="items")


def read_item_vectors(spark: SparkSession, path: str, on_bad: str = FAIL) -> DataFrame:
    """``id v1 v2 ...`` lines as (movie_id, features array<double>)."""
    lines = spark.read.text(path)
    parts = F.filter(F.split(F.trim(F.col("value")), " ", -1), lambda x: x != F.lit(""))
    item = F.get(parts, 0).try_cast("bigint")
    values = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
                         lambda x: x.try_cast("double"))
    bad = item.isNull() | F.exists(values, lambda x: x.isNull())
    return _finish(lines, [item.alias("movie_id"), values.alias("features")], bad, on_bad,
                   "item vector")


# Characters that would break a line apart, with what is written for them after a backslash.
ESCAPES = {"\t": "t", "\n": "n", "\r": "r"}


def escape_text(text: Column) -> Column:
    """``text`` on one line without tabs: ``\\t``, ``\\n``, ``\\r``, and two backslashes for one."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, letter in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit("\\" + letter))
    return text


def unescape_text(text: Column) -> Column:
    """Undo :func:`escape_text`."""
    def restore(part: Column) -> Column:
        for char, letter in ESCAPES.items():
            part = F.replace(part, F.lit("\\" + letter), F.lit(char))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), restore), "\\")


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """``key<TAB>value`` lines as (key, value), escapes undone; the value keeps any further tabs."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(unescape_text(F.get(parts, 0)).alias("key"),
                                        unescape_text(F.get(parts, 1)).alias("value"))


def _as_text(df: DataFrame, name: str) -> Column:
    kind = df.schema[name].dataType
    col = F.col(name)
    if isinstance(kind, T.ArrayType):
        col = F.array_join(F.transform(col, lambda x: x.cast("string")), ",")
    return F.coalesce(escape_text(col.cast("string")), F.lit(""))


def write_lines(df: DataFrame, out: str, sep: str = "\t", key_cols: Sequence[str] | None = None) -> None:
    """Write ``df`` as text lines: fields joined by ``sep``, lists by commas, nulls empty.

    With ``key_cols``, those leading columns form one first field, joined by commas (as in
    ``1,2<TAB>9,10``). Tabs, line breaks and backslashes in texts are escaped. Sorted rows keep their
    order over the files in name order. The write fails if ``out`` already exists.
    """
    keys = list(key_cols or [])
    rest = [c for c in df.columns if c not in keys]
    fields = []
    if keys:
        fields.append(F.concat_ws(",", *[_as_text(df, c) for c in keys]))
    fields += [_as_text(df, c) for c in rest]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode("errorifexists").text(out)
