"""Parsing of raw text fields into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space, as Java's regex \s.
_EDGE_SPACE = r"^\s+|\s+$"
# A plain decimal number: digits, optionally a point and more digits.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_plain_decimal(col: Column) -> Column:
    """True when the trimmed text is a plain decimal number such as ``4``, ``4.0`` or `` 4.0 ``.

    Null for null input, false for empty text and junk such as ``five``, ``3,5`` or ``**``.
    """
    return strip_space(col).rlike(PLAIN_DECIMAL)


def parse_stars(col: Column) -> Column:
    """The star value of raw text, or null when it is not a plain decimal number."""
    trimmed = strip_space(col)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("double"))


# A list written as ``List(a, b (c, d), e)``; the group is the text between the outer brackets.
_LIST_WRAPPER = r"^\s*List\((.*)\)\s*$"


def list_items(col: Column) -> Column:
    """Top-level items of a ``List(...)`` text, trimmed, empty items dropped.

    Commas inside parentheses belong to an item, at any depth of nesting:
    ``List(Food, Dim Sum (Cantonese (Hong Kong)))`` gives ``Food`` and
    ``Dim Sum (Cantonese (Hong Kong))``. Text without the ``List(...)`` wrapper is split the
    same way as a whole. Null gives null.

    Text without brackets is split on its commas directly. Otherwise the split is a left fold
    over the characters that carries the bracket depth, the item being built and the items so
    far, evaluated inside the row on the JVM.
    """
    body = F.when(col.rlike(_LIST_WRAPPER), F.regexp_extract(col, _LIST_WRAPPER, 1)).otherwise(col)
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("item"),
                     F.array().cast("array<string>").alias("items"))

    def step(acc: Column, ch: Column) -> Column:
        at_top_comma = (ch == F.lit(",")) & (acc["depth"] == 0)
        depth = acc["depth"] + F.when(ch == "(", 1).when(ch == ")", -1).otherwise(0)
        return F.struct(
            depth.alias("depth"),
            F.when(at_top_comma, F.lit("")).otherwise(F.concat(acc["item"], ch)).alias("item"),
            F.when(at_top_comma, F.array_append(acc["items"], F.trim(acc["item"])))
            .otherwise(acc["items"]).alias("items"))

    def finish(acc: Column) -> Column:
        return F.filter(F.array_append(acc["items"], F.trim(acc["item"])), lambda x: x != "")

    plain = F.filter(F.transform(F.split(body, ","), lambda x: F.trim(x)), lambda x: x != "")
    return F.when(~body.rlike(r"[()]"), plain).otherwise(
        F.aggregate(F.split(body, ""), start, step, finish))
