"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps column types stable across
files and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "profiles": _schema(("user_id", _L), ("first_name", _S), ("last_name", _S), ("street", _S),
                        ("city", _S), ("state", _S), ("zip", _S), ("country", _S),
                        ("birth_date", _S)),
    "friend_lists": _schema(("user_id", _L), ("friends", T.ArrayType(_L, True))),
    "pair_requests": _schema(("user_a", _L), ("user_b", _L)),
    "businesses": _schema(("business_id", _S), ("address", _S), ("categories", _S)),
    "reviews": _schema(("review_id", _S), ("user_id", _S), ("business_id", _S), ("stars", _S)),
    "movies": _schema(("movie_id", _L), ("title", _S), ("genres", _S)),
    "movie_vectors": _schema(("movie_id", _L), ("features", T.ArrayType(T.DoubleType(), True))),
    "ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", T.DoubleType()), ("ts", _L)),
    "posts": _schema(("post_id", _L), ("ts", T.TimestampType()), ("text", _S), ("lang", _S),
                     ("country", _S)),
    "lexicon": _schema(("token", _S), ("weight", T.IntegerType())),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
