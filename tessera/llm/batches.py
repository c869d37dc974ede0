"""Apply numpy or text code to DataFrame rows in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def append_columns(df: DataFrame, inputs: list[str], fields: dict[str, str],
                   start: Callable[[], Callable[..., list]], rows: int = 256) -> DataFrame:
    """``df`` with the columns of ``fields`` (name to SQL type) appended to every row.

    ``start`` runs once per task and returns the function that takes one list per input column
    and returns one list or array per new column, in the order of ``fields``. It sees at most
    ``rows`` rows at a time, so memory does not grow with a partition. Columns of ``df`` that
    have the name of a new one are replaced.
    """
    kept = [name for name in df.columns if name not in fields]
    types = [ARROW_TYPES[kind] for kind in fields.values()]
    added = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in fields.items()))
    schema = StructType([df.schema[name] for name in kept] + added.fields)
    names = [*kept, *fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                made = compute(*(part.column(name).to_pylist() for name in inputs))
                arrays = [part.column(name) for name in kept]
                arrays += [v if isinstance(v, pa.Array) else pa.array(v, type=kind)
                           for v, kind in zip(made, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, schema)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: runs without ASCII white space; none for a null text."""
    return text.encode("utf-8").split() if text else []


NO_ID = -(1 << 63)  # stands for a null document id in numpy arrays


def filled_id() -> Column:
    """``doc_id`` as a 64-bit number without nulls; :func:`given_id` turns it back."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id")


def given_id() -> Column:
    """``doc_id`` with its nulls."""
    return F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id")
