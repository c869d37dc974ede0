"""Pack sequences into batches of bounded size with as little padding as possible.

A histogram of all lengths decides on the length buckets: dynamic programming picks the boundaries
for which padding every sequence to the longest of its bucket adds the fewest tokens. Every length
that occurs may end a bucket. Inside a bucket, batches are filled up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .pieces import count_tokens, read_vocabulary

# Rows that are numbered together; a bucket with more is numbered in several parts.
PART_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"^[\x20\x09-\x0D]+", "")
    return F.when(spaced == "", 0).otherwise(
        F.size(F.split(F.concat(spaced, F.lit(" ")), r"[\x20\x09-\x0D]+")) - 1).cast("bigint")


def length_histogram(lengths: DataFrame) -> list:
    """Rows (length, n) for every length that occurs: the longest length bounds their number."""
    return lengths.groupBy("length").agg(F.count(F.lit(1)).alias("n")).orderBy("length").collect()


def cheapest_starts(cost: np.ndarray, lengths: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry j, the least cost[i] - lengths[j] * before[i] over i <= j, and its smallest i.

    The best i never falls as j rises. So once the middle entry of a span is solved, it bounds the
    search on both sides, and all spans of one depth are solved together.
    """
    m = len(lengths)
    least, start = np.empty(m), np.empty(m, dtype=np.int64)
    first, last, low, high = (np.array([v]) for v in (0, m - 1, 0, m - 1))
    while len(first):
        middle = (first + last) // 2
        sizes = np.minimum(high, middle) - low + 1
        offsets = np.cumsum(sizes) - sizes
        i = np.arange(sizes.sum()) + np.repeat(low - offsets, sizes)
        values = cost[i] - np.repeat(lengths[middle], sizes) * before[i]
        least[middle] = np.minimum.reduceat(values, offsets)
        hits = np.flatnonzero(values == np.repeat(least[middle], sizes))
        start[middle] = i[hits[np.searchsorted(hits, offsets)]]
        first, last, low, high = (np.concatenate(pair) for pair in (
            (first, middle + 1), (middle - 1, last), (low, start[middle]), (start[middle], high)))
        some = first <= last
        first, last, low, high = first[some], last[some], low[some], high[some]
    return least, start


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise the padded tokens in total.

    ``lengths`` rises; ``counts[i]`` sequences have ``lengths[i]`` tokens.
    """
    ends = np.cumsum(counts).astype(float)
    before = ends - counts
    cost, starts = lengths * ends, []  # tokens with padding of the entries up to each one, in one bucket
    for _ in range(1, min(buckets, len(lengths))):
        least, start = cheapest_starts(np.concatenate([[0.0], cost[:-1]]), lengths, before)
        cost = lengths * ends + least
        starts.append(start)
    found, at = [], len(lengths) - 1
    for start in reversed(starts):
        found.append(int(lengths[at]))
        at = int(start[at]) - 1
        if at < 0:
            return found[::-1]
    return [int(lengths[at]), *found[::-1]]


def pack_sequences(sequences: DataFrame, buckets: int = 16, token_budget: int = 65_536) -> DataFrame:
    """``sequences`` (doc_id, length, ...) with bucket, padded_length, part and batch; all columns stay.

    The rows of one (bucket, part, batch) form a batch: padded to ``padded_length`` they hold at
    most ``token_budget`` tokens, unless a single sequence is longer, which then stands alone. Null
    lengths count as 0. Only the last batch of a part may be left unfilled; a bucket gets one part
    for about every 100,000 rows, so no task has to number a whole bucket.
    """
    rows = materialize(sequences.withColumn("length", F.coalesce("length", F.lit(0)).cast("bigint")))
    cells = length_histogram(rows)
    ends, sizes = [0], [0]
    if cells:
        lengths, counts = np.array([(c.length, c.n) for c in cells]).T
        ends = best_boundaries(lengths, counts, buckets)
        sizes = np.diff([0, *(counts[lengths <= end].sum() for end in ends)]).tolist()
    room = [max(1, token_budget // max(end, 1)) for end in ends]
    parts = [max(1, round(size / max(PART_ROWS, n))) for size, n in zip(sizes, room)]
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("bucket") + 1)
    bucket = sum((F.col("length") > end).cast("int") for end in ends[:-1]) if ends[1:] else F.lit(0)
    placed = (rows.withColumn("bucket", bucket)
              .withColumn("padded_length", pick(ends).cast("bigint"))
              .withColumn("part", F.pmod(F.xxhash64("doc_id"), pick(parts)).cast("int")))
    number = F.row_number().over(Window.partitionBy("bucket", "part").orderBy("length", "doc_id"))
    return placed.withColumn("batch", F.floor((number - 1) / pick(room)).cast("int"))


def with_lengths(documents: DataFrame, length: Column | None = None) -> DataFrame:
    """``documents`` with ``length``: the tokens of the text under the default vocabulary, which
    TOKENIZER_DIR locates, or ``length`` if given, such as :func:`word_count` of the text."""
    if length is not None:
        return documents.withColumn("length", length)
    return count_tokens(documents, read_vocabulary(), "length")


def pack_documents(documents: DataFrame, buckets: int = 16, token_budget: int = 65_536,
                   length: Column | None = None) -> DataFrame:
    """:func:`pack_sequences` over ``documents`` by :func:`with_lengths`; null texts have no tokens."""
    return pack_sequences(with_lengths(documents, length), buckets, token_budget)
