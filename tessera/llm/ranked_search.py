"""Rank documents for a set of query items by the terms they share, in exact integer scores.

Documents are cut into blocks and inverted there: one row holds a term's occurrences in a block. The
terms belong to owners, the rarest terms to the first one. Items travel in bundles. For each block, a
bundle carries its sparse document scores from owner to owner; every owner is one cogroup of the bundles
with the occurrences that it owns, and adds its terms' contributions. The last one selects.

Between two owners a bundle leaves behind the documents that cannot reach the best ones of their block
any more, even if all terms to come scored as high as anywhere in the corpus. So no result is lost, and
what travels stays small although common terms touch most documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.topk import take_per_group
from ..session import materialize
from .batches import filled_id, given_id

# ASCII characters other than letters and digits separate terms; A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32
                   for b in range(256))
BLOCK_DOCUMENTS = 4096      # documents of a block
BLOCK_CHARACTERS = 1 << 23  # a block ends once its texts are this long together
BUNDLE_ITEMS = 256          # items of a bundle, on average
OWNERS = (0.01, 0.05, 0.2)  # an owner's terms are in at most this share of documents; one more has the rest
POSTINGS = "block bigint, term binary, docs binary, counts binary, n_docs bigint, most double, density double"
BUNDLES = "bundle bigint, block bigint, docs binary, counts binary, bounds array<bigint>, places binary, scores binary"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order; none for a null text."""
    return text.encode("utf-8").translate(TERM_BYTES).split() if text else []


def packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` with the given sizes, as one binary value each."""
    ends = np.concatenate([[0], np.cumsum(sizes)]) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(values.tobytes())])


def inverted(block: int, ids: list[int], found: list[Counter]) -> pa.RecordBatch:
    """Rows of one block: for each term its documents (as places in the block) and counts there.

    The row of the empty term holds the id and the number of terms of every document.
    """
    index: dict[bytes, int] = {}
    term = np.array([index.setdefault(t, len(index)) for c in found for t in c], np.int32)
    count = np.array([n for c in found for n in c.values()], np.int32)
    doc = np.repeat(np.arange(len(found), dtype=np.int32), [len(c) for c in found])
    length = np.array([c.total() for c in found], np.int64)
    order = np.argsort(term, kind="stable")
    doc, count, sizes = doc[order], count[order], np.bincount(term)
    starts = np.cumsum(sizes) - sizes
    columns = [
        pa.array([block] * (len(index) + 1), pa.int64()), pa.array([*index, b""], pa.binary()),
        pa.concat_arrays([packed(doc, sizes), pa.array([np.array(ids, np.int64).tobytes()], pa.binary())]),
        pa.concat_arrays([packed(count, sizes), pa.array([length.tobytes()], pa.binary())]),
        pa.array([*sizes.tolist(), len(ids)], pa.int64()),
        pa.array([*np.maximum.reduceat(count, starts).tolist(), int(length.sum())], pa.float64()),
        pa.array([*np.maximum.reduceat(count / length[doc], starts).tolist(), 0.0])]
    return pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in POSTINGS.split(", ")])


def invert(documents: DataFrame) -> DataFrame:
    """``documents`` as rows of POSTINGS, block by block; documents without terms are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, found, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                if terms := terms_of(text):
                    ids.append(doc_id)
                    found.append(Counter(terms))
                    size += len(text)
                if len(ids) == BLOCK_DOCUMENTS or size >= BLOCK_CHARACTERS:
                    yield inverted(block, ids, found)
                    block, ids, found, size = block + 1, [], [], 0
        if ids:
            yield inverted(block, ids, found)

    return documents.select(filled_id(), "text").mapInArrow(run, POSTINGS)


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term), each distinct term of an item once."""
    schema = items.select("item_id").schema.add("term", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sorted(set(terms_of(text))) for text in batch.column(1).to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(terms)), [len(t) for t in terms]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), pa.array([t for found in terms for t in found], pa.binary())],
                names=["item_id", "term"])

    return items.select("item_id", "text").mapInArrow(run, schema).distinct()


def owner_stage(total: int, length: int, k: int, owner: int, last: bool):
    """The work of one owner on a bundle in a block; ``last`` selects instead of passing on."""
    def run(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        row = {name: bundles.column(name)[0].as_py() for name in bundles.column_names}
        sizes = np.frombuffer(row["counts"], np.int64).tolist()
        damping = np.array([8 * (10 + 90 * n * total // length) for n in sizes])
        bounds = np.array(row["bounds"]).reshape(-1, len(OWNERS) + 1)
        scores = np.zeros((len(bounds), len(sizes)), np.int64)
        scores.ravel()[np.frombuffer(row["places"], np.int32)] = np.frombuffer(row["scores"], np.int64)
        for docs, counts, slots, weight in zip(*(postings.column(name).to_pylist() for name in
                                                 ("docs", "counts", "slots", "weight"))):
            at, n = np.frombuffer(docs, np.int32), np.frombuffer(counts, np.int32).astype(np.int64)
            scores[np.ix_(slots, at)] += weight * (1_000_000_000 * n // (1_000 * n + damping[at]))
        if scores.shape[1] > k:
            reached = np.partition(scores, -k, axis=1)[:, -k]
        else:
            reached = np.zeros(len(scores), np.int64)
        to_come = bounds[:, owner + 1:].sum(axis=1)
        slot, at = np.nonzero((scores > 0) & (scores + to_come[:, None] >= reached[:, None]))
        if last:
            return pa.table({"bundle": pa.array([row["bundle"]] * len(slot), pa.int64()), "slot": slot,
                             "doc_id": np.frombuffer(row["docs"], np.int64)[at], "score": scores[slot, at]})
        row["places"] = (slot * len(sizes) + at).astype(np.int32).tobytes()
        row["scores"] = scores[slot, at].tobytes()
        return pa.Table.from_pylist([row], bundles.schema)

    return run


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each item, fewer if fewer score.

    Every document with a term of the item competes; equal scores go to the smaller ``doc_id``. A
    document's score adds, over the distinct terms of the item, the term's weight (higher for rarer
    terms) times its damped frequency in the document. Null and empty texts have no terms: such
    documents count nowhere, such items have no rows. Rows of ``items`` with one ``item_id`` are one
    item; documents that repeat an id compete separately, and a null id counts as the smallest. Other
    columns are ignored.
    """
    spark, owners = documents.sparkSession, len(OWNERS) + 1
    wanted = materialize(item_terms(items))
    terms = wanted.select("term").union(spark.createDataFrame([(b"",)], "term binary")).distinct()
    postings = materialize(invert(documents).join(terms, "term"))
    is_block = F.col("term") == F.lit(b"")
    total, length = postings.where(is_block).agg(
        F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("most"), F.lit(0)).cast("bigint")).first()
    length = max(length, 1)

    numbered = wanted.select("item_id").distinct()
    n_bundles = -(-numbered.count() // BUNDLE_ITEMS) or 1
    numbered = materialize(
        numbered.withColumn("bundle", F.expr(f"pmod(xxhash64(item_id), {n_bundles})"))
        .withColumn("slot", F.row_number().over(Window.partitionBy("bundle").orderBy("item_id")) - 1))
    # the highest damped frequency of a term lies below that of its highest count and density
    least = 80 / F.max("most") + 720 * total / length / F.max("density")
    share = F.col("df") / max(total, 1)
    weighted = (postings.where(~is_block).groupBy("term")
                .agg(F.sum("n_docs").alias("df"), (1e9 / (1_000 + least)).alias("highest"))
                .withColumn("weight", F.floor(1_000 * F.log((2 * total + 2) / (2 * F.col("df") + 1))))
                .withColumn("owner", sum((share > limit).cast("int") for limit in OWNERS)))
    known = materialize(wanted.join(weighted, "term").join(numbered, wanted.item_id.eqNullSafe(numbered.item_id))
                        .select("bundle", "slot", "term", "weight", "owner",
                                F.ceil(F.col("weight") * F.col("highest") + 1).alias("bound")))
    by_slot = known.groupBy("bundle", "slot").agg(F.array(
        *(F.sum(F.when(F.col("owner") == o, F.col("bound")).otherwise(0)) for o in range(owners))).alias("b"))
    # slots are numbered from 0 without gaps; those whose terms no document has get no bound
    slots = numbered.select("bundle", "slot").join(by_slot, ["bundle", "slot"], "left").groupBy("bundle").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct(
            "slot", F.coalesce("b", F.array_repeat(F.lit(0).cast("bigint"), owners)).alias("b")))),
            lambda s: s["b"])).alias("bounds"))
    owned = known.groupBy("bundle", "term", "weight", "owner").agg(F.collect_list("slot").alias("slots"))
    met = (postings.join(owned, "term")
           .select("bundle", "block", "owner", "docs", "counts", "slots", "weight"))
    blocks = postings.where(is_block).select("block", "docs", "counts")
    bundles = (met.select("bundle", "block").distinct().join(blocks, "block").join(slots, "bundle")
               .select("bundle", "block", "docs", "counts", "bounds",
                       F.lit(b"").alias("places"), F.lit(b"").alias("scores")))
    for owner in range(owners):
        last = owner == owners - 1
        owned = met.where(F.col("owner") == owner).select(
            F.col("bundle").alias("to_bundle"), F.col("block").alias("to_block"), "docs", "counts", "slots", "weight")
        bundles = (bundles.groupBy("bundle", "block").cogroup(owned.groupBy("to_bundle", "to_block"))
                   .applyInArrow(owner_stage(total, length, k, owner, last),
                                 "bundle bigint, slot bigint, doc_id bigint, score bigint" if last else BUNDLES))
    best = take_per_group(bundles.join(numbered, ["bundle", "slot"]).select("item_id", "doc_id", "score"),
                          "item_id", [F.desc("score"), F.asc("doc_id")], k, "rank")
    return best.select("item_id", "rank", given_id(), "score")
