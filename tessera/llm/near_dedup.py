"""Near-duplicate documents by an LSH forest over MinHash signatures, confirmed on full sets.

1. Every text becomes the set of its word shingles, and every distinct set a signature of 128
   MinHash values. Copies with equal sets are one row from here on.
2. The signature is read in 32 orders, each starting four values further on. In each order the
   signatures are sorted across the cluster, and neighbours that share a long enough prefix are
   candidates. Four values are enough in a sparse region; the deeper into a crowded region, the
   more are asked for. Two sets with a similarity of 0.8 miss each other in all orders with a
   probability of 5e-8. The sort key includes the id, so a region that holds a third of all rows
   spreads over many tasks, and each row links only to the one before it.
3. Linked candidates form groups. Inside a group documents are linked when their full sets are
   similar enough; groups too large for one task are compared in blocks. Documents that merely share
   boilerplate can form large groups too, but rare shingles tell them apart without comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import component_edges
from ..session import materialize
from .batches import append_columns, words_of

ORDERS, VALUES = 32, 4
MIX = np.uint64(0x9E3779B97F4A7C15)
# One odd multiplier and one offset for each of the MinHash functions.
_random = np.random.default_rng(20_240_229)
MULTIPLIERS = _random.integers(0, 2 ** 31, ORDERS * VALUES, dtype=np.uint32) * 2 + 1
OFFSETS = _random.integers(0, 2 ** 32, ORDERS * VALUES, dtype=np.uint32)
# From these places in a region of equal prefixes on, neighbours must share one more value.
CROWDED = (1_000, 100_000)
# Shingles that one task holds at a time when it compares full sets.
BLOCK_SHINGLES = 4_000_000
CACHED_WORDS = 500_000


class Shingler:
    """Turns texts into sorted sets of 64-bit shingle hashes."""

    def __init__(self, words: int):
        self.words = words
        self.hashes: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        """Shingles of ASCII-lower-cased words; a shorter text is one shingle, an empty one none."""
        if len(self.hashes) > CACHED_WORDS:
            self.hashes.clear()
        known, words = self.hashes, [w.lower() for w in words_of(text)]
        for word in words:
            if word not in known:
                known[word] = xxhash.xxh3_64_intdigest(word)
        if not words:
            return np.zeros(0, np.uint64)
        h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        width = min(self.words, len(h))
        out = np.full(len(h) - width + 1, width, np.uint64)
        for i in range(width):
            out = (out ^ (out >> np.uint64(31))) * MIX + h[i:i + len(out)]
        out = (out ^ (out >> np.uint64(29))) * MIX
        return np.unique(out ^ (out >> np.uint64(32)))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set one 64-bit key per order: 16 bits of each of its MinHash values."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    keys = np.zeros((len(sets), ORDERS), np.uint64)
    for i, (a, b) in enumerate(zip(MULTIPLIERS, OFFSETS)):
        least = np.minimum.reduceat(flat * a + b, starts) & np.uint32(0xFFFF)
        keys[:, i // VALUES] = (keys[:, i // VALUES] << np.uint64(16)) | least
    return keys.view(np.int64)


def sketch(documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_hash, keys) of every row that has an id; keys are null for empty
    sets."""
    def start():
        shingles = Shingler(words)

        def run(texts):
            sets = [shingles(text) for text in texts]
            full = [s for s in sets if len(s)]
            keys = iter(signatures(full) if full else [])
            return [[len(s) for s in sets],
                    [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    [next(keys) if len(s) else None for s in sets]]
        return run

    rows = documents.where("doc_id is not null").select("doc_id", "text")
    fields = {"n_shingles": "bigint", "set_hash": "binary", "keys": "array<bigint>"}
    return append_columns(rows, ["text"], fields, start).drop("text")


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each row of a sorted partition to the one before it if their prefixes agree.

    Rows without a partner (``other`` null) are the first and last of the partition; their regions
    may go on in the partitions beside it.
    """
    last, place = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        order, key, following, doc = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if last is None:
            yield border(batch.slice(0, 1))
        else:
            order, key, following, doc = (np.concatenate([a, b]) for a, b in
                                          zip(last, (order, key, following, doc)))
        same = np.concatenate([[False], (order[1:] == order[:-1]) & (key[1:] == key[:-1])])
        at = np.arange(len(same))
        began = np.maximum.accumulate(np.where(same, 0, at))
        depth_in = at - began + np.where(began == 0, place, 0)
        differ = np.concatenate([[0], following[1:] ^ following[:-1]]).view(np.uint64)
        needed = np.searchsorted(CROWDED, depth_in, side="right")
        linked = same & ((differ >> (64 - 16 * needed).clip(max=63).astype(np.uint64) == 0)
                         | (needed == 0))
        hits = np.nonzero(linked)[0]
        if len(hits):
            none = pa.nulls(len(hits), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[hits - 1]), pa.array(doc[hits]), none.cast(pa.int32()), none],
                names=["doc_id", "other", "order", "key"])
        last, place = (order[-1:], key[-1:], following[-1:], doc[-1:]), int(depth_in[-1])
        final = batch.slice(batch.num_rows - 1, 1)
    if last is not None:
        yield border(final)


def border(row: pa.RecordBatch) -> pa.RecordBatch:
    """A first or last row of a partition in the layout of the links."""
    return pa.RecordBatch.from_arrays(
        [row.column(3), pa.nulls(1, pa.int64()), row.column(0), row.column(1)],
        names=["doc_id", "other", "order", "key"])


def candidate_links(sketches: DataFrame) -> DataFrame:
    """(user_a, user_b) pairs of ids that are neighbours in some order of the forest."""
    orders = (sketches.select("doc_id", "keys", F.posexplode("keys").alias("order", "key"))
              .select("order", "key",
                      F.col("keys")[(F.col("order") + 1) % ORDERS].alias("following"), "doc_id"))
    in_order = ["order", "key", "following", "doc_id"]
    found = materialize(orders.repartitionByRange(*in_order).sortWithinPartitions(*in_order)
                        .mapInArrow(neighbours, "doc_id bigint, other bigint, order int, key bigint"))
    borders = found.where("other is null")
    heads = borders.groupBy("order", "key").agg(F.min("doc_id").alias("other"))
    across = borders.drop("other").join(heads, ["order", "key"]).select("doc_id", "other")
    pairs = found.where("other is not null").select("doc_id", "other").unionByName(across)
    return (pairs.where("doc_id != other")
            .select(F.least("doc_id", "other").alias("user_a"),
                    F.greatest("doc_id", "other").alias("user_b")).distinct())


class Block:
    """Full sets of many documents, indexed so that a set meets only those that can be similar.

    With shingles in order of frequency, two similar sets share one among the first few of each: a set
    of n shingles needs ``percent`` of them in common, so it has a partner by its first
    n - ceil(n * percent / 100) + 1 or none. Shared boilerplate is frequent and comes last.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.order = np.argsort([len(s) for s in sets], kind="stable")
        self.sizes = np.array([len(sets[i]) for i in self.order])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.universe, numbers, counts = np.unique(
            np.concatenate([sets[i] for i in self.order]), return_inverse=True, return_counts=True)
        self.ranks = np.empty(len(counts), np.int32)
        self.ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.int32)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        in_order = np.sort(owner << 32 | self.ranks[numbers])
        self.numbers = (in_order & 0xFFFFFFFF).astype(np.int32)
        leading = np.arange(len(owner)) - self.starts[owner] < self.leading(self.sizes)[owner]
        by_rank = np.argsort(self.numbers[leading], kind="stable")
        self.index, self.holders = self.numbers[leading][by_rank], owner[leading][by_rank]
        self.marks = np.zeros(len(self.universe), np.int32)

    def leading(self, size):
        """How many of the rarest shingles of a set with ``size`` shingles any similar set must meet."""
        return size + (-size * self.percent) // 100 + 1

    def similar(self, shingles: np.ndarray) -> np.ndarray:
        """Places (in order of size) of the sets that are similar enough to ``shingles``."""
        size = len(shingles)
        at = np.searchsorted(self.universe, shingles).clip(max=len(self.universe) - 1)
        ranks = np.sort(self.ranks[at[self.universe[at] == shingles]])
        first = ranks[:max(self.leading(size) - (size - len(ranks)), 0)]  # unknown shingles are rarest
        begin, end = (np.searchsorted(self.index, first, side) for side in ("left", "right"))
        near = np.unique(self.holders[_ranges(begin, end - begin)])
        sizes = self.sizes[near]
        fits = (100 * sizes >= size * self.percent) & (100 * size >= sizes * self.percent)
        near, sizes = near[fits], sizes[fits]
        if not len(near):
            return near
        self.marks[ranks] = 1
        hits = np.add.reduceat(self.marks[self.numbers[_ranges(self.starts[near], sizes)]],
                               np.cumsum(sizes) - sizes)
        self.marks[ranks] = 0
        return near[100 * hits >= self.percent * (size + sizes - hits)]

    def without(self, gone: np.ndarray) -> np.ndarray:
        """Drop the marked sets; returns the places that stay."""
        stay = np.nonzero(~gone)[0]
        self.numbers = self.numbers[np.repeat(~gone, self.sizes)]
        self.order, self.sizes = self.order[stay], self.sizes[stay]
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        held = ~gone[self.holders]
        self.index, self.holders = self.index[held], (np.cumsum(~gone) - 1)[self.holders[held]]
        return stay


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def linked_clusters(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Cluster number of each set: sets are linked when 100 * intersection >= percent * union.

    The search walks from set to set and compares each with those not reached yet, so a group of
    close copies costs a few passes instead of all pairs.
    """
    cluster = np.full(len(sets), -1)
    block, reached = Block(sets, percent), np.zeros(len(sets), bool)
    for first in range(len(sets)):
        if cluster[first] >= 0:
            continue
        cluster[first], waiting = first, [first]
        while waiting:
            near = block.similar(sets[waiting.pop()])
            new = near[cluster[block.order[near]] < 0]
            cluster[block.order[new]] = first
            waiting.extend(block.order[new].tolist())
            reached[near] = True
            if 2 * reached.sum() > len(reached):
                reached = np.zeros(len(block.without(cluster[block.order] >= 0)), bool)
                if not len(reached):
                    return np.where(cluster < 0, np.arange(len(sets)), cluster)
    return cluster


def within_blocks(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, root) of every row of ``texts``, linked inside each (root, block)."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        shingles = Shingler(words)
        cluster = linked_clusters([shingles(t.as_py()) for t in table.column("text")], percent)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, cluster, ids)
        return pa.table({"doc_id": ids, "root": least[cluster]})

    return texts.groupBy("root", "block").applyInArrow(run, "doc_id bigint, root bigint")


def across_blocks(texts: DataFrame, queries: DataFrame, words: int, percent: int) -> DataFrame:
    """(user_a, user_b) clusters that have similar documents, one of them among ``queries``.

    Both hold (doc_id, text, area, block, n_blocks, root). Each block of queries meets each block
    of its area's texts in a task of its own.
    """
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        pairs = set()
        if left.num_rows and right.num_rows:
            shingles = Shingler(words)
            block = Block([shingles(t.as_py()) for t in left.column("text")], percent)
            roots = left.column("root").to_numpy()[block.order]
            for text, root in zip(right.column("query"), right.column("query_root").to_pylist()):
                for other in np.unique(roots[block.similar(shingles(text.as_py()))]).tolist():
                    if other != root:
                        pairs.add((min(root, other), max(root, other)))
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.table({"user_a": pa.array(a, pa.int64()), "user_b": pa.array(b, pa.int64())})

    every = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    renamed = queries.select(
        F.col("area").alias("query_area"), F.col("block").alias("query_block"),
        every.alias("in_block"), F.col("text").alias("query"), F.col("root").alias("query_root"))
    asked = queries.select(F.col("area").alias("a"), F.col("block").alias("asked")).distinct()
    stored = (texts.select("area", "block", "text", "root").join(asked, F.col("area") == F.col("a"))
              .groupBy("area", "block", "asked"))
    return (stored.cogroup(renamed.groupBy("query_area", "in_block", "query_block"))
            .applyInArrow(run, "user_a bigint, user_b bigint").distinct())


def merged(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with ``root`` replaced by the smallest root that ``links`` join it to."""
    stars = component_edges(links).select(F.col("hi").alias("root"), F.col("lo").alias("least"))
    return materialize(members.join(stars, "root", "left")
                       .withColumn("root", F.coalesce("least", "root")).drop("least"))


def confirmed_clusters(documents: DataFrame, sketches: DataFrame, groups: DataFrame, words: int,
                       percent: int, block_shingles: int) -> DataFrame:
    """(doc_id, root) for the candidates in ``groups`` (doc_id, area), linked on their full sets."""
    sized = groups.join(sketches.select("doc_id", "n_shingles"), "doc_id")
    blocks = sized.groupBy("area").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("n_blocks"))
    placed = materialize(
        groups.join(blocks, "area")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks").cast("int")))
    texts = documents.select("doc_id", "text").join(placed, "doc_id")
    clusters = materialize(within_blocks(texts.withColumnRenamed("area", "root"), words, percent))
    split = placed.where("n_blocks > 1")
    if split.isEmpty():
        return clusters
    # Clusters of one area meet across blocks: first by one document of each, which joins nearly
    # all that belong together, then by every document outside the area's largest cluster.
    members = materialize(split.join(clusters, "doc_id"))
    with_text = lambda rows: documents.select("doc_id", "text").join(rows, "doc_id")
    members = merged(members, across_blocks(with_text(members), with_text(members.where(
        "doc_id = root")), words, percent))
    sizes = members.groupBy("area", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("area").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
    outside = members.join(largest, "area").where("root != largest").drop("largest")
    members = merged(members, across_blocks(with_text(members), with_text(outside), words, percent))
    return (clusters.join(split.select("doc_id"), "doc_id", "left_anti")
            .unionByName(members.select("doc_id", "root")))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents`` that has an id.

    Texts are lower-cased (A to Z) and split at ASCII white space; a text's set holds its distinct
    runs of ``words`` words, or the whole text if it is shorter. Documents are linked when
    100 * intersection >= ``percent`` * union; ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks its document. Null and empty texts have no shingles and no links.
    Rows without an id are left out, rows that repeat an id count as one document, and other
    columns are ignored.
    """
    sketches = materialize(sketch(documents, words))
    classes = materialize(sketches.where("n_shingles > 0").groupBy("set_hash")
                          .agg(F.min("doc_id").alias("first_id")))
    members = sketches.join(classes, "set_hash", "left")
    distinct = members.where("doc_id = first_id").select("doc_id", "n_shingles", "keys")
    stars = component_edges(candidate_links(distinct))
    groups = materialize(stars.select(F.col("hi").alias("doc_id"), F.col("lo").alias("area"))
                         .unionByName(stars.select(F.col("lo").alias("doc_id"),
                                                   F.col("lo").alias("area")).distinct()))
    clusters = confirmed_clusters(documents, distinct, groups, words, percent, block_shingles)
    roots = clusters.groupBy(F.col("doc_id").alias("first_id")).agg(F.min("root").alias("root"))
    return (members.join(roots, "first_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("root", "first_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those that :func:`near_duplicates` does not keep.

    One document of each group stays; rows without an id stay as well.
    """
    dropped = near_duplicates(documents, words, percent).where("not kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
