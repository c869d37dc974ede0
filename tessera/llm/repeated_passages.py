"""Remove passages that a corpus holds earlier, found with suffix arrays over shards of it.

A byte goes if a string of LENGTH bytes around it also starts earlier: in a document with a smaller id, or
further left in the same one. To find such strings, equal ones must meet in one suffix array:

* The smallest hash among the 32-byte strings inside each window of LENGTH bytes is its anchor. Equal
  windows have equal anchors. Neighbouring windows with one anchor form a segment.
* Segments are sorted by anchor and content over the whole cluster. Copies of a segment go, segments with
  an anchor of their own stay. Only different segments with the same anchor have to be compared, and
  those that hold their anchor more than once.
* Those are cut out of the texts and dealt by anchor into shards of a few megabytes. Each shard gets a
  suffix array; windows that are neighbours in it with LENGTH common bytes are equal.
* An anchor with too many different segments for one shard compares windows by their digests instead.

Sorting splits a frequent anchor, or a frequent segment, over several tasks. Where a task cannot see all
segments of an anchor, it passes on those that it has for comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .batches import filled_id, given_id
from .suffix_array import common_prefixes, digests, suffix_array

LENGTH = 100               # bytes of a repeated string
ANCHOR = 32                # bytes of the strings that anchors are chosen from
LONGEST_SEGMENT = 4096     # windows of a segment
BATCH_BYTES = 1 << 20      # text that is hashed at once
SHARD_BYTES = 1 << 21      # text of a shard, on average
SHARD_SEGMENTS = 1 << 14   # different segments of one anchor that a shard can take
SEGMENTS = "anchor bigint, content bigint, doc_id bigint, spot bigint, n bigint, periodic boolean"
SPANS = "doc_id bigint, spot bigint, n bigint"
RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text binary"


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - width + span], values[width - span:]) if span < width else values


def cut_segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Segments of some texts: the text's number, first byte, windows, anchor, digest, and whether it is periodic.

    A periodic segment goes on behind a window that starts with its anchor, so it holds the anchor again.
    """
    sizes = np.array([len(t) for t in texts])
    s = np.frombuffer(b"".join(texts), np.uint8)
    if len(s) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    strings = digests(s, np.arange(len(s) - ANCHOR + 1), ANCHOR)
    anchors = smallest(strings, LENGTH - ANCHOR + 1)
    begins = np.cumsum(sizes) - sizes
    windows = np.maximum(sizes - LENGTH + 1, 0)
    owner = np.repeat(np.arange(len(texts)), windows)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts_with_anchor = (strings[:len(anchors)] == anchors)[begins[owner] + at]
    anchors = anchors[begins[owner] + at]
    first = np.ones(len(owner), bool)
    first[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
    heads = np.nonzero(first)[0]
    run = np.arange(len(owner)) - np.repeat(heads, np.diff(np.append(heads, len(owner))))
    heads = np.nonzero(run % LONGEST_SEGMENT == 0)[0]
    n = np.diff(np.append(heads, len(owner)))
    goes_on = np.ones(len(owner), bool)
    goes_on[heads - 1] = False
    periodic = np.logical_or.reduceat(starts_with_anchor & goes_on, heads) if len(heads) else goes_on
    content = digests(s, begins[owner[heads]] + at[heads], n + LENGTH - 1)
    return owner[heads], at[heads], n, anchors[heads].view(np.int64), content.view(np.int64), periodic


def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list[bytes]]]:
    """Ids, versions and UTF-8 texts of documents, about BATCH_BYTES at a time."""
    ids, versions, texts, size = [], [], [], 0
    for batch in batches:
        for doc_id, version, text in zip(*(column.to_pylist() for column in batch.columns[:2]), batch.column(2)):
            ids.append(doc_id)
            versions.append(version)
            texts.append((text.as_py() or "").encode("utf-8"))
            size += len(texts[-1])
            if size >= BATCH_BYTES:
                yield ids, versions, texts
                ids, versions, texts, size = [], [], [], 0
    if ids:
        yield ids, versions, texts


def all_segments(texts: DataFrame) -> DataFrame:
    """SEGMENTS of every text. ``spot`` is the first byte, with the text's version in the upper half."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, versions, found in batches_of(batches):
            owner, at, n, anchor, content, periodic = cut_segments(found)
            ids, versions = np.array(ids, np.int64), np.array(versions, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v) for v in (anchor, content, ids[owner], (versions[owner] << 32) + at, n, periodic)],
                names=[field.split()[0] for field in SEGMENTS.split(", ")])

    return texts.mapInArrow(run, SEGMENTS)


def compare_segments(segments: DataFrame) -> DataFrame:
    """Copies of earlier segments, with a null ``anchor``, and segments that must be compared, with theirs.

    Each task judges a batch of sorted rows. The first and last anchor of a batch may go on in another
    one, so their segments are always compared.
    """
    order = ["anchor", "content", "doc_id", "spot"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, content, doc, spot, n, periodic = (column.to_numpy(False) for column in batch.columns)
            new_anchor = np.append(True, anchor[1:] != anchor[:-1])
            new = new_anchor | np.append(True, content[1:] != content[:-1])
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            copy = (doc != doc[first]) | (spot != spot[first])
            contents = np.add.reduceat(new, np.nonzero(new_anchor)[0])[np.cumsum(new_anchor) - 1]
            compared = new & (periodic | (contents > 1) | (anchor == anchor[0]) | (anchor == anchor[-1]))
            keep = copy | compared
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[keep], mask=copy[keep]), *(pa.array(v[keep]) for v in (doc, spot, n))],
                names=["anchor", "doc_id", "spot", "n"])

    return (segments.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(run, f"anchor bigint, {SPANS}"))


def packed_texts(texts: DataFrame) -> DataFrame:
    """(doc_id, version, packed): texts compressed for their way through the cluster."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(1).compress
        for ids, versions, found in batches_of(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(versions, pa.int64()), pa.array(map(pack, found), pa.binary())],
                names=["doc_id", "version", "packed"])

    return texts.mapInArrow(run, "doc_id bigint, version bigint, packed binary")


def per_text(spans: DataFrame, *columns: str) -> DataFrame:
    """The spans of each text as one list."""
    return (spans.groupBy(F.col("doc_id").alias("of_doc"), F.shiftright("spot", 32).alias("of_version"))
            .agg(F.collect_list(F.struct(F.col("spot").bitwiseAND(0xFFFFFFFF).alias("at"), *columns)).alias("spans")))


def same_text(texts: DataFrame, spans: DataFrame) -> Column:
    return (texts.doc_id == spans.of_doc) & (texts.version == spans.of_version)


def cut_out(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(anchor, doc_id, spot, excerpt): the bytes of the wanted segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in range(batch.num_rows):
                doc, version, packed, spans = (column[row].as_py() for column in batch.columns)
                text = unpack(packed)
                found = sorted({(s["at"], s["n"], s["anchor"]) for s in spans})
                yield pa.RecordBatch.from_arrays(
                    [pa.array([a for _, _, a in found]), pa.array([doc] * len(found), pa.int64()),
                     pa.array([(version << 32) + at for at, _, _ in found]),
                     pa.array([text[at:at + n + LENGTH - 1] for at, n, _ in found], pa.binary())],
                    names=["anchor", "doc_id", "spot", "excerpt"])

    listed = per_text(wanted, "n", "anchor")
    return (texts.join(listed, same_text(texts, listed)).select("doc_id", "version", "packed", "spans")
            .mapInArrow(run, "anchor bigint, doc_id bigint, spot bigint, excerpt binary"))


def repeats_in(excerpts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of some excerpts that equal a window further left: the excerpt's number and the place in it."""
    sizes = np.array([len(e) + 1 for e in excerpts])
    s = np.frombuffer(b"\x00".join(excerpts) + b"\x00", np.uint8).astype(np.int32) + 2
    begins = np.cumsum(sizes) - sizes
    s[begins + sizes - 1] = 1  # ends an excerpt
    s = np.append(s, np.int32(0))
    array = suffix_array(s, LENGTH)
    shared = common_prefixes(s, array)[array]
    owner = np.repeat(np.arange(len(excerpts)), sizes)
    is_window = np.append(np.arange(len(owner)) - begins[owner] + LENGTH < sizes[owner], False)
    heads = np.nonzero(shared < LENGTH)[0]
    group = np.repeat(np.minimum.reduceat(array, heads), np.diff(np.append(heads, len(array))))
    again = np.sort(array[is_window[array] & (array != group)])
    return owner[again], again - begins[owner[again]]


def runs_of(doc: np.ndarray, spot: np.ndarray) -> list[pa.Array]:
    """Sorted windows as SPANS of consecutive ones."""
    first = np.append(True, (doc[1:] != doc[:-1]) | (spot[1:] != spot[:-1] + 1)) if len(doc) else np.zeros(0, bool)
    heads = np.nonzero(first)[0]
    return [pa.array(doc[heads]), pa.array(spot[heads]), pa.array(np.diff(np.append(heads, len(doc))))]


def compare_in_shards(excerpts: DataFrame, n_shards: int) -> DataFrame:
    """SPANS of windows with an earlier equal one, from one suffix array per shard."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("spot", "ascending")])
        doc, spot = (rows.column(name).to_numpy() for name in ("doc_id", "spot"))
        new = np.append(True, (doc[1:] != doc[:-1]) | (spot[1:] != spot[:-1]))  # rows may repeat
        doc, spot = doc[new], spot[new]
        excerpt, at = repeats_in(rows.column("excerpt").filter(pa.array(new)).to_pylist())
        return pa.table(runs_of(doc[excerpt], spot[excerpt] + at), names=["doc_id", "spot", "n"])

    shard = F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
    return (excerpts.select(shard.alias("shard"), "doc_id", "spot", "excerpt")
            .groupBy("shard").applyInArrow(run, SPANS))


def compare_by_digest(excerpts: DataFrame) -> DataFrame:
    """The same SPANS from a digest of every window, however many excerpts share an anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, spot, excerpt in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "spot", "excerpt"))):
                windows = [hashlib.blake2b(excerpt[i:i + LENGTH], digest_size=16).digest()
                           for i in range(len(excerpt) - LENGTH + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows, pa.binary()), pa.array([doc] * len(windows), pa.int64()),
                     pa.array(range(spot, spot + len(windows)), pa.int64())], names=["digest", "doc_id", "spot"])

    windows = excerpts.mapInArrow(run, "digest binary, doc_id bigint, spot bigint")
    place = F.struct("doc_id", "spot")
    first = windows.groupBy("digest").agg(F.min(place).alias("first"))
    return (windows.join(first, "digest").where(place > F.col("first"))
            .select("doc_id", "spot", F.lit(1).cast("bigint").alias("n")))


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """RESULT for every text, without the bytes that the windows in ``spans`` cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, out = zstandard.ZstdDecompressor().decompress, pa.schema([
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
            ("kept_sha256", pa.string()), ("kept_text", pa.binary())])
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for doc, packed, found in zip(*(column.to_pylist() for column in batch.slice(at, 256).columns)):
                    text, kept, end, n_spans = unpack(packed), [], 0, 0
                    for low, n in sorted((s["at"], s["n"]) for s in found or ()):
                        if low > end or not n_spans:
                            kept.append(text[end:low])
                            n_spans += 1
                        end = max(end, low + n + LENGTH - 1)
                    kept = b"".join([*kept, text[end:]])
                    rows.append((doc, len(text), len(text) - len(kept), n_spans,
                                 hashlib.sha256(kept).hexdigest(), kept))
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), out)], schema=out)

    listed = per_text(spans, "n")
    return (texts.join(listed, same_text(texts, listed), "left").select("doc_id", "packed", "spans")
            .mapInArrow(run, RESULT))


def remove_repeats(documents: DataFrame, shard_bytes: int = SHARD_BYTES,
                   shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """One row per document without the passages that the corpus holds earlier.

    ``n_bytes`` counts the text's UTF-8 bytes, ``n_removed`` those taken out and ``n_spans`` the runs that
    they form. ``kept_text`` holds the remaining bytes, ``kept_sha256`` their digest. A cut may fall inside
    a character, so ``kept_text`` is binary. Strings are judged in the given texts, not in what is left.

    Null texts are empty; a null id counts as the smallest. Rows with the same id and text are one document and get the same result; rows
    that repeat an id with other texts are documents of their own. Other columns are ignored.
    """
    texts = documents.select(filled_id(),
                             F.shiftright(F.xxhash64("text"), 33).bitwiseAND(0x3FFFFFFF).alias("version"), "text")
    found = materialize(compare_segments(all_segments(texts)))
    copies, compared = found.where("anchor IS NULL").drop("anchor"), found.where("anchor IS NOT NULL")
    packed = packed_texts(texts)
    n_bytes = compared.agg(F.sum(F.col("n") + LENGTH)).first()[0] or 0
    crowded = compared.groupBy("anchor").count().where(F.col("count") > shard_segments).select("anchor")
    excerpts = materialize(cut_out(packed, compared))
    spans = (copies.unionByName(compare_in_shards(excerpts.join(crowded, "anchor", "left_anti"),
                                                  n_bytes // shard_bytes + 1))
             .unionByName(compare_by_digest(excerpts.join(crowded, "anchor", "left_semi"))))
    return remove_spans(packed, spans).withColumn("doc_id", given_id())
