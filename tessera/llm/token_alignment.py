"""Align the tokens that two tokenizers make of the same text, and weigh the links between them.

Both tokenizers cut a text into bytes ranges. Where tokens of both end at one byte, a group closes. Two
tokens are linked if their bytes overlap. A link weighs as much as documents of the whole corpus have it.

A text of any length is handled as a row of byte ranges, in three steps:

* Each range yields a fragment: an open prefix of tokens up to the first common end, the closed groups,
  and an open suffix of tokens behind the last common end.
* Joining neighbouring fragments closes the groups between them. This is associative, so the ranges of
  one very long text are tokenised in many tasks and joined as a tree.
* Documents are kept in blocks with a dictionary of their links. Only dictionaries are counted across the
  corpus, and each block gets the counts of its own links back, so no task holds all links.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# How byte-level vocabularies cut a text into words before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Places at which each tokenizer starts afresh: before white space, and before a space.
BYTE_CUT = re.compile(r"[^\s▁](?=[ \t\n\r])")
PIECE_CUT = re.compile(r"[^ ▁](?= .)", re.DOTALL)
WORD_CUT = re.compile(r"(?<=[^\s▁])(?= .)", re.DOTALL)  # where both do

RANGE = 1 << 18             # characters of a byte range
FAN_IN = 8                  # fragments that one task joins
KNOWN_WORDS = 1_000_000     # words that a task remembers
KNOWN_LENGTH = 64           # and their greatest length
BATCH_DOCUMENTS = 128       # documents whose new words are aligned together
BLOCK_DOCUMENTS = 4096      # documents of a block
BLOCK_CHARACTERS = 1 << 22  # a block ends once its texts are this long together
BLOCK_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
BLOCKS = ("block bigint, doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, "
          "n_groups array<bigint>, n_links array<bigint>, groups_sha256 array<string>, "
          "links binary, pairs array<bigint>, pair_docs array<bigint>")
FRAGMENTS = "text_row bigint, doc_id bigint, part bigint, fragment binary"
RESULT = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
          "count_sum bigint, groups_sha256 string")


# ---------------------------------------------------------------- tokenizers

@dataclass
class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a SentencePiece model (B), as sent to the tasks."""

    ranks: dict[bytes, int]  # bytes of each token of A, and its id
    model: bytes             # model file of B

    @functools.cached_property
    def tools(self) -> OpenTokenizers:
        """Both tokenizers, opened once per task; not to be used before the pair is sent there."""
        return OpenTokenizers(self)


def read_tokenizers(byte_level: str | None = None, pieces: str | None = None) -> TokenizerPair:
    """Read both vocabularies; the paths default to files in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = json.load(file)["model"]
    with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        proto = file.read()
    # Printable bytes stand for themselves; the others are shifted behind the first 256 characters.
    shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    made = [model["vocab"][a + b] for a, b in merges]
    if any(x >= y for x, y in zip(made, made[1:])):
        raise ValueError("token ids are not in the order of the merges")
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items()
             if all(c in byte for c in token) and i <= made[-1]}
    return TokenizerPair(ranks, proto)


class OpenTokenizers:
    """Both tokenizers, ready to use within a task."""

    def __init__(self, pair: TokenizerPair):
        import sentencepiece
        import tiktoken

        self.a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=pair.ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pair.model)
        self.size_a = np.zeros(max(pair.ranks.values()) + 1, np.int64)
        for token, i in pair.ranks.items():
            self.size_a[i] = len(token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.size_b = np.array([len(p) for p in self.bytes_b])
        # decimal ids followed by what separates them from the next one
        self.shown = [f"{i}{mark}".encode() for ids, marks in ((self.size_a, ",|"), (pieces, ",;"))
                      for i in range(len(ids)) for mark in marks]

    def tokens(self, text_a: str, text_b: str, start_a: int = 0, start_b: int = 0) -> tuple[Stretch, bool]:
        """Tokens of both parts of a spaced text, and whether those of B give its bytes again.

        ``text_b`` starts with the space that B adds by itself.
        """
        a = np.array(self.a.encode_ordinary(text_a), np.int64)
        ids = self.b.encode(text_b[1:]) if text_b else []
        same = b"".join([self.bytes_b[i] for i in ids]) == text_b.encode()
        b = np.array(ids, np.int64)
        return Stretch(a, start_a + np.cumsum(self.size_a[a]), b, start_b + np.cumsum(self.size_b[b])), same


# ---------------------------------------------------------------- fragments

NONE = np.zeros(0, np.int64)


@dataclass
class Stretch:
    """Consecutive tokens of both tokenizers: their ids, and the bytes of the text at which they end."""

    a: np.ndarray = field(default_factory=lambda: NONE)
    ends_a: np.ndarray = field(default_factory=lambda: NONE)
    b: np.ndarray = field(default_factory=lambda: NONE)
    ends_b: np.ndarray = field(default_factory=lambda: NONE)

    def __add__(self, other: Stretch) -> Stretch:
        return Stretch(*(np.concatenate([mine, more]) for mine, more in
                         zip(vars(self).values(), vars(other).values())))

    def between(self, low: int, high: int) -> Stretch:
        """The tokens that end behind byte ``low`` and not behind byte ``high``."""
        a = slice(*np.searchsorted(self.ends_a, [low, high], "right"))
        b = slice(*np.searchsorted(self.ends_b, [low, high], "right"))
        return Stretch(self.a[a], self.ends_a[a], self.b[b], self.ends_b[b])


@dataclass
class Closed:
    """Closed groups: their number, both numbers of tokens, their ids as text, and all links."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    shown: bytes = b""
    links: np.ndarray = field(default_factory=lambda: NONE)  # id of A times 2^32, plus id of B

    def __add__(self, other: Closed) -> Closed:
        return Closed(self.n_a + other.n_a, self.n_b + other.n_b, self.n_groups + other.n_groups,
                      self.shown + other.shown, np.concatenate([self.links, other.links]))


@dataclass
class Fragment:
    """What a byte range tells: tokens up to the first common end, closed groups, tokens behind the last.

    Without a common end all tokens are in ``prefix`` and ``closed`` is None.
    """

    prefix: Stretch
    closed: Closed | None
    suffix: Stretch
    same: bool = True  # the tokens give the bytes of the text again


def close_parts(s: Stretch, ends: np.ndarray, tokenizers: OpenTokenizers) -> list[Closed]:
    """Groups and links of consecutive parts of a text, each of which starts and ends at common ends."""
    points = np.union1d(s.ends_a, s.ends_b)
    at_a, at_b = np.searchsorted(s.ends_a, points), np.searchsorted(s.ends_b, points)
    common = (s.ends_a[at_a] == points) & (s.ends_b[at_b] == points)
    links = (s.a[at_a] << 32) + s.b[at_b]
    last_a, last_b = np.zeros(len(s.a), bool), np.zeros(len(s.b), bool)
    last_a[at_a[common]] = last_b[at_b[common]] = True
    # each group shows its tokens of A, then those of B
    group = np.concatenate([2 * (np.cumsum(last_a) - last_a), 2 * (np.cumsum(last_b) - last_b) + 1])
    shown = np.concatenate([2 * s.a + last_a, 2 * (s.b + len(tokenizers.size_a)) + last_b])
    names = [tokenizers.shown[i] for i in shown[np.argsort(group, kind="stable")].tolist()]
    until = [np.searchsorted(found, ends, "right").tolist()
             for found in (s.ends_a, s.ends_b, points[common], points)]
    parts, a, b, g, p = [], 0, 0, 0, 0
    for to_a, to_b, to_g, to_p in zip(*until):
        parts.append(Closed(to_a - a, to_b - b, to_g - g, b"".join(names[a + b:to_a + to_b]), links[p:to_p]))
        a, b, g, p = to_a, to_b, to_g, to_p
    return parts


def close(s: Stretch, tokenizers: OpenTokenizers) -> Closed:
    """Groups and links of a stretch that starts and ends at common ends."""
    return close_parts(s, s.ends_a[-1:], tokenizers)[0] if len(s.a) else Closed()


def fragment_of(s: Stretch, tokenizers: OpenTokenizers, same: bool = True) -> Fragment:
    """The fragment of any stretch of tokens."""
    common = np.intersect1d(s.ends_a, s.ends_b, assume_unique=True)
    if not len(common):
        return Fragment(s, None, Stretch(), same)
    first, last = common[0], common[-1]
    return Fragment(s.between(-1, first), close(s.between(first, last), tokenizers),
                    s.between(last, np.iinfo(np.int64).max), same)


def join_fragments(x: Fragment, y: Fragment, tokenizers: OpenTokenizers) -> Fragment:
    """The fragment of two neighbouring byte ranges; how ranges are bracketed does not matter."""
    same = x.same and y.same
    met = fragment_of((x.prefix if x.closed is None else x.suffix) + y.prefix, tokenizers)
    if met.closed is None:
        if x.closed is None:
            return Fragment(met.prefix, None, Stretch(), same)
        return Fragment(x.prefix, x.closed, met.prefix, same)
    suffix = met.suffix if y.closed is None else y.suffix
    closed = met.closed + (y.closed or Closed())
    if x.closed is None:
        return Fragment(met.prefix, closed, suffix, same)
    return Fragment(x.prefix, x.closed + close(met.prefix, tokenizers) + closed, suffix, same)


def whole(f: Fragment, tokenizers: OpenTokenizers) -> Closed:
    """All groups of a text from its one fragment; none if the tokens do not give its bytes again."""
    return close(f.prefix, tokenizers) + (f.closed or Closed()) if f.same else Closed()


class WordAligner:
    """Aligns texts word by word and remembers the words: each is a run of closed groups."""

    def __init__(self, tokenizers: OpenTokenizers):
        self.tokenizers = tokenizers
        self.known: dict[str, tuple | None] = {}

    def learn(self, words: list[str]) -> None:
        """Align new words, all at once; None marks one that the tokens do not spell again."""
        tools = self.tokenizers
        found_b = tools.b.encode([w[1:] for w in words])
        good = [b"".join([tools.bytes_b[i] for i in ids]) == w.encode() for w, ids in zip(words, found_b)]
        self.known |= dict.fromkeys(words)
        words = [w for w, same in zip(words, good) if same]
        if words:
            a = np.array([i for w in words for i in tools.a.encode_ordinary(w)], np.int64)
            b = np.array([i for ids, same in zip(found_b, good) if same for i in ids], np.int64)
            parts = close_parts(Stretch(a, np.cumsum(tools.size_a[a]), b, np.cumsum(tools.size_b[b])),
                                np.cumsum([len(w.encode()) for w in words]), tools)
            self.known |= {w: (c.n_a, c.n_b, c.n_groups, c.shown, c.links.tobytes())
                           for w, c in zip(words, parts)}

    def align(self, texts: list[str | None]) -> list[Closed]:
        """The groups and links of each text."""
        cut = [WORD_CUT.split(" " + text) if text else [] for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        if new := list({w for words in cut for w in words}.difference(self.known)):
            self.learn(new)
        out = []
        for words in cut:
            parts = [self.known[w] for w in words]
            if not parts or None in parts:
                out.append(Closed())
                continue
            n_a, n_b, n_groups, shown, links = zip(*parts)
            out.append(Closed(sum(n_a), sum(n_b), sum(n_groups), b"".join(shown),
                              np.frombuffer(b"".join(links), np.int64)))
        for word in new:
            if len(word) > KNOWN_LENGTH:
                del self.known[word]
        return out


# ---------------------------------------------------------------- blocks

class BlockWriter:
    """Collects aligned documents and writes them as blocks, each with a dictionary of its links."""

    def __init__(self):
        self.number = TaskContext.get().partitionId() << 32
        self.rows: list[tuple[int, Closed]] = []
        self.size = 0

    def add(self, doc_id: int, found: Closed, size: int) -> Iterator[pa.RecordBatch]:
        digest = hashlib.sha256(found.shown[:-1]).hexdigest() if found.n_groups else ""
        self.rows.append((doc_id, found, digest))
        found.shown = b""
        self.size += size
        if len(self.rows) == BLOCK_DOCUMENTS or self.size >= BLOCK_CHARACTERS:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.rows:
            return
        per_doc = [np.unique(found.links) for _, found, _ in self.rows]
        pairs, n_docs = np.unique(np.concatenate(per_doc), return_counts=True)
        links = np.searchsorted(pairs, np.concatenate([found.links for _, found, _ in self.rows]))
        row = {"block": self.number, "doc_id": [r[0] for r in self.rows],
               "n_a": [r[1].n_a for r in self.rows], "n_b": [r[1].n_b for r in self.rows],
               "n_groups": [r[1].n_groups for r in self.rows],
               "n_links": [len(r[1].links) for r in self.rows], "groups_sha256": [r[2] for r in self.rows],
               "links": links.astype(np.int32).tobytes(), "pairs": pairs, "pair_docs": n_docs}
        longs = pa.list_(pa.int64())
        kinds = {"block": pa.int64(), "groups_sha256": pa.list_(pa.string()), "links": pa.binary()}
        yield pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k, longs)) for k, v in row.items()],
                                         names=list(row))
        self.number, self.rows, self.size = self.number + 1, [], 0


def align_short(documents: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Blocks of documents that are one byte range each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, writer = WordAligner(pair.tools), BlockWriter()
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCUMENTS):
                ids, texts = (column.to_pylist() for column in batch.slice(at, BATCH_DOCUMENTS).columns)
                for doc_id, text, found in zip(ids, texts, aligner.align(texts)):
                    yield from writer.add(doc_id, found, len(text or ""))
        yield from writer.flush()

    return documents.mapInArrow(run, BLOCKS)


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, str, int, int]]:
    """A spaced text in ranges of about ``size`` characters: the part and first byte of A, then of B.

    Each tokenizer's parts end at the next place where it starts afresh, so they need not end together.
    Text without such a place stays in one part.
    """
    at_a = at_b = start_a = start_b = 0
    for limit in range(size, len(text) + size, size):
        ends = [found.end() if (found := cut.search(text, max(limit - 1, at))) else len(text)
                for cut, at in ((BYTE_CUT, at_a), (PIECE_CUT, at_b))]
        if limit >= len(text):
            ends = [len(text)] * 2
        part_a, part_b = text[at_a:ends[0]], text[at_b:ends[1]]
        yield part_a, part_b, start_a, start_b
        at_a, at_b = ends
        start_a, start_b = start_a + len(part_a.encode()), start_b + len(part_b.encode())


def align_long(documents: DataFrame, pair: TokenizerPair, size: int) -> DataFrame:
    """Blocks of documents with several byte ranges, each range tokenised in a task of its own."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part, (a, b, start_a, start_b) in enumerate(byte_ranges(" " + text.as_py(), size)):
                    yield pa.RecordBatch.from_pylist([{
                        "text_row": row, "doc_id": doc_id, "part": part, "fragment":
                        pickle.dumps((a, b, start_a, start_b))}], schema)
                row += 1

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = pair.tools
        for batch in batches:
            for row in batch.to_pylist():
                stretch, same = tokenizers.tokens(*pickle.loads(row["fragment"]))
                row["fragment"] = pickle.dumps(fragment_of(stretch, tokenizers, same))
                yield pa.RecordBatch.from_pylist([row], schema)

    def join(rows: pa.Table) -> pa.Table:
        tokenizers, rows = pair.tools, rows.sort_by("part").to_pylist()
        found = functools.reduce(lambda x, y: join_fragments(x, y, tokenizers),
                                 (pickle.loads(row["fragment"]) for row in rows))
        return pa.Table.from_pylist([rows[0] | {"part": rows[0]["part"] // FAN_IN,
                                                "fragment": pickle.dumps(found)}], schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, writer = pair.tools, BlockWriter()
        writer.number -= 1 << 62  # apart from the blocks of short documents
        for batch in batches:
            for row in batch.to_pylist():
                found = whole(pickle.loads(row["fragment"]), tokenizers)
                yield from writer.add(row["doc_id"], found, len(found.links))
        yield from writer.flush()

    schema = pa.schema([("text_row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()),
                        ("fragment", pa.binary())])
    parts = materialize(documents.mapInArrow(cut, FRAGMENTS))
    last = parts.agg(F.max("part")).first()[0] or 0
    fragments = parts.repartition("text_row", "part").mapInArrow(tokenise, FRAGMENTS)
    while last:
        fragments = fragments.groupBy("text_row", F.floor(F.col("part") / FAN_IN)).applyInArrow(join, FRAGMENTS)
        last //= FAN_IN
    return fragments.mapInArrow(finish, BLOCKS)


# ---------------------------------------------------------------- documents

def answer(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block with the corpus-wide counts of their links summed up."""
    row = {name: blocks.column(name)[0].as_py() for name in blocks.column_names if name not in ("pairs", "pair_docs")}
    known = np.zeros((2, counts.num_rows + 1), np.int64)
    known[:, counts.column("at").to_numpy()] = counts.column("n").to_numpy(), counts.column("best").to_numpy()
    links = np.frombuffer(row["links"], np.int32)
    ends = np.cumsum([0, *row["n_links"]])
    count_sum, n_best = (np.diff(np.concatenate([[0], np.cumsum(k[links])])[ends]) for k in known)
    return pa.table({"doc_id": pa.array(row["doc_id"], pa.int64()), **{k: row[k] for k in BLOCK_COUNTS},
                     "n_best": n_best, "count_sum": count_sum, "groups_sha256": row["groups_sha256"]})


def align_tokens(documents: DataFrame, pair: TokenizerPair, size: int = RANGE) -> DataFrame:
    """One row per document: tokens, groups and links of its text, and what the corpus knows of the links.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups between bytes where tokens of both end,
    ``n_links`` the pairs of tokens that overlap. ``count_sum`` adds, over the links, the number of
    documents with a link between the same ids; ``n_best`` counts the links that no other partner of
    their id of A beats in that number. ``groups_sha256`` is the digest of all ids, group by group.

    Texts that are null or empty, or that the tokens do not spell again (such as those with the character
    U+2581, by which B marks spaces), have zeros and an empty digest. Rows that repeat an id are documents
    of their own. Other columns are ignored. ``size`` is the number of characters of a byte range.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    is_long = F.coalesce(F.length("text") > size, F.lit(False))
    blocks = materialize(align_short(texts.where(~is_long), pair).unionByName(
        align_long(texts.where(is_long), pair, size)))
    listed = blocks.select(F.col("block").alias("to_block"),
                           F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("at", "p"))
    listed = listed.select("to_block", "at", F.col("p.pairs").alias("pair"), F.col("p.pair_docs").alias("n"))
    counts = materialize(listed.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.shiftright("pair", 32)))
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(best, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best"))
    told = listed.drop("n").join(counts, "pair").select("to_block", "at", "n", "best")
    return blocks.groupBy("block").cogroup(told.groupBy("to_block")).applyInArrow(answer, RESULT)
