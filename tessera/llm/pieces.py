"""Encode texts into SentencePiece ids and back, many words at a time in numpy.

A text is cut into words, each with the spaces before it; no piece of a supported vocabulary
reaches over such a cut. New words are encoded together and remembered for the rest of the task.

* Unigram vocabularies: a batched Viterbi search. Words of one length advance together; the hashes
  of all substrings that end at a position are looked up among the sorted piece keys, and the best
  score's start is stored as a back-pointer.
* BPE vocabularies define an encoding by merges, which the best total score does not reproduce.
  Their words also advance together: each step looks up every adjacent pair among the same sorted
  keys and merges the pair that scores best in its word. A very long word, such as a text without
  spaces, would need about as many steps as it has characters. It takes its pairs from a queue instead.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import append_columns

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
BASE = np.uint64(0x9E3779B97F4A7C15)
SLOT_SHIFT = np.uint64(44)  # leaves the leading 20 bits of a hash
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64
QUEUED_LENGTH = 1_000  # words longer than this merge by a queue


def symbol_hashes(text: str) -> np.ndarray:
    """A 64-bit number for each code point."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    code = (code + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    return code ^ (code >> np.uint64(31))


@dataclass
class Vocabulary:
    """Pieces of a SentencePiece model, found by the hash of their characters."""

    bpe: bool
    keys: np.ndarray       # sorted hashes of the pieces that text can match
    ids: np.ndarray        # piece ids in the order of keys
    scores: np.ndarray     # piece scores in the order of keys
    final: np.ndarray      # no piece that contains this one scores higher, in the order of keys
    powers: np.ndarray     # BASE to the power of 0, 1, ... longest piece
    bytes_at: np.ndarray   # piece id of each byte value
    surface: list[bytes]   # UTF-8 bytes that each id decodes to

    @cached_property
    def places(self) -> dict[int, int]:
        """The place of each key in ``keys``."""
        return {key: place for place, key in enumerate(self.keys.tolist())}

    @cached_property
    def byte_ids(self) -> list[bytes]:
        """The piece id of each byte value, as the bytes of a 32-bit number."""
        return [i.tobytes() for i in self.bytes_at]

    @cached_property
    def slots(self) -> tuple[np.ndarray, np.ndarray]:
        """For each value of a hash's leading bits: the place of a key that has them, and whether several have."""
        slot = self.keys >> SLOT_SHIFT
        first, several = np.zeros(1 << 20, np.int64), np.zeros(1 << 20, bool)
        first[slot] = np.arange(len(slot))
        several[slot[1:][slot[1:] == slot[:-1]]] = True
        return first, several

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places in ``keys``, -1 where there is no such piece."""
        first, several = self.slots
        slot = hashes >> SLOT_SHIFT
        at = first[slot]
        found = np.where(self.keys[at] == hashes, at, -1)
        rest = np.nonzero(several[slot] & (found < 0))
        at = np.searchsorted(self.keys, hashes[rest]).clip(max=len(self.keys) - 1)
        found[rest] = np.where(self.keys[at] == hashes[rest], at, -1)
        return found


def text_hash(text: str) -> np.uint64:
    total = np.zeros(1, np.uint64)
    for h in symbol_hashes(text):
        total = total * BASE + h
    return total[0]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file with byte fallback and no text normalisation.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = proto.ModelProto.FromString(file.read())
    kinds, spec = proto.ModelProto.SentencePiece, model.normalizer_spec
    if (spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix
            or not model.trainer_spec.byte_fallback
            or any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces)):
        raise ValueError(f"{path} normalises text, joins words or has no byte fallback")
    plain = {p.piece: (i, p.score) for i, p in enumerate(model.pieces)
             if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
    not_final = {part for piece, (_, score) in plain.items() for cut in range(1, len(piece))
                 for part in (piece[:cut], piece[cut:])
                 if part in plain and plain[part][1] <= score}
    keys = np.array([text_hash(piece) for piece in plain])
    order = np.argsort(keys)
    surface = [p.piece.replace(SPACE, " ").encode() if p.type in (kinds.NORMAL, kinds.USER_DEFINED)
               else bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else b""
               for p in model.pieces]
    powers = np.full(max(map(len, plain)) + 1, BASE)
    powers[0] = 1
    return Vocabulary(
        model.trainer_spec.model_type == proto.TrainerSpec.BPE, keys[order],
        np.array([i for i, _ in plain.values()], np.int32)[order],
        np.array([s for _, s in plain.values()])[order],
        np.array([piece not in not_final for piece in plain])[order], np.cumprod(powers),
        np.array([i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE], np.int32), surface)


def spelled(v: Vocabulary, text: str, cuts: np.ndarray, places: np.ndarray) -> bytes:
    """Ids of the segments of ``text`` that start at ``cuts``; unknown ones by their UTF-8 bytes."""
    bounds = [*cuts.tolist(), len(text)]
    ids = v.ids[places].tobytes()
    return b"".join([ids[4 * i:4 * i + 4] if p >= 0 else
                     b"".join([v.byte_ids[x] for x in text[bounds[i]:bounds[i + 1]].encode("utf-8", "replace")])
                     for i, p in enumerate(places.tolist())])


def merge_words(v: Vocabulary, words: list[str]) -> list[bytes]:
    """Ids of each word, as bytes of 32-bit numbers, by repeated merges of the adjacent pair with the best score.

    All places of that pair merge at once where no longer piece could take precedence.
    """
    sizes = np.array([len(w) for w in words])
    word = np.repeat(np.arange(len(words)), sizes)
    begin = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = symbol_hashes("".join(words))
    length = np.ones(len(word), np.int64)
    active = np.arange(len(word))
    alive = np.ones(len(word), bool)
    changed = np.ones(len(word), bool)  # segments that are new since the last round
    joined = np.full(len(word), -1)  # place of the piece that a segment forms with the next one
    while len(active) > 1:
        a, b = active[:-1], active[1:]
        short = (word[a] == word[b]) & (length[a] + length[b] < len(v.powers))
        a, b = a[short], b[short]
        new = changed[a] | changed[b]
        left, right = a[new], b[new]
        joined[left] = v.find(hashes[left] * v.powers[length[right]] + hashes[right])
        changed[active] = False
        pair = joined[a]
        a, b, pair = a[pair >= 0], b[pair >= 0], pair[pair >= 0]
        if not len(a):
            break
        owner, score = word[a], v.scores[pair]
        heads = np.nonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))[0]
        runs = np.diff(np.append(heads, len(a)))
        where = np.nonzero(score == np.repeat(np.maximum.reduceat(score, heads), runs))[0]
        lead = np.concatenate([[True], owner[where][1:] != owner[where][:-1]])
        where = where[lead | v.final[pair[where]]]
        # of pairs that overlap, every second one merges, from the left
        chained = np.concatenate([[False], a[where][1:] == b[where][:-1]])
        at = np.arange(len(where))
        where = where[(at - np.maximum.accumulate(np.where(chained, 0, at))) % 2 == 0]
        a, b = a[where], b[where]
        hashes[a] = hashes[a] * v.powers[length[b]] + hashes[b]
        length[a] += length[b]
        changed[a] = True
        alive[b] = False
        going = np.zeros(len(words), bool)
        going[owner[where]] = True
        active = active[alive[active] & going[word[active]]]
    left = np.nonzero(alive)[0]
    places = v.find(hashes[left])
    bounds = np.searchsorted(word[left], np.arange(len(words) + 1)).tolist()
    ids = v.ids[places].tobytes()
    out = [ids[4 * i:4 * j] for i, j in zip(bounds, bounds[1:])]
    for w in set(word[left[places < 0]].tolist()):
        i, j = bounds[w], bounds[w + 1]
        out[w] = spelled(v, words[w], begin[left[i:j]], places[i:j])
    return out


def merge_long_word(v: Vocabulary, word: str) -> bytes:
    """Ids of one word, as :func:`merge_words` finds them, in time almost proportional to its length.

    Pairs wait in a queue by score, then from the left. One whose parts have merged since is passed over.
    """
    symbols, size, longest = symbol_hashes(word), len(word), len(v.powers) - 1
    pairs = v.find(symbols[:-1] * v.powers[1] + symbols[1:])
    starts = np.nonzero(pairs >= 0)[0]
    queue = list(zip((-v.scores[pairs[starts]]).tolist(), starts.tolist(), (starts + 2).tolist()))
    heapq.heapify(queue)
    hashes, powers, scores, places = symbols.tolist(), v.powers.tolist(), v.scores, v.places
    end, begin = list(range(1, size + 1)), list(range(-1, size))  # of the segment at, and before, a place
    whole = (1 << 64) - 1

    def offer(a: int, b: int) -> None:
        stop = end[b]
        if stop - a <= longest:
            place = places.get((hashes[a] * powers[stop - b] + hashes[b]) & whole)
            if place is not None:
                heapq.heappush(queue, (-float(scores[place]), a, stop))

    while queue:
        _, a, stop = heapq.heappop(queue)
        b = end[a]
        if b >= stop or b < 0 or end[b] != stop:
            continue
        hashes[a] = (hashes[a] * powers[stop - b] + hashes[b]) & whole
        end[a], end[b] = stop, -1
        if stop < size:
            begin[stop] = a
            offer(a, stop)
        if a:
            offer(begin[a], a)
    cuts = np.nonzero(np.array(end) > 0)[0]
    return spelled(v, word, cuts, v.find(np.array(hashes, np.uint64)[cuts]))


def encode_by_merges(v: Vocabulary, words: list[str]) -> list[bytes]:
    """Ids of each word by merges, long words one by one and the others together."""
    if words and max(map(len, words)) <= QUEUED_LENGTH:
        return merge_words(v, words)
    short = [w for w in words if len(w) <= QUEUED_LENGTH]
    merged = iter(merge_words(v, short) if short else [])
    return [next(merged) if len(w) <= QUEUED_LENGTH else merge_long_word(v, w) for w in words]


def viterbi_words(v: Vocabulary, words: list[str]) -> list[bytes]:
    """Ids of each word, as bytes of 32-bit numbers, with the highest total score; words of one length advance together."""
    out = [b""] * len(words)
    unknown = v.scores.min() - 10
    for size in {len(w) for w in words}:
        rows = [i for i, w in enumerate(words) if len(w) == size]
        symbols = symbol_hashes("".join(words[i] for i in rows)).reshape(len(rows), size)
        prefix = np.zeros((len(rows), size + 1), np.uint64)
        for j in range(size):
            prefix[:, j + 1] = prefix[:, j] * BASE + symbols[:, j]
        score = np.zeros((len(rows), size + 1))
        back = np.zeros((len(rows), size + 1), np.int64)
        piece = np.full((len(rows), size + 1), -1)
        for end in range(1, size + 1):
            starts = np.arange(max(0, end - len(v.powers) + 1), end)
            places = v.find(prefix[:, end, None] - prefix[:, starts] * v.powers[end - starts])
            gain = np.where(places >= 0, v.scores[places], -np.inf)
            gain[:, -1] = np.where(places[:, -1] >= 0, gain[:, -1], unknown)
            gain += score[:, starts]
            best = gain.argmax(axis=1)
            every = np.arange(len(rows))
            score[:, end], back[:, end] = gain[every, best], starts[best]
            piece[:, end] = places[every, best]
        for row, i in enumerate(rows):
            cuts, places, at = [], [], size
            while at:
                places.append(piece[row, at])
                at = back[row, at]
                cuts.append(at)
            out[i] = spelled(v, words[i], np.array(cuts[::-1]), np.array(places[::-1]))
    return out


class Encoder:
    """Encodes texts with one vocabulary and remembers the ids of short words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def _cut(self, texts: list[str | None]) -> tuple[list[list[str]], list[str]]:
        """The words of each text, whose ids are all known now, and the long ones to forget after use."""
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        cut = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list(set().union(*cut).difference(self.known))
        if new:
            search = encode_by_merges if self.vocabulary.bpe else viterbi_words
            self.known.update(zip(new, search(self.vocabulary, new)))
        return cut, [w for w in new if len(w) > CACHED_LENGTH]

    def _each(self, texts: list[str | None], use: Callable[[Iterable[bytes]], Any]) -> list:
        """``use`` of the ids of every word of each text."""
        cut, long = self._cut(texts)
        out = [use(map(self.known.__getitem__, words)) for words in cut]
        for word in long:
            del self.known[word]
        return out

    def words(self, texts: list[str | None]) -> list[list[bytes]]:
        """The ids of every word of each text, as bytes of 32-bit numbers."""
        return self._each(texts, list)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for null and empty texts."""
        return [np.frombuffer(b"".join(words), np.int32) for words in self.words(texts)]

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of ids of each text."""
        return self._each(texts, lambda words: sum(map(len, words)) // 4)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        surface = self.vocabulary.surface
        text = b"".join([surface[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``documents`` with ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` tells whether the ids decode to the text again; a text that itself contains the
    character U+2581 does not, as the vocabulary uses it for spaces. Null texts encode like empty
    ones: no ids, and true. Columns with the names of the new ones are replaced.
    """
    def start():
        encoder = Encoder(vocabulary)

        def run(texts):
            ids = encoder.encode(texts)
            sizes = [len(i) for i in ids]
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *sizes]), pa.int32()),
                pa.array(np.concatenate(ids).astype(np.int32)))
            return [lists, sizes, [encoder.decode(i) == (t or "") for i, t in zip(ids, texts)]]
        return run

    fields = {"token_ids": "array<int>", "n_tokens": "bigint", "round_trip": "boolean"}
    return append_columns(documents, ["text"], fields, start)


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, name: str = "n_tokens") -> DataFrame:
    """``documents`` with the number of tokens of each text, as :func:`encode_documents` finds it."""
    def start():
        encoder = Encoder(vocabulary)
        return lambda texts: [encoder.count(texts)]

    return append_columns(documents, ["text"], {name: "bigint"}, start)


def decode_documents(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``tokens`` with ``text``, decoded from ``token_ids``; null ids give an empty text."""
    def start():
        encoder = Encoder(vocabulary)
        return lambda rows: [[encoder.decode(np.array(ids or [], np.int64)) for ids in rows]]

    return append_columns(tokens, ["token_ids"], {"text": "string"}, start)
