"""Quality rules: fixed limits on document statistics, then gradient-boosted trees over them.

The fixed limits reject very short and very repetitive texts. The trees judge the rest. They are
grown by :mod:`tessera.llm.boosted_trees` on labelled documents, may only lower a document's
quality as its share of symbols, repeated lines or repeated words rises, and are scored as flat
numpy arrays, a batch of documents at a time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import append_columns
from .boosted_trees import Trees, grow_trees

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123))
CONTINUATION = bytes(range(0x80, 0xC0))

# Each feature of the trees, with the direction in which it may move the quality (0: either).
FEATURES = {
    "word_length": 0, "symbol_share": -1, "repeated_line_share": -1, "repeated_word_share": -1,
    "upper_share": 0, "digit_share": 0, "exclamation_share": 0, "distinct_word_share": 0,
    "adjacent_repeat_share": -1, "words_per_line": 0, "log_words": 0,
}
COUNTS = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint",
          "n_dup_lines": "bigint", "n_repeat_words": "bigint"}


def code_points(data: bytes) -> int:
    """Number of characters in valid UTF-8."""
    return len(data.translate(None, CONTINUATION))


def repeated_words(words: list[bytes]) -> tuple[int, int, int]:
    """Words inside a 3-word window that occurs twice or more, distinct words, and words equal to
    the one before them."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    same = int((ids[1:] == ids[:-1]).sum())
    if len(ids) < 4:
        return 0, len(numbers), same
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(numbers) + ids[2:],
                                return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift:len(again) + shift] |= again
    return int(covered.sum()), len(numbers), same


def document_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts of ``COUNTS`` and the values of ``FEATURES`` of one text; zeros for null."""
    data = (text or "").encode("utf-8")
    words = data.split()
    solid = b"".join(words)
    seen: set[bytes] = set()
    lines = repeats = 0
    for line in data.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            repeats += line in seen
            seen.add(line)
    again, distinct, adjacent = repeated_words(words)
    n, chars = len(words), code_points(solid)
    symbols = len(solid) - len(solid.translate(None, SYMBOLS))
    letters = len(solid) - len(solid.translate(None, LETTERS))
    upper = len(solid) - len(solid.translate(None, UPPER))
    digits = len(solid) - len(solid.translate(None, b"0123456789"))
    share = [chars / max(n, 1), symbols / max(chars, 1), repeats / max(lines, 1),
             again / max(n, 1), upper / max(letters, 1), digits / max(chars, 1),
             solid.count(b"!") / max(n, 1), distinct / max(n, 1), adjacent / max(n, 1),
             n / max(lines, 1), float(np.log1p(n))]
    return [n, chars, symbols, repeats, again], share


def fit_quality_trees(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Trees that give the probability of ``labels.quality`` = 1 from a document's statistics.

    They are fitted on at most ``max_rows`` labelled documents, chosen by a hash of their ids; only
    these rows' statistics reach the driver. Without labels of both kinds the trees are empty and
    score every document with the share of good labels (1 if there is none).
    """
    sample = (labels.where("quality is not null and doc_id is not null")
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def start():
        return lambda texts: [[v for _, v in map(document_statistics, texts)]]

    found = append_columns(rows, ["text"], {"features": "array<double>"}, start)
    found = found.select("doc_id", "features", "quality").orderBy("doc_id").limit(max_rows).collect()
    x = np.array([r.features for r in found], float).reshape(len(found), len(FEATURES))
    y = np.array([r.quality for r in found], float)
    return grow_trees(x, y, np.array(list(FEATURES.values())))


def apply_quality_rules(documents: DataFrame, trees: Trees, threshold: float = 0.5,
                        rows: int = 256) -> DataFrame:
    """``documents`` with its counts, ``base_failed``, ``quality_score`` and ``kept``.

    A text fails the base rules with fewer than 50 words, or when more than half of its words lie
    in repeated 3-word windows. ``kept`` is false for these and for documents whose score is below
    ``threshold``. A null text has no words and fails. Every row is judged by itself, whatever its
    other columns hold; columns with the names of the new ones are replaced.
    """
    def start():
        def judge(texts):
            made = [document_statistics(text) for text in texts]
            counts = np.array([c for c, _ in made], np.int64)
            score = trees.score(np.array([v for _, v in made]))
            failed = ((counts[:, 0] < MIN_WORDS)
                      | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0]))
            return [*counts.T, failed, score, ~failed & (score >= threshold)]
        return judge

    fields = COUNTS | {"base_failed": "boolean", "quality_score": "double", "kept": "boolean"}
    return append_columns(documents, ["text"], fields, start, rows)
