"""Packing: optimal boundaries by exhaustive search, whole and bounded batches."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.packing import best_boundaries, pack_documents, pack_sequences, word_count
from tessera.llm.pieces import encode_documents, read_vocabulary

from .rows import documents, odd_texts

needs_model = pytest.mark.skipif(
    not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")),
    reason="no model file in TOKENIZER_DIR")


def test_boundaries_have_the_least_padding():
    random = np.random.default_rng(2)
    for _ in range(20):
        longest = np.sort(random.choice(np.arange(1, 60), 9, replace=False))
        counts = random.integers(1, 30, 9)
        pad = lambda ends: sum(n * (min(e for e in ends if e >= size) - size)
                               for size, n in zip(longest, counts))
        least = min(pad([*some, longest[-1]]) for k in range(3) for some in combinations(longest[:-1], k))
        found = best_boundaries(longest, counts, 3)
        assert pad(found) == least and found[-1] == longest[-1] and len(found) <= 3


def test_boundaries_beyond_short_lengths_equal_the_plain_recurrence():
    random = np.random.default_rng(5)
    for buckets, most in [(1, 500), (2, 3_000), (5, 20_000), (16, 300), (400, 900)]:
        lengths = np.sort(random.choice(most, 250, replace=False))
        counts = random.integers(1, 1_000, 250)
        counts[100] = 10**6
        n, t = (np.concatenate([[0], np.cumsum(v)]) for v in (counts, counts * lengths))
        least = np.array([0] + [10**18] * 250)
        for _ in range(min(buckets, 250)):
            least = np.array([0] + [min(least[i] + lengths[j] * (n[j + 1] - n[i]) - (t[j + 1] - t[i])
                                        for i in range(j + 1)) for j in range(250)])
        found = np.array(best_boundaries(lengths, counts, buckets))
        padded = found[np.searchsorted(found, lengths)]
        assert ((padded - lengths) * counts).sum() == least[-1] and len(found) <= buckets


def test_batches_hold_every_row_within_the_budget(spark):
    lengths = [(i, (i * 37) % 900 if i % 50 else 5_000) for i in range(3_000)] + [(7, None), (8, 0)]
    rows = pack_sequences(spark.createDataFrame(lengths, "doc_id long, length long"), 6, 4_096).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == sorted((i, n or 0) for i, n in lengths)
    batches = {}
    for r in rows:
        assert r.length <= r.padded_length
        batches.setdefault((r.bucket, r.part, r.batch), []).append(r.padded_length)
    assert all(sum(b) <= 4_096 or len(b) == 1 for b in batches.values())
    assert len({r.bucket for r in rows}) == 6


def test_words_of_odd_documents(spark):
    words = word_count(F.col("text"))
    found = {r.doc_id: r.length for r in pack_documents(documents(spark), length=words).collect()}
    assert found == {i: len((t or "").encode().split()) for i, t in enumerate(odd_texts(), 1)}
    assert pack_documents(documents(spark).limit(0), length=words).count() == 0


@needs_model
def test_lengths_are_tokens_of_the_encoder(spark):
    table = documents(spark, ["春眠不覺曉處處聞啼鳥" * 40, "a=b;c(d);" * 90, "two words", None])
    found = {r.doc_id: r.length for r in pack_documents(table).collect()}
    assert found == {r.doc_id: r.n_tokens for r in encode_documents(table, read_vocabulary()).collect()}
    assert found[1] > 100 and found[2] > 100 and found[4] == 0


@needs_model
def test_batches_hold_the_texts_of_repeated_and_missing_ids(spark):
    texts = ["one", "two words", "and three words", None]
    table = spark.createDataFrame(list(zip([1, 1, None, None], texts)), "doc_id long, text string")
    rows = corpus_pipeline.packing(spark, table, "").collect()
    assert sorted((r.text or "", r.doc_id or 0) for r in rows) == [
        ("", 0), ("and three words", 0), ("one", 1), ("two words", 1)]
    assert all(r.batch is not None for r in rows)
