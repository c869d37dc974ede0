"""Suffix arrays against sorting, and repeated passages against a plain set of strings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.llm.repeated_passages import LENGTH, remove_repeats
from tessera.llm.suffix_array import common_prefixes, suffix_array

from .rows import documents, odd_texts, sentence


def test_suffixes_are_sorted_with_their_common_prefixes():
    for seed in range(60):
        pick = random.Random(seed)
        text = "".join(pick.choices("ab" if seed % 2 else "abcd", k=pick.randint(1, 200))) * (1 + seed % 3)
        symbols = [*(ord(c) for c in text), 0]
        s = np.array(symbols, np.int32)
        array = suffix_array(s, 100)
        prefixes = [tuple(symbols[i:i + 100]) for i in array]
        assert sorted(array) == list(range(len(s))) and prefixes == sorted(prefixes)
        shared = common_prefixes(s, array)
        for i, j in zip(array[1:], array):
            same = next(n for n in range(len(s)) if symbols[i + n:i + n + 1] != symbols[j + n:j + n + 1])
            assert shared[i] == same


def plain_removal(texts: list[str | None]) -> dict[int, tuple]:
    seen, rows = set(), {}
    for doc, text in enumerate(texts, 1):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - LENGTH + 1):
            window = data[at:at + LENGTH]
            if window in seen:
                gone[at:at + LENGTH] = [True] * LENGTH
            seen.add(window)
        n_spans = sum(g and not before for before, g in zip([False, *gone], gone))
        rows[doc] = len(data), sum(gone), n_spans, bytes(b for b, g in zip(data, gone) if not g)
    return rows


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 2_000, "shard_segments": 2}])
def test_removal_equals_a_plain_set_of_strings(spark, limits):
    # Made up: one line of 60 bytes and one passage of 150 bytes in many documents, and periodic texts.
    line, passage = "l" + "ine " * 15, " ".join(sentence(8, 40))[:150]
    texts = odd_texts() + ["ab" * 200, "a" * 99, "a" * 100, "a" * 101, "x" * 9_000, "ünï" * 60] + [
        " ".join([*sentence(90 + i, 20), line, *sentence(190 + i, 20), passage, *sentence(290 + i, 9)]) for i in range(20)]
    found = remove_repeats(documents(spark, texts), **limits).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_text)) for r in found} == plain_removal(texts)


def test_repeated_rows_are_one_document(spark):
    text = " ".join(sentence(5, 60))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    removed = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(rows).collect())
    assert removed == [(0, removed[0][1]), (1, removed[1][1]), (1, removed[1][1]), (2, len(text))]
    assert remove_repeats(documents(spark).limit(0)).count() == 0
