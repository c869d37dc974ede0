"""Ranked search against a plain loop over all documents and items."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tessera.llm import ranked_search
from tessera.llm.ranked_search import rank_documents

from .rows import documents, odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if terms(t)]
    total, length = len(held), sum(n for *_, n in held)
    df, rows = Counter(t for _, c, _ in held for t in c), []
    for item, text in items.items():
        scores = []
        for doc, counts, n in held:
            damping = 8 * (10 + 90 * n * total // length)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + damping)) for t in set(terms(text)) & counts.keys())
            if score:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block, bundle", [(4096, 256), (3, 2)])
def test_ranking_equals_a_plain_loop(spark, monkeypatch, block, bundle):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", bundle)
    texts = odd_texts() * 2  # repeated texts tie
    words = terms(odd_texts()[6])
    items = {1: " ".join(words[:30]), 2: "ONE two", 3: None, 4: "", 5: "unheard-of", 6: "ünïcödé one;one", 7: words[0]}
    given = spark.createDataFrame([(i, t, "extra") for i, t in items.items()], "item_id long, text string, score string")
    for k in (2, 10):
        found = rank_documents(documents(spark, texts), given, k)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == plain_ranking(list(enumerate(texts, 1)), items, k)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert rank_documents(documents(spark).limit(0), items).count() == 0
    assert rank_documents(documents(spark), items.limit(0)).count() == 0
