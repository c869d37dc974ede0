"""Quality rules, quality and toxicity models: exact counts, constraints, held-out accuracy."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm.boosted_trees import grow_trees
from tessera.llm.quality_model import fit_quality, score_quality
from tessera.llm.quality_rules import apply_quality_rules, document_statistics, fit_quality_trees
from tessera.llm.queries import fold
from tessera.llm.toxicity import HINT, INSULT, Classes, clause_counts, fit_toxicity, score_toxicity

from .rows import documents, odd_texts


def plain_counts(text: str | None) -> list[int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(again)]


def test_document_counts_match_their_definition():
    for text in [*odd_texts(), "a b c a b c", "a a a a", "x y z x y", "  a b"]:
        assert document_statistics(text)[0] == plain_counts(text), text


def test_trees_learn_and_keep_their_direction():
    random = np.random.default_rng(3)
    x = random.random((4_000, 3))
    y = ((x[:, 0] < 0.4) ^ (random.random(4_000) < 0.05)).astype(float)
    trees = grow_trees(x[:3_000], y[:3_000], np.array([-1, 0, 1]))
    assert ((trees.score(x[3_000:]) > 0.5) == (y[3_000:] > 0)).mean() > 0.92
    line = np.linspace(0, 1, 200)
    for at in random.random((20, 3)):
        for feature, way in ((0, -1), (2, 1)):
            rows = np.repeat(at[None], 200, axis=0)
            rows[:, feature] = line
            assert (way * np.diff(trees.score(rows)) >= -1e-12).all()


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    kept = apply_quality_rules(docs, fit_quality_trees(docs, labels)).collect()
    for r in kept:
        counts = plain_counts(odd_texts()[r.doc_id - 1])
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r.n_words == counts[0] and r.kept == (not r.base_failed)
    for scored, column in ((score_quality(docs, fit_quality(docs, labels)), "quality_score"),
                           (score_toxicity(docs, fit_toxicity(docs, labels)), "toxicity")):
        assert scored.where(f"{column} between 0 and 1").count() == len(odd_texts())
    empty = docs.limit(0)
    assert score_quality(empty, fit_quality(empty, labels)).count() == 0
    assert apply_quality_rules(empty, fit_quality_trees(empty, labels)).count() == 0


def test_clauses_are_told_apart():
    classes = Classes({"quibb": HINT, "quabb": INSULT})  # made-up stems
    assert clause_counts("You are an idiot. What a clown!", classes) == [1, 1, 0, 0, 0, 0]
    assert clause_counts("You are not an idiot\nShe said idiot", classes) == [0, 0, 1, 1, 0, 0]
    assert clause_counts("I will hurt you. I never hurt you; it hurt", classes) == [0, 0, 0, 0, 1, 0]
    assert clause_counts("Quibbling. You quabber, quibble!", classes) == [0, 1, 0, 0, 0, 1]
    assert clause_counts(None, classes) == [0] * 6


@pytest.mark.parametrize("fit, score, label, column, least", [
    (fit_quality, score_quality, "quality", "quality_score", 0.95),
    (fit_toxicity, score_toxicity, "toxic", "toxicity", 0.95)])
def test_held_out_accuracy(spark, data_root, fit, score, label, column, least):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = fit(docs, labels.where(fold(4) != 2))
    tested = score(docs.join(labels.where(fold(4) == 2), "doc_id"), model).toPandas()
    right = (tested[column] >= 0.3) == (tested[label] == 1)
    assert right.mean() > least
