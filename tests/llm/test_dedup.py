"""Exact and near deduplication against brute force over all pairs of small tables."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tessera.llm.near_dedup import Block, drop_near_duplicates, linked_clusters, near_duplicates

from .rows import documents, odd_texts, sentence


def brute_components(texts: dict[int, str | None], words: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        w = [x.lower() for x in (text or "").encode().split()]
        runs = {tuple(w[k:k + words]) for k in range(len(w) - words + 1)}
        sets[i] = runs or ({tuple(w)} if w else set())
    root = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(spark, words):
    texts = dict(enumerate(odd_texts(), 1))
    found = {r.doc_id: r for r in near_duplicates(documents(spark), words).collect()}
    assert {i: r.component_id for i, r in found.items()} == brute_components(texts, words)
    assert all(r.kept == (i == r.component_id) for i, r in found.items())
    assert found[1].n_shingles == found[2].n_shingles == found[3].n_shingles == 0


def test_groups_larger_than_a_block_lose_no_link(spark):
    base = sentence(9, 100)
    texts = [" ".join(w if (i * 7 + k * 13) % 101 > i % 9 else f"v{i}" for k, w in enumerate(base))
             for i in range(60)]
    found = near_duplicates(documents(spark, texts), 2, block_shingles=700).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_components(dict(enumerate(texts, 1)), 2)


def test_documents_that_share_boilerplate_are_not_all_compared():
    random = np.random.default_rng(6)
    shared = np.arange(180, dtype=np.uint64)
    sets = [np.union1d(shared, random.integers(200, 1 << 60, 120).astype(np.uint64)) for _ in range(3_000)]
    sets += [np.union1d(s[5:], random.integers(200, 1 << 60, 5).astype(np.uint64)) for s in sets[:50]]
    block = Block(sets, 80)
    assert sum(np.isin(block.index, block.ranks[:180])) == 0  # no boilerplate among the indexed shingles
    found = linked_clusters(sets, 80)
    assert found[:3_000].tolist() == list(range(3_000)) and found[3_000:].tolist() == list(range(50))


@pytest.mark.parametrize("seed", range(5))
def test_clusters_in_a_block_match_all_pairs(seed):
    random = np.random.default_rng(seed)
    sets = [np.unique(random.integers(0, 40, random.integers(1, 40)).astype(np.uint64))
            for _ in range(80)]
    found = linked_clusters(sets, 60)
    expected = np.arange(80)
    for a in range(80):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 60 * (len(sets[a]) + len(sets[b]) - both):
                expected[expected == expected[a]] = expected[b]
    assert all((found == found[i]).tolist() == (expected == expected[i]).tolist() for i in range(80))


def test_dropping_near_duplicates_keeps_columns_and_rows_without_id(spark):
    docs = documents(spark)
    more = docs.unionByName(docs.where("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long")))
    kept = drop_near_duplicates(more, 5)
    assert kept.columns == docs.columns
    assert kept.where("doc_id is null").count() == 1
    assert kept.count() == 1 + near_duplicates(docs, 5).where("kept").count()


def test_exact_duplicates_match_brute_force(spark):
    texts = odd_texts()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for content_hash in (F.md5, lambda text: F.lit("equal")):  # the second collides for all texts
        found = exact_duplicates(documents(spark), content_hash).collect()
        assert len(found) == len(texts)
        for r in found:
            text = plain[r.doc_id - 1]
            assert (r.keep_id, r.group_size) == (plain.index(text) + 1, plain.count(text))
            assert r.kept == (r.doc_id == r.keep_id)
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_exact_duplicates(spark):
    docs = documents(spark)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    expected = exact_duplicates(docs).where("kept").select("doc_id")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in expected.collect())


def test_dropping_exact_duplicates_leaves_columns_of_any_name_alone(spark):
    docs = documents(spark)
    names = ["content_hash", "text_sha256", "normal_text", "keep_id", "group_size", "document"]
    named = docs.select("*", *[F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names])
    kept = drop_exact_duplicates(named)
    assert kept.columns == named.columns
    rows = kept.collect()
    assert len(rows) == drop_exact_duplicates(docs).count()
    assert all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names)


def test_empty_tables(spark):
    empty = documents(spark).limit(0)
    assert near_duplicates(empty).count() == 0
    assert exact_duplicates(empty).count() == 0
    assert drop_exact_duplicates(empty).count() == drop_near_duplicates(empty).count() == 0
