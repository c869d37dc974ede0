"""Small invented tables with odd rows: nulls, empty and very long texts, ties and repeats."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, n_words string, kept string"


def sentence(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("aeinorst", k=pick.randint(3, 8))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Made-up texts; some are copies or near copies of others."""
    base = sentence(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    far = base[:40] + sentence(2, 80)
    long_text = " ".join(sentence(3, 6_000))
    texts = [None, "", "   \n\t", "one", "One", "two words", " ".join(base), " ".join(near),
             " ".join(base).upper(), "  ".join(base), " ".join(far), long_text, long_text + " end",
             "same line\n" * 60, "\n".join(base), "%%% ### | " * 80, "ünïcödé 日本語 😀 text", "x" * 5_000]
    return texts + [" ".join(base[: 100 + i] + sentence(50 + i, i)) for i in range(12)]


def documents(spark, texts=None):
    """A documents table with an extra column and columns named like results."""
    texts = odd_texts() if texts is None else texts
    rows = [(i + 1, t, None if i % 3 else "en", "7", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
