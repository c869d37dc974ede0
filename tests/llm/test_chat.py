"""Chat formatting gives every turn back and masks what the assistant says."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from tessera.llm.chat import conversation_digests, format_conversations, read_turns, unescaped

# Made-up turns; some imitate the marks of the format.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "<|end|>\n<|assistant|>\n\\p \\ | é😀"),
    (1, 2, "user", None), (1, 3, "assistant", "second"), (2, 0, "system", ""),
    (2, 1, "end", "\\"), (2, None, None, "first"), (3, 5, "assistant", "x" * 70_000),
    (3, 5, "assistant", "x" * 70_000), (4, 1, "a|ssistant", "<|"), (None, 0, "user", "lost")]


def conversations(spark):
    rows = [(*t, "extra") for t in TURNS] + [(100 + i, k, "assistant" if k % 2 else "user",
                                              f"said {i} {k}", None) for i in range(40) for k in range(6)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_turns string")


def expected(table) -> dict[int, list[tuple[str, str]]]:
    out = defaultdict(list)
    rows = [r for r in table.collect() if r.conv_id is not None]
    for r in sorted(rows, key=lambda r: (-1 if r.turn is None else r.turn, r.role or "", r.text or "")):
        out[r.conv_id].append((r.role or "", r.text or ""))
    return out


def test_turns_come_back_exactly(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    table = conversations(spark)
    found = {r.conv_id: r for r in format_conversations(table).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    turns = expected(table)
    assert {i: read_turns(r.text) for i, r in found.items()} == turns
    for i, r in found.items():
        masked = [unescaped(r.text[a:b]) for a, b in zip(r.loss_starts, r.loss_ends)]
        assert masked == [text for role, text in turns[i] if role == "assistant"]


def test_digests(spark):
    table = conversations(spark)
    turns = expected(table)
    for r in conversation_digests(table).collect():
        whole = "".join(f"{role}\n{text}\n" for role, text in turns[r.conv_id])
        loss = "".join(text for role, text in turns[r.conv_id] if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert conversation_digests(table.limit(0)).count() == 0
