"""Format conversations as training text with a loss mask over what the assistant says.

A turn is written as ``<|role|>``, its text and ``<|end|>``, each mark followed by a newline. In
roles and texts a backslash becomes two and a vertical bar ``\\p``, so no text can imitate a mark
and the original comes back exactly.

Texts are assembled by column: numpy computes the length of every segment and where it starts, and
copies all headers, contents and end marks of a batch into one buffer that becomes an Arrow array.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .batches import append_columns

END = b"<|end|>\n"
TURN = re.compile(r"<\|([^|]*)\|>\n([^|]*)<\|end\|>\n")
SPEAKER = "assistant"


def escaped(values: pa.Array) -> pa.Array:
    """Texts without vertical bars, from which :func:`unescaped` restores them; null is empty."""
    return pc.replace_substring(pc.replace_substring(pc.fill_null(values, ""), "\\", "\\\\"),
                                "|", "\\p")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "|" if m[1] == "p" else m[1], text)


def scatter(target: np.ndarray, at: np.ndarray, texts: pa.Array, sizes: np.ndarray) -> None:
    """Copy each text to its place ``at`` in ``target``."""
    if not sizes.sum():
        return
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    first = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset]
    begins = np.cumsum(sizes) - sizes
    target[np.repeat(at - begins, sizes) + np.arange(sizes.sum())] = data[first:first + sizes.sum()]


def assemble(turns: pa.Table) -> pa.RecordBatch:
    """One row for each conversation of ``turns`` (conv_id, role, text), which lie together."""
    conv = turns.column("conv_id").to_numpy()
    role, text = (escaped(turns.column(name).combine_chunks()) for name in ("role", "text"))
    header = pc.binary_join_element_wise("<|", role, "|>\n", "")
    sizes = np.stack([pc.binary_length(header), pc.binary_length(text),
                      np.full(len(conv), len(END))], axis=1).astype(np.int64)
    ends = np.cumsum(sizes.ravel()).reshape(sizes.shape)
    starts = ends - sizes
    buffer = np.empty(int(ends[-1, -1]), np.uint8)
    scatter(buffer, starts[:, 0], header, sizes[:, 0])
    scatter(buffer, starts[:, 1], text, sizes[:, 1])
    buffer[starts[:, 2:] + np.arange(len(END))] = np.frombuffer(END, np.uint8)
    first = np.nonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))[0]
    offsets = np.append(starts[first, 0], ends[-1, -1]).astype(np.int64)
    whole = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(buffer))

    chars = np.stack([pc.utf8_length(header), pc.utf8_length(text), sizes[:, 2]], axis=1)
    after = np.cumsum(chars.ravel()).reshape(chars.shape)
    turns_of = np.diff(np.append(first, len(conv)))
    after -= np.repeat(after[first, 0] - chars[first, 0], turns_of)[:, None]
    spoken = pc.equal(pc.fill_null(turns.column("role"), ""), SPEAKER).to_numpy()
    per_conv = np.add.reduceat(spoken.astype(np.int64), first)
    at = pa.array(np.concatenate([[0], np.cumsum(per_conv)]), pa.int32())
    spans = [pa.ListArray.from_arrays(at, pa.array(after[spoken, i], pa.int64())) for i in (0, 1)]
    return pa.RecordBatch.from_arrays([pa.array(conv[first]), whole.cast(pa.string()), *spans],
                                      names=["conv_id", "text", "loss_starts", "loss_ends"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, text, loss_starts, loss_ends), one row per conversation of ``turns``.

    ``turns`` holds (conv_id, turn, role, text); turns go by ``turn``, a missing number first, then
    by role and text where numbers repeat. Null roles and texts are empty, repeated rows are turns
    of their own, rows without ``conv_id`` are left out and other columns are ignored. The loss mask
    lists where each assistant text starts and ends in ``text``, in code points.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            ids = batch.column("conv_id").to_numpy()
            if not len(ids):
                continue
            cut = int(np.searchsorted(ids, ids[-1]))
            if cut or (waiting and waiting[-1].column("conv_id")[-1].as_py() != ids[0]):
                if whole := [*waiting, *([batch.slice(0, cut)] if cut else [])]:
                    yield assemble(pa.Table.from_batches(whole))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield assemble(pa.Table.from_batches(waiting))

    order = ["conv_id", "turn", "role", "text"]
    return (turns.where("conv_id is not null").select(order).repartition("conv_id")
            .sortWithinPartitions(order).drop("turn")
            .mapInArrow(run, "conv_id bigint, text string, loss_starts array<bigint>, "
                             "loss_ends array<bigint>"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescaped(role), unescaped(said)) for role, said in TURN.findall(text)]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe each conversation as read back from its formatted text.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): digests of
    all turns and of the text under the loss mask, to compare a corpus before and after formatting.
    """
    def start():
        def digest(texts, starts, ends):
            rows = []
            for text, begin, end in zip(texts, starts, ends):
                said = read_turns(text)
                loss = "".join(unescaped(text[a:b]) for a, b in zip(begin, end))
                whole = "".join(f"{role}\n{content}\n" for role, content in said)
                rows.append((len(said), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            return list(zip(*rows))
        return digest

    fields = {"n_turns": "bigint", "turns_sha256": "string", "loss_chars": "bigint",
              "loss_sha256": "string", "formatted_chars": "bigint"}
    return (append_columns(format_conversations(turns), ["text", "loss_starts", "loss_ends"],
                           fields, start).select("conv_id", *fields))
