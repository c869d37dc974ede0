"""Token alignment against a plain walk over the tokens that the libraries make."""

from __future__ import annotations

import functools
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tessera.llm import token_alignment as ta

from .rows import documents, odd_texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.exists(os.path.join(FOLDER, "byte_bpe_50k.json")),
                                reason="no vocabularies in TOKENIZER_DIR")
TEXTS = odd_texts() + ["<s> </s> <|endoftext|>", "a ▁ b", "  two  spaces ", "trailing ", "\n\nlines\r\n of\ttabs ",
                       "don't we'll ", "日本語のテキスト" * 40]


def plain_alignment(texts: list[str | None]) -> dict[int, tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    pair = ta.read_tokenizers()
    bytes_a, bytes_b = {i: t for t, i in pair.ranks.items()}, ta.OpenTokenizers(pair).bytes_b
    found, counts = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text or "")
        groups, links = [([], [])], set()
        if text and b"".join(bytes_b[i] for i in ids_b) == (" " + text).encode():
            # the tokens of each byte; a group ends where both tokens do
            spans = [[(i, k) for k, i in enumerate(ids) for _ in surface[i]] for ids, surface in
                     ((ids_a, bytes_a), (ids_b, bytes_b))]
            for at, (x, y) in enumerate(zip(*spans)):
                links.add((x, y))
                ends = [at + 1 == len(s) or s[at + 1] != s[at] for s in spans]
                for end, token, side in zip(ends, (x, y), groups[-1]):
                    side += [token[0]] if end else []
                if all(ends):
                    groups.append(([], []))
        else:
            ids_a = ids_b = []
        links = [(x[0], y[0]) for x, y in links]
        counts.update(set(links))
        found.append((ids_a, ids_b, groups[:-1], links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    shown = lambda groups: ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
    return {doc: (len(x), len(y), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links),
                  sum(counts[p] for p in links), hashlib.sha256(shown(groups).encode()).hexdigest() if groups else "")
            for doc, (x, y, groups, links) in enumerate(found, 1)}


@pytest.mark.parametrize("size", [ta.RANGE, 700])
def test_alignment_equals_a_plain_walk(spark, size):
    found = ta.align_tokens(documents(spark, TEXTS), ta.read_tokenizers(), size)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain_alignment(TEXTS)
    assert ta.align_tokens(documents(spark).limit(0), ta.read_tokenizers(), size).count() == 0


def test_fragments_join_in_any_order():
    tools, pick = ta.OpenTokenizers(ta.read_tokenizers()), random.Random(4)
    text = " " + TEXTS[6] + TEXTS[-1]
    tokens, _ = tools.tokens(text, text)
    expected = ta.close(tokens, tools)
    for _ in range(20):
        cuts = sorted(pick.sample(range(1, len(text.encode())), 9))
        # each tokenizer's tokens are cut at places of its own
        parts = [ta.Stretch(*(v for ids, ends, shift in ((tokens.a, tokens.ends_a, 0), (tokens.b, tokens.ends_b, 7))
                              for keep in [(ends > low + shift * (low >= 0)) & (ends <= high + shift)]
                              for v in (ids[keep], ends[keep])))
                 for low, high in zip([-1, *cuts], [*cuts, 10**9])]
        fragments = [ta.fragment_of(p, tools) for p in parts]
        join = functools.partial(ta.join_fragments, tokenizers=tools)
        while len(fragments) > 1:
            at = pick.randrange(len(fragments) - 1)
            fragments[at:at + 2] = [join(*fragments[at:at + 2])]
        found = ta.whole(fragments[0], tools)
        assert found.shown == expected.shown and np.array_equal(found.links, expected.links)
