"""Piece encoding against the sentencepiece library, and its exact round trip."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest

from tessera.llm.pieces import Encoder, decode_documents, encode_documents, read_vocabulary

from .rows import documents, odd_texts

sentencepiece = pytest.importorskip("sentencepiece")
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="no model file in TOKENIZER_DIR")
TEXTS = [t or "" for t in odd_texts()] + [
    " leading  and   trailing   ", "a" * 300, "ab" * 500 + " " * 50, "\n\n\t code(x) == 1;",
    "".join(random.Random(1).choices("etaoinshr ", k=9_000))]


def test_bpe_ids_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    encoder = Encoder(read_vocabulary(MODEL))
    for text, ids in zip(TEXTS, encoder.encode(TEXTS)):
        assert ids.tolist() == library.encode(text)
        assert encoder.decode(ids) == text


def test_long_texts_without_spaces_take_seconds():
    pick = random.Random(2)
    script = "".join(pick.choices(["var", "x1", "=", ";", "return", "(", ")", "Ünï", "汉字", "aaaa", "\n"], k=300_000))
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = [script, "a" * 5_001, "=" * 1_234, "".join(pick.choices("ab", k=3_000)), "汉" * 2_000]
    started = time.monotonic()
    found = Encoder(read_vocabulary(MODEL)).encode(texts)
    assert time.monotonic() - started < 60
    assert all(ids.tolist() == library.encode(text) for text, ids in zip(texts, found))


def test_unigram_scores_equal_the_library(tmp_path):
    # The same pieces, read as a unigram vocabulary with made-up scores.
    from sentencepiece import sentencepiece_model_pb2 as proto

    with open(MODEL, "rb") as file:
        model = proto.ModelProto.FromString(file.read())
    model.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -3 - min(abs(piece.score), 4e4) ** 0.5 / 12
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    encoder = Encoder(read_vocabulary(str(path)))
    total = lambda ids: sum(library.get_score(int(i)) for i in ids)
    for text, ids in zip(TEXTS, encoder.encode(TEXTS)):
        assert encoder.decode(ids) == text
        if text.isascii() and "\n" not in text and "\t" not in text:
            assert np.isclose(total(ids), total(library.encode(text)), rtol=1e-5)


def test_documents_round_trip(spark):
    vocabulary = read_vocabulary(MODEL)
    encoded = encode_documents(documents(spark), vocabulary)
    assert encoded.where("not round_trip").count() == 0
    decoded = decode_documents(encoded.drop("text"), vocabulary)
    assert {r.doc_id: r.text for r in decoded.collect()} == {
        i: t or "" for i, t in enumerate(odd_texts(), 1)}
    assert encode_documents(documents(spark).limit(0), vocabulary).count() == 0


def test_pieces_are_looked_up_directly(monkeypatch):
    vocabulary, searched, search = read_vocabulary(MODEL), [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda keys, sought: searched.append(len(sought)) or search(keys, sought))
    unknown = vocabulary.keys + np.uint64(1)
    found = vocabulary.find(np.concatenate([vocabulary.keys, unknown]))
    assert found.tolist() == [*range(len(unknown)), *[-1] * len(unknown)]
    assert sum(searched) < len(unknown) / 5
