"""Sentence classifiers that can stand in for a pretrained sentiment model.

A classifier is any callable from a list of sentences to a list of classes on the scale
0 (very negative) to 4 (very positive). Jobs take a *factory* returning one, so a real model
is loaded once per task on the executors, for example::

    def load():
        session = onnxruntime.InferenceSession("/shared/models/sentiment.onnx")
        return lambda sentences: predict(session, sentences)

``WordListClassifier`` is a small self-contained classifier for runs without a model file.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

_WORD = re.compile(r"[a-z0-9_]+")

# A small built-in list of plainly positive and negative English words, used only when no
# model is supplied.
POSITIVE_WORDS = ("good", "great", "love", "happy", "nice", "best", "excellent", "wonderful",
                  "amazing", "fun", "enjoy", "glad", "perfect", "beautiful", "awesome")
NEGATIVE_WORDS = ("bad", "terrible", "hate", "sad", "awful", "worst", "poor", "angry", "boring",
                  "ugly", "horrible", "wrong", "sick", "annoying", "disappointing")


class WordListClassifier:
    """Class = 2 + (positive words) - (negative words) in a sentence, clamped to 0-4."""

    def __init__(self, positive: Iterable[str], negative: Iterable[str]):
        self.positive = frozenset(w.lower() for w in positive)
        self.negative = frozenset(w.lower() for w in negative)

    @classmethod
    def default(cls) -> "WordListClassifier":
        return cls(POSITIVE_WORDS, NEGATIVE_WORDS)

    def __call__(self, sentences: list[str]) -> list[int]:
        out = []
        for sentence in sentences:
            words = _WORD.findall((sentence or "").lower())
            score = sum(w in self.positive for w in words) - sum(w in self.negative for w in words)
            out.append(max(0, min(4, 2 + score)))
        return out
