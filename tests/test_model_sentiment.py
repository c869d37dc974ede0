"""Sentiment from a user-supplied sentence classifier, checked against a plain Python version."""

from __future__ import annotations

import re

from tessera.functions.models import WordListClassifier

# Made-up posts for the test, with null, blank and mark-only texts.
ROWS = [(1, "Good day. Bad night!"), (2, None), (3, "   "), (4, "?!"), (5, "great great great"),
        (6, "terrible. awful... worst!!"), (7, "plain words here")]


def length_classifier():
    """Stub model: the class is the sentence length modulo 5."""
    return lambda sentences: [len(s) % 5 for s in sentences]


def test_word_list_classifier():
    classify = WordListClassifier(["good"], ["bad"])
    assert classify(["good good good", "bad", "", "good bad"]) == [4, 1, 2, 2]
