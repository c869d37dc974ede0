"""Toxicity scores from a weighted finite-state grammar over the clauses of a text.

Every word belongs to a class: insult, hint of one, threat, target, negation, reported speech or
none. One small transducer follows each class through a clause; composed, they are a single automaton
whose state at the end of a clause says what kind of clause it was, for example an insult aimed at somebody, or
one that is denied or merely quoted. The kinds are counted per document and weighted.

Labelled documents supply what a fixed word list cannot: further insults, learned as word stems so
that unseen inflections match, and the weights of the clause kinds. Stems that clean documents use now
and then as well are hints: one clause with a hint says little, many in one document say more.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import append_columns
from .near_dedup import MULTIPLIERS, Shingler

TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")
BREAK, INSULT, THREAT, TARGET, NEGATION, REPORT, HINT = range(1, 8)
# Word classes that hold without any labels.
WORD_CLASSES = {
    BREAK: ". ! ? ; \n",
    INSULT: "idiot idiots imbecile moron morons stupid dumb fool loser losers scum scumbag trash "
            "garbage worthless pathetic disgusting clown freak creep jerk bastard asshole dimwit "
            "halfwit nitwit cretin vermin despicable contemptible idiotic moronic imbeciles bastards "
            "dumm trottel dummkopf arschloch abschaum versager depp widerlich wertlos erbärmlich "
            "idiote imbécile crétin connard salaud abruti débile ordure minable pathétique "
            "idiota imbécil estúpido estúpida basura inútil patético asqueroso cabrón",
    THREAT: "kill hurt shoot stab strangle punch destroy töten umbringen tuer frapper matar golpear",
    TARGET: "you your yourself he she they them him du dich euch ihr tu toi vous usted ustedes",
    NEGATION: "not never no isn't aren't nicht kein keine pas jamais nunca",
    REPORT: "said says wrote quoted called claimed sagte schrieb disait écrit dijo escribió",
}
# Clause kinds, each with the weight it has before any labels are seen.
KINDS = {"insult": 4.0, "aimed insult": 5.0, "denied insult": 1.0, "quoted insult": 2.0,
         "aimed threat": 5.0, "hinted insult": 0.5}
STEM_LENGTHS = range(4, 8)
CACHED_WORDS = 500_000


def compose() -> tuple[list[list[int]], list[int]]:
    """Next state by [state][class], and the kind (place in KINDS, or -1) of a clause by its state.

    A state has one bit for each transducer. Negation and reported speech only count ahead of the
    insult or threat, so their transducers stop once one was read.
    """
    insult, threat, target, negation, report, hint = (1 << i for i in range(6))
    table, kinds = [], []
    for state in range(64):
        open_ = not state & (insult | threat)
        table.append([state, 0, state | insult, state | threat, state | target,
                      state | negation * open_, state | report * open_, state | hint])
        if state & insult:
            kinds.append(2 if state & negation else 3 if state & report
                         else 1 if state & target else 0)
        else:
            aimed = state & threat and state & target and not state & (negation | report)
            kinds.append(4 if aimed else 5 if state & hint else -1)
    return table, kinds


MOVES, KIND_OF = compose()


class Classes(dict):
    """Class of each lower-case word, found when first asked for; None for ordinary words."""

    def __init__(self, stems: dict[str, int]):
        super().__init__()
        self.stems = stems
        self.fixed = {w: c for c, words in WORD_CLASSES.items() for w in re.split(" ", words)}

    def __missing__(self, word: str) -> int | None:
        if len(self) > CACHED_WORDS:
            self.clear()
        found = self.fixed.get(word)
        if found is None:
            found = min(filter(None, (self.stems.get(word[:n]) for n in STEM_LENGTHS)), default=None)
        self[word] = found
        return found


def clause_counts(text: str | None, classes: Classes) -> list[int]:
    """How many clauses of each kind a text has."""
    counts, state = [0] * len(KINDS), 0
    for symbol in filter(None, map(classes.__getitem__, TOKEN.findall((text or "").lower()))):
        if symbol == BREAK and state:
            if KIND_OF[state] >= 0:
                counts[KIND_OF[state]] += 1
        state = MOVES[state][symbol]
    if KIND_OF[state] >= 0:
        counts[KIND_OF[state]] += 1
    return counts


@dataclass
class ToxicityModel:
    """Learned stems with their class, INSULT or HINT, and the weight of each clause kind."""

    stems: dict[str, int]
    weights: np.ndarray
    bias: float

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.log1p(counts) @ self.weights + self.bias)))


def stems_of(text: str | None) -> set[str]:
    words = {w for w in TOKEN.findall((text or "").lower()) if len(w) >= STEM_LENGTHS[0]}
    return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}


def learn_stems(rows: DataFrame, least_share: float = 0.02, least_odds: float = 200.0,
                hint_odds: float = 6.0) -> dict[str, int]:
    """Stems that toxic documents among ``rows`` (text, toxic) have far more often than others.

    Those with at least ``least_odds`` are insults, those with at least ``hint_odds`` hints.

    Near copies of one toxic document would make all its words look toxic, so a document counts
    only if none of eight MinHash values of its word triples was seen before. A stem that no other
    document has needs a tenth of the odds, as a small sample cannot show more.
    """
    def start():
        shingles = Shingler(3)

        def run(texts):
            sets = [(shingles(t) >> np.uint64(32)).astype(np.uint32) for t in texts]
            return [[[int((s * a).min()) for a in MULTIPLIERS[:8]] if len(s) else [] for s in sets],
                    [sorted(stems_of(t)) for t in texts]]
        return run

    toxic = append_columns(rows.where("toxic = 1"), ["text"],
                           {"marks": "array<bigint>", "stems": "array<string>"}, start)
    seen: set[tuple[int, int]] = set()
    counts: Counter[str] = Counter()
    n_toxic = 0
    for row in toxic.select("marks", "stems").orderBy("marks").toLocalIterator():
        marks = set(enumerate(row.marks))
        if seen.isdisjoint(marks):
            counts.update(row.stems)
            n_toxic += 1
        seen |= marks
    common = frozenset(s for s, n in counts.items() if n >= max(4, least_share * n_toxic))
    clean = append_columns(rows.where("toxic = 0"), ["text"], {"stems": "array<string>"},
                           lambda: lambda texts: [[sorted(stems_of(t) & common) for t in texts]])
    n_clean = rows.where("toxic = 0").count()
    elsewhere = {r.stem: r["count"] for r in
                 clean.select(F.explode("stems").alias("stem")).groupBy("stem").count().collect()}
    chosen: dict[str, int] = {}
    found: list[tuple[int, str]] = []
    longer: dict[str, list[str]] = {}
    for stem in sorted(common):
        longer.setdefault(stem[:-1], []).append(stem)
    for stem in sorted(common, key=lambda s: (-counts[s], -len(s), s)):
        # a longer stem that covers nearly the same documents is more specific
        while more := [s for s in longer.get(stem, []) if counts[s] >= 0.9 * counts[stem]]:
            stem = more[0]
        odds = (counts[stem] / n_toxic) / ((elsewhere.get(stem, 0) + 0.5) / (n_clean + 1))
        enough = least_odds if stem in elsewhere else least_odds / 10
        if odds >= min(enough, hint_odds):
            found.append((HINT if odds < enough else INSULT, stem))
    for kind, stem in sorted(found, key=lambda f: f[0]):  # sorting is stable: common stems first
        if not any(s.startswith(stem) or stem.startswith(s) for s in chosen):
            chosen[stem] = kind
    return chosen


def fit_weights(counts: np.ndarray, toxic: np.ndarray, ridge: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression on clause counts, drawn towards the weights of ``KINDS``."""
    x = np.column_stack([np.log1p(counts), np.ones(len(counts))])
    prior = np.array([*KINDS.values(), -3.0])
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (toxic - p) - ridge * (w - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return w[:-1], float(w[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Learn stems and weights from ``labels`` (doc_id, toxic).

    At most ``max_rows`` labelled documents are used, chosen by a hash of their ids. Without any,
    the fixed word list and weights apply.
    """
    sample = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    stems = learn_stems(rows)
    found = append_columns(rows, ["text"], {"counts": "array<int>"}, lambda: _counter(stems))
    found = found.select("doc_id", "counts", "toxic").orderBy("doc_id").collect()
    counts = np.array([r.counts for r in found], float).reshape(len(found), len(KINDS))
    return ToxicityModel(stems, *fit_weights(counts, np.array([r.toxic for r in found], float)))


def _counter(stems: dict[str, int]):
    classes = Classes(stems)
    return lambda texts: [[clause_counts(text, classes) for text in texts]]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity`` between 0 and 1, from each whole text alone.

    Null and empty texts have no clauses and get the lowest score. A column of that name is replaced.
    """
    def start():
        count = _counter(model.stems)
        return lambda texts: [model.score(np.array(count(texts)[0], float))]

    return append_columns(documents, ["text"], {"toxicity": "double"}, start)
