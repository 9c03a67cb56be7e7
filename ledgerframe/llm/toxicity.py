"""Toxicity of texts, scored by a weighted grammar over clauses.

Labelled texts teach which words are insults, by how they begin, so that all
their endings count. Small transducers read each clause and tell whether an
insult or threat has a target, is negated, or is somebody else's speech that the
text reports. Composed, they act as one machine that weighs every match, and a
text's score follows from its heaviest clauses.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.sources.scratch import stage

SAMPLE_ROWS = 20_000  # labelled texts to learn from, about
LEXICON_ROWS = 50_000
SHORTEST, LONGEST = 3, 10  # letters of a word's beginning; a whole word ends with END
END = "$"
LEAST_TOXIC, LEAST_EVIDENCE, DOUBT = 4, 0.5, 2.0
KNOWN_WORDS = 500_000

# Common words of English, German, Spanish and French that change what an insult means.
WORDS = {
    "target": "you your he she they him them du ihr dein dich sie tú usted ustedes ellos tu vous ils toi",
    "negation": "not never no nobody isn aren nicht kein keine nie nunca nadie pas jamais aucun",
    "report": "said says wrote called quoted alleged sagte schrieb nannte zitierte dijo escribió llamó dit écrit appelé cité",
    "threat": "kill hurt destroy burn töten vernichten verletzen matar destruir quemar tuer détruire brûler",
}
THREAT_WEIGHT = 2.0
PAUSE, STOP = ",;:", ".!?\n"
TOKEN = re.compile(r"[^\W\d_]+|[,;:.!?\n]")

# Each transducer's state is 1 from the mark that opens it to a mark that closes it.
TRANSDUCERS = {
    "targeted": {"opens": {"target"}, "closes": {"pause", "stop"}},
    "negated": {"opens": {"negation"}, "closes": {"match", "pause", "stop"}},
    "reported": {"opens": {"report"}, "closes": {"stop"}},
}
FEATURES = ["heaviest", "second", "threat", *TRANSDUCERS]
# What the labels need not teach: where they say nothing, these weights stay.
PRIOR = {"base": -4.0, "heaviest": 1.0, "second": 0.0, "threat": 0.5, "targeted": 0.5, "negated": -0.5, "reported": -0.5}
PRIOR_STRENGTH = 1.0


def compose(transducers: Mapping[str, Mapping[str, set[str]]]) -> dict[tuple[tuple[int, ...], str], tuple[int, ...]]:
    """One machine that runs all transducers side by side: from its state and a mark to the next state."""
    marks = set().union(*(machine["opens"] | machine["closes"] for machine in transducers.values()))
    step = lambda machine, state, mark: 1 if mark in machine["opens"] else 0 if mark in machine["closes"] else state
    return {(states, mark): tuple(step(m, s, mark) for m, s in zip(transducers.values(), states))
            for states in product((0, 1), repeat=len(transducers)) for mark in marks}


MACHINE = compose(TRANSDUCERS)


def beginnings(word: str) -> list[str]:
    return [word[:size] for size in range(SHORTEST, min(len(word), LONGEST) + 1)] + [word + END]


@dataclass(frozen=True)
class Model:
    """How many toxic and clean texts hold each beginning, how many there are, and the weight of each feature."""

    lexicon: dict[str, tuple[int, int]]
    toxic: int
    clean: int
    weights: dict[str, float]


def evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Lower bound of the log ratio between a beginning's share of the toxic and of the clean texts."""
    ratio = np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 0.5) / (all_clean + 1))
    return float(ratio - DOUBT * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)))


class Marks(dict):
    """The marks of words and punctuation, None for most, worked out when first asked for.

    A labelled text learns nothing from itself: ``label`` takes it out of the counts.
    """

    def __init__(self, model: Model, label: int | None = None) -> None:
        super().__init__()
        self.model = model
        self.own = (label == 1, label == 0)
        self.fixed = {word: (mark, 0.0) for mark, words in WORDS.items() for word in words.split()}
        self.fixed |= {sign: ("pause", 0.0) for sign in PAUSE} | {sign: ("stop", 0.0) for sign in STOP}

    def __missing__(self, word: str) -> tuple[str, float] | None:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        counts = [self.model.lexicon[b] for b in beginnings(word) if b in self.model.lexicon]
        totals = self.model.toxic - self.own[0], self.model.clean - self.own[1]
        weight = max((evidence(t - self.own[0], c - self.own[1], *totals) for t, c in counts if t > self.own[0] and c >= self.own[1]), default=0.0)
        mark = self.fixed.get(word) or (("insult", weight) if weight > LEAST_EVIDENCE else None)
        self[word] = ("threat", max(weight, THREAT_WEIGHT)) if mark and mark[0] == "threat" else mark
        return self[word]


def features(text: str | None, marks: Marks) -> list[float]:
    """The two heaviest matches of a text, and what the transducers say of the heaviest."""
    state, found = (0,) * len(TRANSDUCERS), []
    for mark in filter(None, map(marks.__getitem__, TOKEN.findall((text or "").lower()))):
        kind, weight = mark
        if kind in ("insult", "threat"):
            found.append((weight, float(kind == "threat"), *state))
            kind = "match"
        state = MACHINE[state, kind]
    if not found:
        return [0.0] * len(FEATURES)
    heaviest = max(found)
    found.remove(heaviest)
    return [heaviest[0], max(found, default=(0.0,))[0], *map(float, heaviest[1:])]


def _fit(rows: np.ndarray, labels: np.ndarray) -> dict[str, float]:
    """Logistic regression that stays near ``PRIOR`` where the rows say nothing."""
    x = np.column_stack([np.ones(len(rows)), rows.reshape(len(rows), len(FEATURES))])
    prior = np.array([PRIOR[name] for name in ("base", *FEATURES)])
    weights = prior.copy()
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - labels) + PRIOR_STRENGTH * (weights - prior)
        bend = (x.T * (chance * (1 - chance))) @ x + PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(bend, slope)
        weights -= step * min(1.0, 2 / (np.abs(step).max() + 1e-12))
    return dict(zip(("base", *FEATURES), weights.tolist()))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    Of many labelled texts, about ``SAMPLE_ROWS`` are used. Without any, only
    the threats that ``WORDS`` lists count.
    """
    labels = labels.where("toxic IN (0, 1)").select("doc_id", "toxic")
    share = min(1.0, SAMPLE_ROWS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    size = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = Counter(), Counter()
            for text, toxic in zip(frame["text"], frame["toxic"]):
                words = set(TOKEN.findall((text or "").lower()))
                counts[toxic].update({b for word in words for b in beginnings(word)})
            yield pd.DataFrame([(b, counts[1][b], counts[0][b]) for b in counts[0] | counts[1]], columns=["beginning", "toxic", "clean"])

    held = sample.mapInPandas(count, "beginning string, toxic long, clean long").groupBy("beginning").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic, clean = size.get(1, 0), size.get(0, 0)
    rarer = (F.col("clean") + 0.5) / (clean + 1) < (F.col("toxic") + 0.5) / (toxic + 1)
    lexicon = held.where((F.col("toxic") >= LEAST_TOXIC) & rarer).orderBy(F.desc(F.col("toxic") / (F.col("clean") + 1)), "beginning").limit(LEXICON_ROWS)
    model = Model({row[0]: (row[1], row[2]) for row in lexicon.collect()}, toxic, clean, PRIOR)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = Marks(model, 0), Marks(model, 1)
        for frame in frames:
            yield pd.DataFrame({"toxic": frame["toxic"], "features": [features(text, marks[toxic]) for text, toxic in zip(frame["text"], frame["toxic"])]})

    rows = sample.mapInPandas(read, "toxic long, features array<double>").toPandas()
    weights = _fit(np.array(rows["features"].tolist(), float), rows["toxic"].to_numpy(float))
    return Model(model.lexicon, toxic, clean, weights)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Each ``doc_id`` with its text's ``score`` from 0 to 1, higher for texts that are likelier toxic.

    Missing and empty texts get the score of a text without any match.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    base, weights = model.weights["base"], np.array([model.weights[name] for name in FEATURES])

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = Marks(known.value)
        for frame in frames:
            found = np.array([features(text, marks) for text in frame["text"]], float).reshape(len(frame), len(FEATURES))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": 1 / (1 + np.exp(-np.clip(base + found @ weights, -500, 500)))})

    doc_id = docs.schema["doc_id"].dataType
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(read, "doc_id string, score double").withColumn(
        "doc_id", F.col("doc_id").cast(doc_id))
