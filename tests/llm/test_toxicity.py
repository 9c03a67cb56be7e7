"""Toxicity on made-up texts with invented insults, and the composed transducers on single clauses."""

from __future__ import annotations

import math
import random

from ledgerframe.llm import jobs, toxicity
from llm.rows import documents, no_documents, prose

INSULTS = ["grobnik", "grobniks", "grobnika", "zarfel"]  # invented for this test


def _texts(count, seed):
    chance, rows = random.Random(seed), []
    for n in range(count):
        words = prose(chance.randrange(5, 80), seed * 10_000 + n).split()
        toxic = n % 5 == 0
        for _ in range(3 * toxic):
            words.insert(chance.randrange(len(words)), chance.choice(INSULTS))
        rows.append((n, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark, tmp_path):
    rows = spark.createDataFrame(_texts(1_500, 1), "doc_id long, text string, toxic int")
    odd = documents(spark).selectExpr("doc_id + 10000 AS doc_id", "text")
    rows.select("doc_id", "text").union(odd).write.parquet(str(tmp_path / "documents.parquet"))
    rows.selectExpr("doc_id", "toxic", "1 AS quality").write.parquet(str(tmp_path / "labels.parquet"))
    found = jobs.score_toxicity(spark, str(tmp_path)).collect()
    assert len(found) == 1_500 + odd.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 10_000]
    assert 200 < len(held) < 400
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in held) >= 0.97 * len(held)
    assert sum(r.predicted for r in found if r.doc_id >= 10_000) == 0  # without an insult, also if empty or missing


def test_a_clause_tells_what_a_match_means():
    model = toxicity.Model({"zar": (500, 0)}, 1_000, 9_000, toxicity.PRIOR)
    context = lambda text: dict(zip(toxicity.FEATURES, toxicity.features(text, toxicity.Marks(model))))
    told = lambda text: [name for name in ("threat", *toxicity.TRANSDUCERS) if context(text)[name]]
    assert told("Zarfel") == [] and context("Zarfel")["heaviest"] > 4
    assert told("You are a zarfel") == ["targeted"] and told("You left. A zarfel") == []
    assert told("Not a zarfel") == ["negated"] and told("Not now, zarfel") == []
    assert told("He said: what, a zarfel") == ["reported"]
    assert told("They never said I will kill") == ["threat", "targeted", "negated", "reported"]
    assert set(context("nothing here").values()) == set(context(None).values()) == {0.0}


def test_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(documents(spark), labels)
    assert {round(r.score, 9) for r in toxicity.score(documents(spark), model).collect()} == {round(1 / (1 + math.exp(4)), 9)}
    assert toxicity.score(no_documents(spark), toxicity.train(no_documents(spark), labels)).count() == 0
