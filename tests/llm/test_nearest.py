"""Searches against all cosines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerframe.llm import nearest as module
from ledgerframe.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    a = vectors[query]
    scores = [(-float(a @ b / np.sqrt((a @ a) * (b @ b))), i) for i, b in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_few_vectors_are_searched_in_full_with_ties_by_id(spark):
    chance = np.random.default_rng(4)
    vectors = {i: chance.normal(size=8).astype("f4").astype(float) for i in range(60)}
    vectors |= {i: vectors[3] for i in range(60, 100)}
    odd = [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [1.0, None] * 4), (204, [float("inf")] * 8), (205, [1.0] * 3), (None, [1.0] * 8)]
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()] + [(i, v, "x") for i, v in odd]
    found = nearest(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0, 5).collect()
    assert {r.query_id for r in found} == {i for i in vectors if i % 10 == 0}
    for query in {r.query_id for r in found}:
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        wanted = exact(vectors, query, 5)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        assert [m[2] for m in mine] == pytest.approx([s for _, s in wanted], abs=1e-12)
        if query >= 60 or query == 3:
            assert [m[1] for m in mine] == [i for i, _ in wanted]


def test_the_tree_finds_at_least_nine_tenths(spark, monkeypatch):
    monkeypatch.setattr(module, "LEAF_ROWS", 100)
    chance = np.random.default_rng(5)
    centres = chance.normal(size=(30, 24))
    vectors = {i: (centres[i % 30] + 0.6 * chance.normal(size=24)).astype("f4").astype(float) for i in range(4000)}
    found = nearest(spark.createDataFrame([(i, v.tolist(), "x") for i, v in vectors.items()], SCHEMA), F.col("vec_id") % 40 == 0, 5).collect()
    pairs = {(r.query_id, r.vec_id) for r in found}
    assert len(found) == 500
    assert sum((q, i) in pairs for q in range(0, 4000, 40) for i, _ in exact(vectors, q, 5)) >= 450


def test_no_or_one_vector(spark):
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True), 5).count() == 0
    assert nearest(spark.createDataFrame([(0, [1.0, 2.0], "x")], SCHEMA), F.lit(True), 5).count() == 0


def test_a_truncated_first_vector_leaves_the_others_searched(spark):
    chance = np.random.default_rng(6)
    vectors = {i: chance.normal(size=8).astype("f4").astype(float) for i in range(2, 40)}
    short = {0: np.array([1.0, 2.0, 3.0]), 1: np.array([3.0, 2.0, 1.0])}  # made up: cut off on purpose
    rows = [(i, v.tolist(), "x") for i, v in (vectors | short).items()]
    found = nearest(spark.createDataFrame(rows, SCHEMA), F.lit(True), 3).collect()
    for part in (vectors, short):
        for query in part:
            assert [r.vec_id for r in sorted(found) if r.query_id == query] == [i for i, _ in exact(part, query, 3)]


def test_a_full_leaf_is_searched_in_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(module, "COMPARED_AT_ONCE", 7)
    chance = np.random.default_rng(7)
    vectors = {i: chance.normal(size=8).astype("f4").astype(float) for i in range(300)}
    found = nearest(spark.createDataFrame([(i, v.tolist(), "x") for i, v in vectors.items()], SCHEMA), F.lit(True), 3).collect()
    assert len(found) == 900
    for query in vectors:
        assert [r.vec_id for r in sorted(found) if r.query_id == query] == [i for i, _ in exact(vectors, query, 3)]


def test_groups_stay_small_however_many_leaves_a_query_visits(spark, monkeypatch):
    for name, value in {"LEAF_ROWS": 20, "GROUP_BYTES": 50 * 8 * 8, "SENT_AT_ONCE": 9, "RECALL": 1.0}.items():
        monkeypatch.setattr(module, name, value)
    assert module.parts_of_leaves({0: 20, 1: 30, 2: 10, 3: 120, 4: 5}, 50) == {0: range(0, 1), 1: range(0, 1), 2: range(1, 2), 3: range(2, 5), 4: range(5, 6)}
    chance = np.random.default_rng(8)
    vectors = {i: chance.normal(size=8).astype("f4").astype(float) for i in range(400)}
    found = nearest(spark.createDataFrame([(i, v.tolist(), "x") for i, v in vectors.items()], SCHEMA), F.col("vec_id") % 2 == 0, 3, 1.0).collect()
    assert len(found) == 600
    pairs = {(r.query_id, r.vec_id) for r in found}
    assert sum((q, i) in pairs for q in range(0, 400, 2) for i, _ in exact(vectors, q, 3)) >= 590
