"""Source targets against repeated resharing, and what is taken against the targets."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from llm.rows import documents, no_documents, prose
from ledgerframe.llm.mixing import due, in_training_order, mix, source_targets, take_in_order


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share by weight; stop what exceeds three times its size; share the excess anew until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    stopped: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in stopped)
        open_weight = sum(weight[s] for s in order if s not in stopped)
        target = {s: 3.0 * sizes[s] if s in stopped else rest * weight[s] / open_weight for s in order}
        above = {s for s in order if s not in stopped and target[s] > 3 * sizes[s]}
        if not above:
            return target
        stopped |= above


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 5, "d": 300, "é": 70, None: 40}, {"a": 7}, {None: 9, "x": 0, "y": 1}, {"a": 1, "b": 1, "c": 10_000, "d": 2},
])
def test_targets_equal_repeated_resharing(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(plain_targets(sizes))


def test_a_share_is_due_when_the_weight_has_used_it_up(spark):
    for start, end in ((0.5, 1.5), (1.0, 1.0), (1.5, 0.5)):
        moment = spark.range(1).select(due(F.lit(0.3), F.lit(start), F.lit(end))).first()[0]
        assert start * moment + (end - start) * moment**2 / 2 == pytest.approx(0.3 * (start + end) / 2)


def test_each_source_comes_near_its_target_with_whole_documents(spark):
    docs = spark.createDataFrame([(i, prose(5 + i % 40, i), f"s{0 if i % 3 else i % 7}") for i in range(3000)], "doc_id long, text string, source string")
    rows, again = mix(docs).collect(), mix(docs.repartition(7)).collect()
    assert sorted(rows) == sorted(again)
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.size == len(re.findall(r"[^ \t-\r]+", r.text)) and r.taken == len(r.positions) * r.size <= 3 * r.size
        assert r.positions == sorted(r.positions) and all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert target == pytest.approx(plain_targets(size))
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)


def test_the_training_order_repeats_documents_and_keeps_their_columns(spark):
    docs = documents(spark)
    mixed = mix(docs.withColumnRenamed("size", "other"))
    ordered = in_training_order(mixed)
    assert ordered.columns == [c if c != "size" else "other" for c in docs.columns]
    assert ordered.count() == mixed.agg(F.sum(F.size("positions"))).first()[0]
    assert mixed.count() == docs.count()
    assert mix(no_documents(spark)).count() == 0


def test_columns_named_like_those_of_the_mix_stay(spark):
    docs = documents(spark).withColumn("taken", F.col("doc_id")).withColumn("positions", F.lit("own"))
    ordered = take_in_order(docs)
    assert ordered.columns == docs.columns
    assert all(r.size == r.positions == "own" and r.taken == r.doc_id for r in ordered.collect())
