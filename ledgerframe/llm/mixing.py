"""Mixing sources to target weights along a curriculum.

Each source has a weight that changes over the course of training. Its integral
sets the source's share of all words; its course sets when they are due. The
words of a source are laid end to end in the order of a hash, over and over
until its target is reached, and each document takes the moment at which the
cumulative demand reaches it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
DRIFTS = (-0.5, 0.0, 0.5)
MOST = 3
SLOTS = 4096
ADDED = ("size", "source_size", "target", "taken", "positions")


def word_count(text: Column) -> Column:
    """Number of words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, drifts: Sequence[float] = DRIFTS) -> DataFrame:
    """Words to take from each source: ``target``, with the schedule's ``start`` and ``end`` weight.

    ``sizes`` has one row for each ``source`` with its ``source_size``. Sources
    by code point, null last, get ``weights`` in turn. Over the course of
    training a weight moves in a straight line from ``1 - drift`` to
    ``1 + drift`` times its value, which is therefore its integral. The sources
    share as many words as there are; a target stops at ``MOST`` times the
    source's size and the rest is shared anew by weight. That ends at one level
    of words for each unit of weight, below which lie the limits of the sources
    that stop; it is found by going through the limits in order.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1

    def in_turn(values: Sequence[float]) -> Column:
        return F.element_at(F.array(*map(F.lit, map(float, values))), (turn % len(values) + 1).cast("int"))

    limit = F.col("source_size") * F.lit(float(MOST))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.col("_total") - F.col("_stopped")) / F.col("_open")
    return (
        sizes.withColumn("_weight", in_turn(weights)).withColumn("_drift", in_turn(drifts)).withColumn("_limit", limit)
        .withColumn("_total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("_stopped", F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_level", F.max(F.when(F.col("_limit") >= level * F.col("_weight"), level)).over(everything))
        .select("source", "source_size", F.least("_limit", F.col("_level") * F.col("_weight")).alias("target"),
                (1 - F.col("_drift")).alias("start"), (1 + F.col("_drift")).alias("end"))
    )


def due(share: Column, start: Column, end: Column) -> Column:
    """When, from 0 to 1, a weight moving from ``start`` to ``end`` has used up ``share`` of its integral."""
    area = share * (start + end) / 2
    return 2 * area / (start + F.sqrt(start * start + 2 * (end - start) * area))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, drifts: Sequence[float] = DRIFTS) -> DataFrame:
    """Decide how often each document is taken, and when.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Its columns stay and
    these are added or replaced: ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words, repeats counted) and ``positions``, the moments from 0 to
    1 at which the document is due, none if it is left out. Documents are taken
    whole, at most ``MOST`` times. The order within a source is that of a hash
    of id and size, read from sums over ``SLOTS`` slots of the hash's range, so
    nothing is sorted and a source of any size is spread evenly. A source's
    words miss the target by no more than a document or a slot. Null is a
    source of its own.
    """
    docs = docs.drop(*ADDED).withColumn("size", word_count(F.col("text")))
    mark = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 40))
    width = (1 << 40) // SLOTS
    docs = docs.withColumn("_slot", F.floor(mark / width).cast("int")).withColumn("_inside", (mark % width) / width)
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("_key")
    slots = docs.groupBy("source", "_slot").agg(F.sum("size").alias("_words"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("source").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    targets = source_targets(slots.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, drifts)
    plan = slots.select(key, "_slot", "_words", "_rows", "_before").join(targets.select(key, "source_size", "target", "start", "end"), "_key")

    middle = F.col("_before") + F.when(F.col("_rows") == 1, 0.5).otherwise(F.col("_inside")) * F.col("_words")
    rounds = F.floor(F.try_divide("target", "source_size"))
    again = middle < F.col("target") - rounds * F.col("source_size")
    copies = F.when(F.col("source_size") > 0, F.least(rounds + again.cast("int"), F.lit(MOST))).otherwise(0).cast("int")
    moments = F.transform(
        F.sequence(F.lit(1), "_copies"),
        lambda n: due(F.least(((n - 1) * F.col("source_size") + middle) / F.col("target"), F.lit(1.0)), F.col("start"), F.col("end")))
    return (
        docs.withColumn("_key", key).join(plan, ["_key", "_slot"]).withColumn("_copies", copies)
        .withColumn("taken", F.col("_copies") * F.col("size"))
        .withColumn("positions", F.when(F.col("_copies") > 0, moments).otherwise(F.array().cast("array<double>")))
        .select(*[c for c in docs.columns if c not in ("_slot", "_inside")], "source_size", "target", "taken", "positions")
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time a document is taken, sorted by the moment at which it is due."""
    columns = [c for c in mixed.columns if c not in ADDED]
    return mixed.select(*columns, F.explode("positions").alias("_due")).orderBy("_due", "doc_id").drop("_due")


def take_in_order(docs: DataFrame) -> DataFrame:
    """Take each document as often as its source's target asks, in training order, with its columns as they are."""
    spare = [c for c in ADDED if c in docs.columns]
    ordered = in_training_order(mix(docs.withColumnsRenamed({c: f"_own_{c}" for c in spare})))
    return ordered.withColumnsRenamed({f"_own_{c}": c for c in spare})
