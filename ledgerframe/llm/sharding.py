"""Sharding by best-fit-decreasing bin packing of indivisible groups.

Groups of equal texts stay together. Those that are large, of which there can
only be so many, are placed one by one; the small ones are placed by the bucket
of their hash. So what is packed does not grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.numbering import number_rows
from ledgerframe.sources.scratch import stage

ROW_BYTES = 16
GRAIN = 128


@dataclass
class Node:
    """A bin in a balanced search tree (a treap) ordered by the room left and the bin's number."""

    key: tuple[int, int]
    priority: float
    left: Node | None = None
    right: Node | None = None


def split(tree: Node | None, key: tuple[int, int]) -> tuple[Node | None, Node | None]:
    """The parts of the tree below ``key`` and from ``key`` on."""
    if tree is None:
        return None, None
    if tree.key < key:
        tree.right, rest = split(tree.right, key)
        return tree, rest
    rest, tree.left = split(tree.left, key)
    return rest, tree


def join(low: Node | None, high: Node | None) -> Node | None:
    """One tree of two, all keys of ``low`` being below those of ``high``."""
    if low is None or high is None:
        return low or high
    if low.priority > high.priority:
        low.right = join(low.right, high)
        return low
    high.left = join(low, high.left)
    return high


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size; ``sizes`` descend and none exceeds ``capacity``."""
    chance, tree, bins, opened = Random(0), None, [], 0
    for size in sizes:
        low, fitting = split(tree, (size, 0))
        if fitting is None:
            room, number = capacity, opened
            opened += 1
        else:
            tightest = fitting
            while tightest.left:
                tightest = tightest.left
            room, number = tightest.key
            _, fitting = split(fitting, (room, number + 1))
        tree = join(low, fitting)
        bins.append(number)
        below, above = split(tree, (room - size, number))
        tree = join(join(below, Node((room - size, number), chance.random())), above)
    return bins


def fill_shards(sizes: list[int], shards: int) -> list[int]:
    """Deal descending ``sizes`` to ``shards`` bins whose common capacity is as small as best fit allows.

    A size above the fair share of what is left has a bin of its own.
    """
    alone, left = 0, sum(sizes)
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) > left:
        left -= sizes[alone]
        alone += 1
    rest, bins = sizes[alone:], shards - alone
    low = max([-(-left // bins), *rest[:1]])
    high, found = 2 * low, None
    while found is None or high - low > low // 10_000:
        middle = (low + high) // 2 if found else high
        dealt = best_fit_decreasing(rest, middle)
        if max(dealt, default=0) < bins:
            high, found = middle, dealt
        else:
            low = middle + 1
    return [*range(alone), *(alone + number for number in found)]


def shard(docs: DataFrame, shards: int, grain: int = GRAIN) -> DataFrame:
    """Put each document into one of ``shards`` shards of near equal size.

    ``docs`` needs ``doc_id`` and ``text``. Its columns stay and these are
    added or replaced: ``size`` (bytes of the text plus ``ROW_BYTES``),
    ``text_crc32``, ``shard`` from 0 and ``slot``, gapless from 0 in each
    shard. Null counts as the empty text. At most ``shards * grain`` groups
    can each hold more than one part in as many of all bytes; these are placed
    on their own, all others by one of as many buckets.
    """
    spark, parts = docs.sparkSession, shards * grain
    text = F.coalesce("text", F.lit(""))
    rows = (
        docs.drop("size", "text_crc32", "shard", "slot", "_group", "_bucket", "_own")
        .withColumn("size", F.octet_length(text).cast("long") + ROW_BYTES).withColumn("text_crc32", F.crc32(text.cast("binary")))
        .withColumn("_group", F.xxhash64(text)).withColumn("_bucket", F.pmod("_group", F.lit(parts)).cast("int"))
    )
    groups = stage(rows.groupBy("_group", "_bucket").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * parts > total
    items = [(r.size_, r.kind, r.id) for r in groups.filter(large).select(F.col("size").alias("size_"), F.lit(0).alias("kind"), F.col("_group").alias("id"))
             .unionByName(groups.filter(~large).groupBy("_bucket").agg(F.sum("size").alias("size_")).select("size_", F.lit(1).alias("kind"), F.col("_bucket").alias("id"))).collect()]
    items.sort(reverse=True)
    placed = [(kind, key, number) for (_, kind, key), number in zip(items, fill_shards([i[0] for i in items], shards))]
    plan = spark.createDataFrame(placed, "kind int, id long, shard int")
    own = plan.filter("kind = 0").select(F.col("id").alias("_group"), F.col("shard").alias("_own"))
    shared = plan.filter("kind = 1").select(F.col("id").cast("int").alias("_bucket"), "shard")
    dealt = (
        rows.join(F.broadcast(own), "_group", "left").join(F.broadcast(shared), "_bucket", "left")
        .withColumn("shard", F.coalesce("_own", "shard")).drop("_group", "_bucket", "_own")
    )
    return number_rows(dealt, "shard", ["doc_id", "text_crc32"], "slot")
