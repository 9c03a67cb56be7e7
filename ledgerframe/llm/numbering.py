"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64


def number_rows(df: DataFrame, group: str, order: list[str], name: str, buckets: int = BUCKETS) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of the column ``group``.

    The rows of a group are dealt by a hash of ``order`` to ``buckets`` parts,
    numbered there, and moved up by the sizes of the parts before, so that no
    task gets a whole group. Rows that are equal in ``order`` are numbered in
    any order. Null is a group of its own. The new order is by part, then by
    ``order``.
    """
    bucket: Column = F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int")
    dealt = df.withColumn("_group", F.xxhash64(F.col(group))).withColumn("_bucket", bucket)
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("_group", "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
        .select("_group", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    inside = F.row_number().over(Window.partitionBy("_group", "_bucket").orderBy(*order))
    return (
        dealt.withColumn("_inside", inside).join(offsets, ["_group", "_bucket"])
        .withColumn(name, F.col("_before") + F.col("_inside") - 1)
        .drop("_group", "_bucket", "_inside", "_before")
    )
