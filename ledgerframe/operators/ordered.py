"""Looking back along rows in order, however many share a key.

A window over a whole key sends it to one task. Here the rows are first dealt,
in order, to parts of similar size. Each part looks back on its own, and takes
what it needs of the parts before from a small table of their last values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.sources.scratch import stage


def in_parts(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``part``, the number of a range of the rows in ``order``; rows equal in ``order`` share a part."""
    # Spark samples the rows for the ranges before it deals them, so both steps read a written copy.
    return stage(stage(rows).repartitionByRange(*order).withColumn("part", F.spark_partition_id()))


def look_back(parts: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``before_<column>``: the last non-null value of each column in the rows before, within ``keys``.

    ``parts`` come from ``in_parts``, dealt by ``keys`` (never null) and
    ``order``. Of rows equal in ``order`` some see others, in any order.
    """
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(c) for c in columns]
    earlier_parts = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.groupBy(*keys, "part").agg(*last).select(
        *keys, "part", *[F.last(c, ignorenulls=True).over(earlier_parts).alias(f"_carried_{c}") for c in columns]
    ).where(" OR ".join(f"_carried_{c} IS NOT NULL" for c in columns))  # only keys that go on from an earlier part
    earlier = Window.partitionBy(*keys, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = {f"before_{c}": F.coalesce(F.last(c, ignorenulls=True).over(earlier), F.col(f"_carried_{c}")) for c in columns}
    return parts.join(carried, [*keys, "part"], "left").withColumns(before).drop(*[f"_carried_{c}" for c in columns])
