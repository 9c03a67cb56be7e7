"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.sources.scratch import stage


def _towards_least(links: DataFrame) -> DataFrame:
    """Each node ``a`` with the least of its neighbours ``b`` and itself."""
    return links.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``root``, its least node.

    ``links`` has two columns ``a`` and ``b`` of one orderable type. Links are
    turned in alternation towards the least neighbour among the greater nodes
    and among the smaller ones, until every component is a star around its
    least node. The number of links never grows, and both steps aggregate
    before they join, so a node with very many neighbours is no special case.
    Nodes without a link to another node are left out.
    """
    links = stage(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        mark = found
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_towards_least(both), "a").filter("b > a").select(F.col("b").alias("a"), "_least")
        large = large.select("a", F.col("_least").alias("b")).distinct()
        small = large.join(_towards_least(large), "a").select(
            F.explode(F.array(F.struct("a", F.col("_least").alias("b")), F.struct(F.col("b").alias("a"), F.col("_least").alias("b"))))
            .alias("link")).select("link.*")
        links = stage(small.filter("a <> b").distinct())
