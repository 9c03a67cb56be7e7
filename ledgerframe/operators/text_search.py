"""Ranked full-text search over an index kept as Parquet.

The index holds, for each block of some thousand texts, the list of texts that
each word is in. Parquet's dictionaries compress the repeated ids, and the
lists of a word that is everywhere stay as short as a block. A search reads the
lists of its words only, scores block by block, and keeps each block's best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.sources.scratch import stage

WORD = r"[\p{L}\p{Nd}]+"
BLOCK_TEXTS = 5_000
SEARCHES_AT_ONCE = 1_000
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # the usual parameters k1 and b of the BM25 score


def _words(text: str):
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def write_index(texts: DataFrame, path: str) -> None:
    """Index the columns ``source``, ``id`` (string) and ``text``; words are runs of letters and digits in any case.

    An ``id`` is unique within its source. Texts without words are left out.
    """
    blocks = max(1, texts.count() // BLOCK_TEXTS)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    # All of a block is in one task, so the words need no shuffle of their own; more texts make more tasks, not larger ones.
    worded = texts.withColumn("block", block).repartition(4 * blocks, "source", "block").select("source", "block", "id", _words("text").alias("_words"))
    lists = (
        worded.select("source", "block", "id", F.size("_words").alias("length"), F.explode("_words").alias("word"))
        .groupBy("source", "block", "word", "id", "length").agg(F.count(F.lit(1)).cast("int").alias("count"))
        .groupBy("source", "block", "word").agg(*[F.collect_list(c).alias(f"{c}s") for c in ("id", "count", "length")])
    )
    lists.sortWithinPartitions("word").write.mode("overwrite").parquet(f"{path}/lists")
    lists = texts.sparkSession.read.parquet(f"{path}/lists")
    lists.groupBy("source", "word").agg(F.sum(F.size("ids")).alias("holding")).write.mode("overwrite").parquet(f"{path}/words")
    length = F.regexp_count("text", F.lit(WORD))
    texts.where(length > 0).groupBy("source").agg(
        F.count(F.lit(1)).alias("texts"), F.avg(length).alias("mean_length")).write.mode("overwrite").parquet(f"{path}/sources")


def _best_of_block(rows: pd.DataFrame, best: int) -> pd.DataFrame:
    """Score the texts of one block for all searches whose words it has."""
    sizes = rows["ids"].str.len().to_numpy()
    places, ids = pd.factorize(np.concatenate(rows["ids"].to_numpy()), sort=True)
    count, length = (np.concatenate(rows[c].to_numpy()).astype(float) for c in ("counts", "lengths"))
    relative = length / rows["mean_length"].iloc[0]
    weight = np.repeat(rows["rarity"].to_numpy(), sizes) * (SATURATION + 1) * count / (
        count + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative))
    stops = np.cumsum(sizes)
    asked = rows[["searches"]].assign(start=stops - sizes, stop=stops).explode("searches")
    found = []
    for search, words in asked.groupby("searches"):
        own = np.concatenate([np.arange(a, b) for a, b in zip(words["start"], words["stop"])])
        scores = np.bincount(places[own], weight[own], minlength=len(ids))
        hit = np.flatnonzero(scores)
        top = hit[np.lexsort((hit, -scores[hit].round(9)))[:best]]
        found.append(pd.DataFrame({"number": int(search), "source": rows["source"].iloc[0], "id": ids[top], "score": scores[top]}))
    return pd.concat(found)


def search(spark: SparkSession, path: str, searches: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` texts of each source for each text in the column ``search``, by BM25 score.

    Scores equal to nine decimals tie, and the smaller id goes first.
    """
    numbered = stage(searches.select("search").distinct().withColumn("number", F.monotonically_increasing_id()))
    groups = max(1, numbered.count() // SEARCHES_AT_ONCE)
    asked = (
        numbered.select("number", F.explode(F.array_distinct(_words("search"))).alias("word"))
        .groupBy("word", F.pmod("number", F.lit(groups)).alias("group")).agg(F.collect_list("number").alias("searches"))
    )
    without = F.col("texts") - F.col("holding")
    words = asked.join(spark.read.parquet(f"{path}/words"), "word").join(spark.read.parquet(f"{path}/sources"), "source").select(
        "source", "word", "group", "searches", "mean_length", F.log(1 + (without + 0.5) / (F.col("holding") + 0.5)).alias("rarity"))
    lists = spark.read.parquet(f"{path}/lists").join(words, ["source", "word"])
    blocks = spark.read.parquet(f"{path}/sources").agg(F.sum("texts")).first()[0] or 0
    hits = lists.repartition(max(1, groups * blocks // BLOCK_TEXTS), "source", "block", "group").groupBy("source", "block", "group").applyInPandas(
        lambda rows: _best_of_block(rows, best), "number long, source string, id string, score double")
    order = Window.partitionBy("number", "source").orderBy(F.round("score", 9).desc(), "id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(numbered, "number").select("search", "source", "rank", "id", "score")
