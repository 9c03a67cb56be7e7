"""Approximate nearest neighbours by cosine, over a tree of k-means clusters.

The tree is grown on a bounded sample and every vector goes to one of its
leaves. A search visits the leaves in the order in which a priority queue of
cluster distances brings them up. How many leaves it takes to reach the wanted
recall is measured on the sample. Neighbouring leaves are compared together,
with a bounded number of queries at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.sources.scratch import stage

SAMPLE = 20_000
BRANCHES = 8
LEAF_ROWS = 1_000
RECALL = 0.97
COMPARED_AT_ONCE = 1_000
GROUP_BYTES = 8 << 20  # of the vectors, and of the queries, that one group compares
SENT_AT_ONCE = 1_000
TRIALS = 300
ROUNDS = 10


@dataclass
class Cluster:
    """A node of the tree: the centres of its branches and what lies below them, or a leaf's number."""

    leaf: int | None = None
    centres: np.ndarray | None = None
    branches: list[Cluster] = field(default_factory=list)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; first by their largest part, so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (2 * points @ centres.T - (centres ** 2).sum(axis=1)).argmax(axis=1)


def grow(points: np.ndarray, leaf_rows: float, leaves: list[int], chance: np.random.Generator) -> Cluster:
    """Split ``points`` by k-means until a cluster has ``leaf_rows`` at most; numbers go to ``leaves``."""
    if len(points) > max(leaf_rows, BRANCHES):
        centres = points[chance.choice(len(points), BRANCHES, replace=False)]
        for _ in range(ROUNDS):
            owner = _nearest(points, centres)
            centres = np.stack([points[owner == i].mean(axis=0) if (owner == i).any() else centres[i] for i in range(BRANCHES)])
        owner = _nearest(points, centres)
        used = np.unique(owner)
        if len(used) > 1:
            return Cluster(centres=centres[used], branches=[grow(points[owner == i], leaf_rows, leaves, chance) for i in used])
    leaves.append(len(leaves))
    return Cluster(leaf=leaves[-1])


def leaf_of(tree: Cluster, points: np.ndarray) -> np.ndarray:
    """The leaf to which the nearest centres lead each point."""
    if tree.leaf is not None:
        return np.full(len(points), tree.leaf)
    found, owner = np.empty(len(points), np.int64), _nearest(points, tree.centres)
    for i, branch in enumerate(tree.branches):
        if (owner == i).any():
            found[owner == i] = leaf_of(branch, points[owner == i])
    return found


def visit(tree: Cluster, point: np.ndarray) -> Iterator[int]:
    """Leaves in best-bin-first order."""
    queue, turn = [(0.0, 0, tree)], 0
    while queue:
        _, _, node = heapq.heappop(queue)
        if node.leaf is not None:
            yield node.leaf
            continue
        for distance, branch in zip(((node.centres - point) ** 2).sum(axis=1), node.branches):
            turn += 1
            heapq.heappush(queue, (float(distance), turn, branch))


def leaves_needed(tree: Cluster, points: np.ndarray, k: int, recall: float) -> int:
    """How many leaves a search must visit to find the share ``recall`` of the ``k`` nearest among ``points``."""
    leaves, places = leaf_of(tree, points), []
    for i in range(min(TRIALS, len(points))):
        near = points @ points[i]
        near[i] = -np.inf
        order = {leaf: place for place, leaf in enumerate(visit(tree, points[i]), 1)}
        places += [order[leaves[j]] for j in np.argsort(-near)[:min(k, len(points) - 1)]]
    return int(np.quantile(places, recall, method="higher")) if places else 1


def parts_of_leaves(rows: dict[int, int], most: int) -> dict[int, range]:
    """Put neighbouring leaves together into parts of ``most`` rows; a larger leaf gets several parts of its own."""
    parts, number, filled = {}, 0, 0
    for leaf in sorted(rows):
        if filled and filled + rows[leaf] > most:
            number, filled = number + 1, 0
        parts[leaf] = range(number, number + -(-rows[leaf] // most))
        number, filled = parts[leaf].stop - 1, filled + rows[leaf]
    return parts


def best_of_leaves(
    queries: np.ndarray, visited: np.ndarray, vectors: np.ndarray, leaf: np.ndarray, ids: np.ndarray, best: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``best`` vectors for each query in the leaves that it visits: places of query and vector, and the cosine.

    ``vectors`` are sorted by ``leaf``. Ties go to the smaller of ``ids``.
    """
    asking, asked = np.repeat(np.arange(len(queries)), [len(v) for v in visited]), np.concatenate(visited)
    enough, found = np.full(len(queries), -np.inf), []
    for number in np.unique(leaf):
        start, stop = np.searchsorted(leaf, [number, number + 1])
        own = asking[asked == number]
        score = queries[own] @ vectors[start:stop].T
        # The first full leaf sets a bar that the vectors of later ones must reach.
        new = np.isneginf(enough[own])
        if stop - start >= best and new.any():
            enough[own[new]] = np.partition(score[new], -best, axis=1)[:, -best]
        query, vector = np.nonzero(score >= enough[own, None])
        found.append((own[query], start + vector, score[query, vector]))
    query, vector, score = map(np.concatenate, zip(*found))
    order = np.lexsort((ids[vector], -score, query))
    query, vector, score = query[order], vector[order], score[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < best
    return query[first], vector[first], score[first]


def usable(vector: str) -> F.Column:
    """Vectors that have a direction: not null or zero, all parts finite."""
    parts = F.col(vector)
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(parts, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: F.Column, k: int, recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors nearest to each row that meets the condition ``queries``, itself excluded.

    ``vectors`` has a unique ``vec_id`` and ``embedding``, an array of numbers.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    in double precision; ties go to the smaller ``vec_id``. Vectors without a
    direction take no part. Vectors of different lengths have no cosine, so each
    length is searched on its own.
    Equal vectors are compared once, and only the ``k + 1`` smallest ids of
    each can be in a result, so a vector that very many rows share costs no
    more than another.
    """
    rows = vectors.filter(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), queries.alias("asks"))
    lengths = sorted(r.length for r in rows.filter("asks").select(F.size("vector").alias("length")).distinct().collect())
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, [nearest_of_length(rows.filter(F.size("vector") == length), k, recall) for length in lengths])


def nearest_of_length(rows: DataFrame, k: int, recall: float) -> DataFrame:
    """The search among the rows ``vec_id``, ``vector`` and ``asks``, whose vectors have one length."""
    spark = rows.sparkSession
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = stage(
        rows.select("vec_id", "vector").withColumn("_n", smallest).filter(F.col("_n") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))

    count = distinct.count()
    # A share of the hashes needs no sort, and tasks send only what is used.
    chance = F.xxhash64("vector")
    share = F.pmod(chance, F.lit(1 << 30)) < F.lit((SAMPLE << 30) // max(count, 1))
    picked = sorted(distinct.filter(share).select(chance.alias("chance"), "vector").collect())
    sample = unit(np.array([r.vector for r in picked]))
    leaves: list[int] = []
    tree = grow(sample, LEAF_ROWS * len(sample) / count, leaves, np.random.default_rng(0))
    least = leaves_needed(tree, sample, k, recall)
    index = spark.sparkContext.broadcast(tree)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(leaf=leaf_of(index.value, unit(np.stack(frame["vector"]))) if len(frame) else 0)

    placed = stage(distinct.mapInPandas(place, "vector array<double>, ids array<long>, leaf long"))
    held = {r.leaf: (r.n, r.rows) for r in placed.groupBy("leaf").agg(F.sum(F.size("ids")).alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    group_rows = max(1, GROUP_BYTES // sample[0].nbytes)
    parts = parts_of_leaves({leaf: n for leaf, (_, n) in held.items()}, group_rows)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for frame in frames:
            for query, vector in zip(frame["query"], frame["vector"]):
                seen, leaves = 0, {}
                for place, leaf in enumerate(visit(index.value, unit(vector[None, :])[0])):
                    if place >= least and seen > k:
                        break
                    if leaf in held:
                        seen += held[leaf][0]
                        for part in parts[leaf]:
                            leaves.setdefault(part, []).append(leaf)
                for part in leaves:
                    found.append((query, vector, part, leaves[part]))
                    if len(found) == SENT_AT_ONCE:
                        yield pd.DataFrame(found, columns=["query", "vector", "part", "leaves"])
                        found = []
        yield pd.DataFrame(found, columns=["query", "vector", "part", "leaves"])

    def compare(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query": [], "vec_id": [], "score": []})]
        if len(asked) and len(there):
            there = there.sort_values("leaf")
            block, ids, leaf = unit(np.stack(there["vector"])), there["ids"].to_numpy(), there["leaf"].to_numpy()
            for start in range(0, len(asked), COMPARED_AT_ONCE):
                some = asked.iloc[start:start + COMPARED_AT_ONCE]
                query, vector, score = best_of_leaves(unit(np.stack(some["vector"])), some["leaves"].to_numpy(), block, leaf, there["ids"].str[0].to_numpy(), k + 1)
                found.append(pd.DataFrame({"query": some["query"].to_numpy()[query], "vec_id": ids[vector], "score": score}).explode("vec_id"))
        return pd.concat(found)

    asked = stage(rows.filter("asks").groupBy("vector").agg(F.min("vec_id").alias("query")))
    queries = asked.count()
    crowds = -(-queries // group_rows)
    blocks = (
        asked.repartition(-(-queries // SENT_AT_ONCE), "query")
        .mapInPandas(search, "query long, vector array<double>, part int, leaves array<long>")
        .withColumn("crowd", F.pmod(F.xxhash64("query"), F.lit(crowds)).cast("int")))
    places = spark.createDataFrame([(leaf, there.start, len(there)) for leaf, there in parts.items()], "leaf long, first int, parts int")
    split = placed.join(F.broadcast(places), "leaf").select(
        "leaf", "vector", "ids", (F.col("first") + F.pmod(F.xxhash64("vector"), "parts")).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(crowds - 1))).alias("crowd"))
    scored = blocks.groupBy("part", "crowd").cogroup(split.groupBy("part", "crowd")).applyInPandas(
        compare, "query long, vec_id long, score double")
    order = [F.desc("score"), F.asc("vec_id")]
    best = scored.withColumn("_n", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("_n") <= k + 1)
    best = best.groupBy("query").agg(F.collect_list(F.struct("_n", "vec_id", "score")).alias("found"))
    answers = asked.join(best, "query").select("vector", "found")
    mine = F.filter(F.array_sort("found"), lambda f: f["vec_id"] != F.col("query_id"))
    return (
        rows.filter("asks").select(F.col("vec_id").alias("query_id"), "vector").join(answers, "vector")
        .select("query_id", F.posexplode(F.slice(mine, 1, k)).alias("rank", "near"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", "near.score")
    )
