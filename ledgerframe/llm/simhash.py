"""Near-duplicate documents by SimHash, compared around the words of a covering code.

Two fingerprints that differ in few bits agree, up to one bit, in at least one
of a few blocks. The binary Golay code covers the 23-bit words with radius 3:
every block has a code word, its anchor, at most 3 bits away, and a block that
differs by one more bit is at most 4 bits away from the same anchor. So each
fingerprint goes to all anchors within 4 bits of each of its blocks, and is
compared there with those whose nearest anchor it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.components import connected_components
from ledgerframe.sources.scratch import stage

SEED = 42
WORD_BITS, CHECK_BITS, RADIUS = 23, 11, 3
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
FULL_ANCHOR = 20_000
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of ``text`` with A-Z lower-cased, as a signed 64-bit integer.

    A text with fewer words than ``shingle`` is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start:start + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` with the column ``fingerprint``, a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", of("text"))


@cache
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the patterns of up to 4 wrong bits that lead to it (lightest first), and their number."""
    light = np.array([sum(1 << b for b in bits) for n in range(RADIUS + 2) for bits in combinations(range(WORD_BITS), n)])
    syndromes = _syndrome(light)
    counts = np.bincount(syndromes, minlength=1 << CHECK_BITS)
    table = np.zeros((1 << CHECK_BITS, counts.max()), np.int64)
    order = np.argsort(syndromes, kind="stable")
    place = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    table[syndromes[order], place] = light[order]
    return table, counts


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of the words on division by the code's generator; 0 for code words."""
    rest = words.copy()
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return rest


def anchors(prints: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All anchors near each fingerprint: index of the fingerprint, anchor with its block's number, nearest or not."""
    table, counts = _errors()
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    found = []
    for block, (low, high) in enumerate(zip(edges, edges[1:])):
        word = (prints.view(np.uint64) >> np.uint64(low) & np.uint64((1 << int(high - low)) - 1)).astype(np.int64)
        syndrome = _syndrome(word)
        owner = np.repeat(np.arange(len(word)), counts[syndrome])
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts[syndrome]) - counts[syndrome], counts[syndrome])
        found.append((owner, (word[owner] ^ table[syndrome[owner], place]) | block << WORD_BITS, place == 0))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def local_links(prints: np.ndarray, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all ``prints`` within ``distance`` bits of those at ``home``: at most one for each print."""
    root = np.arange(len(prints))
    step = max(1, (1 << 22) // len(prints))
    mine = np.flatnonzero(home)
    for start in range(0, len(mine), step):
        part = mine[start:start + step]
        near = np.bitwise_count(prints[part, None] ^ prints[None, :]) <= distance
        for row in near[near.sum(axis=1) > 1]:
            roots = np.unique(root[row])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of sorted rows with equal ``keys``, which may span several frames."""
    last = None
    for frame in frames:
        frame = frame if last is None else pd.concat([last, frame], ignore_index=True)
        values = frame[keys].to_numpy()
        starts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1)]
        for start, end in zip(starts, starts[1:]):
            yield frame.iloc[start:end]
        last = frame.iloc[starts[-1]:]
    if last is not None:
        yield last


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` within ``distance`` bits.

    There are enough blocks for any two such fingerprints to share one but for
    a single bit. An anchor with over ``FULL_ANCHOR`` fingerprints is split:
    each part compares some of those at home there with all others.
    """
    blocks = max(3, distance // 2 + 1)

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy()
            owner, anchor, home = anchors(values, blocks)
            yield pd.DataFrame({"anchor": anchor, "fingerprint": values[owner], "home": home})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups(frames, ["anchor", "part"]):
            if len(group) > 1:
                yield pd.DataFrame(dict(zip("ab", local_links(group["fingerprint"].to_numpy(), group["home"].to_numpy(), distance))))

    spread_out = stage(prints.mapInPandas(spread, "anchor long, fingerprint long, home boolean"))
    full = (
        spread_out.groupBy("anchor").count().filter(F.col("count") > FULL_ANCHOR)
        .select("anchor", F.ceil(F.col("count") / FULL_ANCHOR).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    return (
        spread_out.join(full, "anchor", "left")
        .select("anchor", "fingerprint", "home", parts.alias("parts"), F.explode(F.sequence(F.lit(1), parts)).alias("part"))
        .withColumn("home", F.col("home") & (F.pmod(F.xxhash64("fingerprint"), "parts") + 1 == F.col("part")))
        .repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInPandas(compare, "a long, b long")
    )


def with_first(prints: DataFrame, rank: Column, distance: int) -> DataFrame:
    """``prints`` with ``first``, the smallest ``rank`` among the rows linked by steps of up to ``distance`` bits.

    Equal values of ``fingerprint`` are compared once.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min(rank).alias("_least"))
    roots = connected_components(near_links(distinct.select("fingerprint"), distance))
    grouped = stage(
        distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
        .select("fingerprint", "_least", F.coalesce("root", "fingerprint").alias("_root")))
    least = grouped.groupBy("_root").agg(F.min("_least").alias("first"))
    return prints.join(grouped.join(least, "_root").select("fingerprint", "first"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Group the documents whose fingerprints are linked by steps of up to ``distance`` bits.

    ``docs`` needs ``doc_id`` and ``text``. The result has ``doc_id``,
    ``fingerprint`` (long) and ``component_id``, the group's smallest
    ``doc_id``; repeated rows stay, and a group whose ids are all null has a
    null ``component_id``.
    """
    prints = stage(fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"))
    return with_first(prints, F.col("doc_id"), distance).select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Keep one row of each group: that with the smallest ``doc_id``, null last, and of equal ids one text.

    Rows are told apart by hashes of id and text, so that no copy of the texts
    is written. Where the row to keep is repeated whole, one of these stays.
    """
    key = {"_id": F.xxhash64("doc_id"), "_text": F.xxhash64("text")}
    prints = stage(fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", *[c.alias(n) for n, c in key.items()], "fingerprint"))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "_text")
    rows = prints.groupBy("doc_id", "_id", "_text", "fingerprint").agg(F.count(F.lit(1)).alias("_rows"))
    marked = stage(
        with_first(rows, rank, distance).withColumn("_kept", F.col("_text").eqNullSafe(F.col("first._text")) & F.col("doc_id").eqNullSafe(F.col("first.doc_id")))
        .filter("not _kept or _rows > 1").select("_id", "_text", "_kept"))
    keyed = docs.withColumns(key)
    repeated = keyed.join(marked.filter("_kept"), ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"])
    return keyed.join(marked, ["_id", "_text"], "left_anti").unionByName(repeated).select(*docs.columns)
