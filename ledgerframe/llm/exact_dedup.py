"""Exact deduplication of documents with a two-pass Bloom filter.

The first pass counts, up to two, how often each bit of a Bloom filter is hit
by the documents' hashes. A document whose bits were all hit twice may have a
copy; any other has none. The second pass sends only the possible copies
through a shuffle, where their SHA-256 decides; the rest stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.sources.scratch import stage

BITS_PER_ROW = 16
HASHES = 3
SEGMENT_BITS = 1 << 16
MAX_FILTER_BYTES = 512 << 20


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", "")


def _hits(keys: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's segment of the filter, and its bits there: one row per hash."""
    keys = keys.view(np.uint64)
    segment = (keys >> np.uint64(32)) % np.uint64(segments)
    step = (keys >> np.uint64(16)) | np.uint64(1)
    bits = np.stack([(keys + np.uint64(i) * step) % np.uint64(SEGMENT_BITS) for i in range(HASHES)])
    return segment.astype(np.int64), bits.astype(np.int64)


def repeated_bits(keys: DataFrame, segments: int) -> np.ndarray:
    """The filter bits that two or more rows of the long column ``key`` hit.

    Each task sends the bits that it hit, a few bytes for each row, and each
    segment of the filter is put together on its own. The array has one row of
    packed bits per segment.
    """

    def hit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            segment, bits = _hits(frame["key"].to_numpy(), segments)
            places, counts = np.unique(segment * SEGMENT_BITS + bits, return_counts=True)
            owner = places // SEGMENT_BITS
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else []
            inside = (places % SEGMENT_BITS).astype("<u2")
            parts = zip(np.split(inside, starts[1:]), np.split(counts > 1, starts[1:])) if len(owner) else ()
            rows = [(p.tobytes(), p[twice].tobytes()) for p, twice in parts]
            yield pd.DataFrame({"segment": owner[starts] if len(owner) else [], "once": [r[0] for r in rows],
                                "twice": [r[1] for r in rows]})

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(SEGMENT_BITS, np.int64)
        for column in ("once", "twice"):
            counts += np.bincount(np.frombuffer(b"".join(frame[column]), "<u2"), minlength=SEGMENT_BITS)
        return pd.DataFrame({"segment": frame["segment"].iloc[:1], "bits": [np.packbits(counts > 1).tobytes()]})

    merged = (
        keys.mapInPandas(hit, "segment long, once binary, twice binary")
        .groupBy("segment").applyInPandas(merge, "segment long, bits binary")
    )
    table = np.zeros((segments, SEGMENT_BITS // 8), np.uint8)
    for row in merged.collect():
        table[row.segment] = np.frombuffer(row.bits, np.uint8)
    return table


def mark_duplicates(docs: DataFrame, columns: list[str] | None = None, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Find the documents whose texts are equal but for white space.

    ``docs`` needs ``doc_id`` and ``text``. The given ``columns`` (all by
    default) stay, and these are added or replaced: ``text_sha256`` of the text
    without white space, ``group_size``, ``keep_id`` (the group's longest text,
    then the smallest ``doc_id``) and ``kept``. Null and empty texts form one
    group. Of rows with the same ``doc_id`` one is kept; a null ``doc_id``
    comes last. The filter takes two bytes for each row, up to
    ``max_filter_bytes``; beyond that more rows are shuffled and the result
    stays the same.
    """
    docs = docs.drop("text_sha256", "group_size", "keep_id", "kept", "_row", "_rank", "_repeats", "_first")
    columns = [c for c in columns or docs.columns if c in docs.columns]
    clean = normalised(F.col("text"))
    segments = max(1, min(docs.count() * BITS_PER_ROW, max_filter_bytes * 8) // SEGMENT_BITS)
    table = docs.sparkSession.sparkContext.broadcast(repeated_bits(docs.select(F.xxhash64(clean).alias("key")), segments))

    @F.pandas_udf("boolean")
    def may_repeat(key: pd.Series) -> pd.Series:
        segment, bits = _hits(key.to_numpy(), segments)
        found = table.value[segment, bits // 8] >> (7 - bits % 8).astype(np.uint8) & 1
        return pd.Series(found.all(axis=0))

    length = F.length(F.coalesce("text", F.lit("")))
    rows = docs.select(
        *columns, F.sha2(clean, 256).alias("text_sha256"), may_repeat(F.xxhash64(clean)).alias("_repeats"),
        F.struct(-length, F.col("doc_id").isNull(), "doc_id", F.monotonically_increasing_id().alias("row")).alias("_rank"))
    alone = rows.filter(~F.col("_repeats")).select(
        *columns, "text_sha256", F.lit(1).cast("long").alias("group_size"), F.col("_rank.doc_id").alias("keep_id"), F.lit(True).alias("kept"))
    repeats = stage(rows.filter("_repeats"))  # written once, so that the row numbers hold
    groups = stage(  # on its own, so that Spark can split a group that very many rows share
        repeats.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"), F.min("_rank").alias("_first")))
    decided = repeats.join(groups, "text_sha256").select(
        *columns, "text_sha256", "group_size", F.col("_first.doc_id").alias("keep_id"), (F.col("_rank.row") == F.col("_first.row")).alias("kept"))
    return alone.unionByName(decided)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of equal texts, with its columns as they are."""
    spare = [c for c in ("text_sha256", "group_size", "keep_id", "kept") if c in docs.columns]
    marked = mark_duplicates(docs.withColumnsRenamed({c: f"_own_{c}" for c in spare})).filter("kept")
    return marked.drop("text_sha256", "group_size", "keep_id", "kept").withColumnsRenamed({f"_own_{c}": c for c in spare}).select(*docs.columns)
