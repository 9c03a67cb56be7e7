"""Phrases whose words stand together more often than their parts suggest.

Counts of words and phrases are kept as two sorted streams. In prefix order,
every phrase follows the words that it begins with, and in suffix order the
words that it ends with. So one pass over each stream finds the counts of a
phrase's parts by looking back, and tells a phrase of each longer one around
it. The two passes then meet in a merge join.

Most phrases of a corpus occur a few times only. A first look at the texts
counts phrases roughly, many to a cell, so that the second look writes out only
those that may be frequent. What it counts is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.operators.ordered import in_parts, look_back
from ledgerframe.sources.scratch import stage

LONGEST = 3
LEAST_COUNT = 10
ABSORBED_PERCENT = 50
BATCH_BYTES = 8 << 20
CELL_BITS, SEGMENT_BITS = 27, 16  # 16 MB of cells, whatever the corpus
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number without a pattern
PIECE_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
COUNTED = "lang string, size int, phrase string, count long"


class Words:
    """The words of some texts in one language, in order: their codes in ``known``, and their pieces."""

    def __init__(self, lang: str, texts: list[bytes]) -> None:
        data = b"\n".join(texts).lower().translate(PIECE_ENDS)  # only A-Z have a lower case here
        letters = np.frombuffer(data, np.uint8)
        inside = ~np.isin(letters, np.frombuffer(b" \t\n", np.uint8))
        starts = np.flatnonzero(inside & np.r_[True, ~inside[:-1]]) if len(letters) else np.array([], int)
        self.piece = np.cumsum(letters == ord("\n"))[starts]
        codes, known = pd.factorize(np.array(data.split(), object))
        self.codes, self.known = codes.astype(np.int64), known.astype(object)
        self.hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in known), np.uint64, len(known))
        self.lang = np.uint64(xxhash.xxh3_64_intdigest(lang))

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size from 2, where a phrase starts within one piece, and the cell of each start."""
        words = self.hashes[self.codes]
        mixed = words ^ self.lang
        for size in range(2, min(LONGEST, len(words)) + 1):
            mixed = (mixed[:-1] ^ mixed[:-1] >> np.uint64(32)) * MIX + words[size - 1:]
            cells = (mixed * MIX) >> np.uint64(64 - CELL_BITS)
            yield size, self.piece[size - 1:] == self.piece[:len(self.piece) - size + 1], cells.astype(np.int64)

    def counted(self, frequent: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """All words, and the phrases whose cells are ``frequent``, space-joined, with their counts."""
        names, keys = self.known, self.codes
        yield 1, names, np.bincount(self.codes, minlength=len(names))
        found_before = np.ones(len(keys), bool)
        for size, whole, cells in self.phrases():
            # A phrase is known by the number of its beginning and the code of its last word.
            here = np.flatnonzero(whole & found_before[:-1] & (frequent[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool))
            joined = keys[here] * len(self.known) + self.codes[here + size - 1]
            found, places, count = np.unique(joined, return_inverse=True, return_counts=True)
            names = names[found // len(self.known)] + b" " + self.known[found % len(self.known)] if len(found) else names[:0]
            yield size, names, count
            found_before, keys = np.zeros(len(cells), bool), np.zeros(len(cells), np.int64)
            found_before[here], keys[here] = True, places


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Words]]:
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            batch, size = [], 0
            for text in texts:
                batch.append(text.encode())
                size += len(batch[-1])
                if size >= BATCH_BYTES:
                    yield lang, Words(lang, batch)
                    batch, size = [], 0
            if batch:
                yield lang, Words(lang, batch)


def frequent_cells(texts: DataFrame, least: int) -> np.ndarray:
    """The cells in which ``least`` phrases or more fall, as bits."""

    def hit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, words in _batches(frames):
            cells = np.concatenate([np.array([], np.int64), *(cells[whole] for _, whole, cells in words.phrases())])
            cells, count = np.unique(cells, return_counts=True)
            segments, starts = np.unique(cells >> SEGMENT_BITS, return_index=True)
            inside, count = (cells & (1 << SEGMENT_BITS) - 1).astype("<u2"), np.minimum(count, least).astype(np.uint8)
            bounds = list(zip(starts, [*starts[1:], len(cells)]))
            yield pd.DataFrame({"segment": segments, "cells": [inside[a:b].tobytes() for a, b in bounds], "counts": [count[a:b].tobytes() for a, b in bounds]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        cells, counts = np.frombuffer(b"".join(rows["cells"]), "<u2"), np.frombuffer(b"".join(rows["counts"]), np.uint8)
        often = np.bincount(cells, counts, 1 << SEGMENT_BITS) >= least
        return pd.DataFrame({"segment": rows["segment"].iloc[:1], "bits": [np.packbits(often, bitorder="little").tobytes()]})

    merged = texts.mapInPandas(hit, "segment long, cells binary, counts binary").groupBy("segment").applyInPandas(merge, "segment long, bits binary")
    bits = np.zeros((1 << CELL_BITS - SEGMENT_BITS, 1 << SEGMENT_BITS - 3), np.uint8)
    for row in merged.collect():
        bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """How often each word, and each phrase of up to ``LONGEST`` words, occurs in each language.

    Phrases that occur less than ``least`` times may be missing. A phrase does
    not go over punctuation or the end of a line. Missing languages count as
    ``und``, missing texts as empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_cells(texts, least))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words in _batches(frames):
            for size, names, counts in words.counted(frequent.value):
                if len(names):
                    yield pd.DataFrame({"lang": lang, "size": size, "phrase": [name.decode() for name in names], "count": counts})

    return texts.mapInPandas(count, COUNTED).groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))


def _with_parts(stream: DataFrame, order: str) -> DataFrame:
    """Add what a pass in ``order`` tells: the counts of the one and two words that each phrase starts with there."""
    parts = stream.withColumns({f"of_{size}": F.when(F.col("size") == size, F.col("count")) for size in range(1, LONGEST)})
    columns = [f"of_{size}" for size in range(1, LONGEST)]
    return look_back(in_parts(parts, "lang", order), ["lang"], [order], columns).drop(*columns, "part").where("size > 1")


def collocations(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Score the phrases of each language that occur ``least`` times or more.

    Cut into two, a phrase of count ``a`` has parts of counts ``l`` and ``r``
    and the score ``1000000 a a / (l r)``, rounded down; its lowest-scoring cut
    counts, the first of several. A phrase is left out if a longer one around
    it is at least half as frequent. ``n`` counts the language's words. Returns
    ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    counts = stage(phrase_counts(docs, least))
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("count").alias("n"))
    stream = counts.where(F.col("count") >= least).withColumn("forward", F.split("phrase", " ")).withColumn("backward", F.reverse("forward"))
    left = _with_parts(stream, "forward").withColumnsRenamed({f"before_of_{k}": f"left_{k}" for k in range(1, LONGEST)})
    right = _with_parts(stream, "backward").withColumnsRenamed({f"before_of_{k}": f"right_{k}" for k in range(1, LONGEST)})
    both = stage(left.hint("merge").join(right.select("lang", "phrase", *[f"right_{k}" for k in range(1, LONGEST)]), ["lang", "phrase"]))

    # With three words at most, every shorter phrase inside a longer one begins or ends it.
    inside = [
        F.when((F.col("size") > k) & (F.col("count") * 100 >= F.col(f"{side}_{k}") * ABSORBED_PERCENT), F.array_join(F.slice("forward", start, k), " "))
        for k in range(2, LONGEST) for side, start in (("left", F.lit(1)), ("right", F.col("size") - k + 1))]
    absorbed = both.select("lang", F.explode(F.array_compact(F.array(*inside))).alias("phrase")).distinct()

    rights = F.array(*[F.col(f"right_{k}") for k in range(1, LONGEST)])
    cuts = both
    for k in range(1, LONGEST):
        cuts = cuts.withColumn(f"rest_{k}", F.when(F.col("size") > k, F.get(rights, F.col("size") - k - 1)))
    # Products of counts need more than 64 bits: decimals hold them whole.
    whole = lambda column: f"CAST({column} AS DECIMAL(15, 0))"
    score = lambda k: F.expr(f"({whole('count')} * {whole('count')} * 1000000) div ({whole(f'left_{k}')} * {whole(f'rest_{k}')})")
    cut = lambda k: F.when(F.col("size") > k, F.struct(score(k).alias("score"), F.lit(k).alias("k"), F.col(f"left_{k}").alias("l"), F.col(f"rest_{k}").alias("r")))
    lowest = F.array_min(F.array_compact(F.array(*[cut(k) for k in range(1, LONGEST)])))
    kept = cuts.withColumn("cut", lowest).join(absorbed, ["lang", "phrase"], "left_anti")
    return kept.join(totals, "lang").select("lang", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score")


def best_collocations(found: DataFrame, best: int) -> DataFrame:
    """The ``best`` phrases of each language by score, count and name, with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
