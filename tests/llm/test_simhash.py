"""Fingerprints against a plain count of bits, and their groups against all pairs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from llm.rows import documents, no_documents, texts
from ledgerframe.llm.components import connected_components
from ledgerframe.llm.simhash import _syndrome, anchors, drop_near_duplicates, fingerprint, near_duplicates, near_links


def plain_fingerprint(text: str | None, shingle: int) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]
    runs = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64(run.encode(), seed=42).intdigest() for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(links: list[tuple[int, int]], nodes: set[int]) -> dict[int, int]:
    root = {n: n for n in nodes}

    def find(n: int) -> int:
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints_equal_a_plain_count_of_bits():
    for text in [*texts(), "É É é a b c d e f", "A B"]:
        assert fingerprint(text, 4) % (1 << 64) == plain_fingerprint(text, 4)


def test_every_word_has_one_anchor_within_three_bits_and_all_within_four():
    values = np.random.default_rng(1).integers(-(1 << 63), (1 << 63) - 1, 200)
    owner, anchor, home = anchors(values, 3)
    assert Counter(owner[home].tolist()) == dict.fromkeys(range(200), 3)
    word = values[owner].view(np.uint64) >> np.array([0, 21, 42], np.uint64)[anchor >> 23]
    width = np.array([21, 21, 22])[anchor >> 23]
    distance = np.bitwise_count((word.astype(np.int64) & ((1 << width) - 1)) ^ (anchor & ((1 << 23) - 1)))
    assert distance[home].max() == 3 and distance.max() == 4
    assert not _syndrome(anchor & ((1 << 23) - 1)).any()


def test_links_connect_exactly_the_prints_within_the_distance(spark):
    chance = np.random.default_rng(2)
    values = set()
    for base in chance.integers(-(1 << 63), (1 << 63) - 1, 150).tolist():
        for flips in (0, 2, 4, 5, 7):
            value = np.int64(base)
            for bit in chance.choice(64, flips, replace=False):
                value ^= np.int64(np.uint64(1 << int(bit)).view(np.int64))
            values.add(int(value))
    array = np.array(sorted(values))
    near = np.argwhere(np.bitwise_count(array[:, None] ^ array[None, :]) <= 4)
    found = near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4).collect()
    assert components([(r.a, r.b) for r in found], values) == components([(int(array[a]), int(array[b])) for a, b in near], values)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 300)] + [(400, 401), (401, 402), (402, 400), (500, 500)]
    found = connected_components(spark.createDataFrame(links[::-1], "a long, b long")).collect()
    nodes = {n for link in links for n in link} - {500}
    assert {r.node: r.root for r in found} == components(links[:-1], nodes)
    assert len(found) == len(nodes)


def test_documents_are_grouped_by_their_smallest_id(spark):
    docs = documents(spark)
    rows = docs.collect()
    prints = {r.doc_id: plain_fingerprint(r.text, 4) for r in rows}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
    found = near_duplicates(docs, 4, 4).collect()
    assert {r.doc_id: r.component_id for r in found} == components(links, set(prints))
    kept = drop_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(components(links, set(prints)).values()))


def test_missing_ids_and_empty_tables(spark):
    assert near_duplicates(no_documents(spark), 4, 4).count() == 0
    docs = documents(spark).withColumn("doc_id", F.lit(None).cast("long"))
    groups = near_duplicates(documents(spark), 4, 4).select("component_id").distinct().count()
    assert drop_near_duplicates(docs, 4, 4).count() == groups


def test_a_clean_text_stays_when_a_near_copy_has_its_id(spark):
    clean, other = texts()[40], texts()[50]
    docs = spark.createDataFrame([(1, other), (2, clean), (2, other + " more")], "doc_id long, text string")
    assert sorted(drop_near_duplicates(docs, 4, 4).collect()) == sorted([(1, other), (2, clean)])


def test_one_of_wholly_repeated_rows_stays(spark):
    rows = [(1, texts()[40])] * 3 + [(None, texts()[50])] * 3
    assert sorted(drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 4).collect(), key=str) == sorted(set(rows), key=str)
