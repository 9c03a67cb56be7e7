"""Shards hold whole groups, gapless slots and nearly equal numbers of bytes."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from llm.rows import documents, no_documents, prose, texts
from ledgerframe.llm.sharding import best_fit_decreasing, fill_shards, shard


def test_each_size_enters_the_tightest_bin():
    assert best_fit_decreasing([7, 6, 5, 4, 3, 3, 1], 10) == [0, 1, 2, 1, 0, 2, 2]


def test_equal_shares_and_one_bin_for_what_exceeds_them():
    sizes = sorted([5000, *range(1, 400)], reverse=True)
    loads = Counter()
    for size, number in zip(sizes, fill_shards(sizes, 20)):
        loads[number] += size
    rest = [load for number, load in loads.items() if number != 0]
    assert loads[0] == 5000 and len(rest) == 19 and max(rest) - min(rest) <= 0.01 * max(rest)
    assert fill_shards([], 3) == [] and fill_shards([4], 3) == [0]


def test_documents_in_shards(spark):
    docs = documents(spark)
    more = spark.createDataFrame([(10_000 + i, prose(30 + i % 50, i)) for i in range(4000)], "doc_id long, text string")
    rows = shard(docs.unionByName(more, allowMissingColumns=True), 8).collect()
    assert len(rows) == len(texts()) + 4000
    slots, homes, loads = defaultdict(list), defaultdict(set), Counter()
    for r in rows:
        data = (r.text or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        homes[r.text or ""].add(r.shard)
        loads[r.shard] += r.size
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert max(loads.values()) - min(loads.values()) <= 0.01 * max(loads.values())


def test_an_empty_table_has_no_shards(spark):
    assert shard(no_documents(spark), 8).count() == 0
