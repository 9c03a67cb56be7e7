"""The index finds what a scan of all texts finds."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ledgerframe.operators import text_search

WORDS = "cash audit Finding advance año GRÖSSE 42 ledger the the the of".split()


def _scan(texts, search):
    """The ten best texts of each source, scored one after another."""
    words = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    out = []
    for source in sorted({source for source, _, _ in texts}):
        counted = {i: Counter(words(text)) for s, i, text in texts if s == source and words(text)}
        mean = sum(map(Counter.total, counted.values())) / len(counted)
        scores = {}
        for word in set(words(search)):
            holding = [i for i in counted if word in counted[i]]
            for i in holding:
                f, rarity = counted[i][word], math.log(1 + (len(counted) - len(holding) + 0.5) / (len(holding) + 0.5))
                scores[i] = scores.get(i, 0) + rarity * 2.2 * f / (f + 0.3 + 0.9 * counted[i].total() / mean)
        best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:10]
        out += [(search, source, rank, i, round(scores[i], 9)) for rank, i in enumerate(best, 1)]
    return out


def test_search_equals_a_scan_of_all_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_search, "BLOCK_TEXTS", 40)
    monkeypatch.setattr(text_search, "SEARCHES_AT_ONCE", 2)
    chance = random.Random(4)
    texts = [(chance.choice("ab"), str(n), " ".join(chance.choices(WORDS, k=chance.randrange(1, 30)))) for n in range(300)]
    texts += [("a", "1000", None), ("a", "1001", ""), ("b", "1002", "... !"), ("b", "1003", "the-cash/The_cash"), ("b", "1004", "zebra " * 5_000)]
    searches = ["cash advance", "AUDIT finding audit", "the", "größe año", "zebra 42", "unknown", "", "!"]
    text_search.write_index(spark.createDataFrame(texts, "source string, id string, text string"), str(tmp_path))
    asked = spark.createDataFrame([(s,) for s in searches + [None, "the"]], "search string")
    found = [(r.search, r.source, r.rank, r.id, round(r.score, 9)) for r in text_search.search(spark, str(tmp_path), asked).collect()]
    assert sorted(found) == sorted(row for search in searches for row in _scan(texts, search))


def test_more_texts_are_indexed_in_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_search, "BLOCK_TEXTS", 10)
    text_search.write_index(spark.createDataFrame([("a", str(n), "cash advance") for n in range(400)], "source string, id string, text string"), str(tmp_path))
    assert len(list(tmp_path.glob("lists/*.parquet"))) > int(spark.conf.get("spark.sql.shuffle.partitions"))
