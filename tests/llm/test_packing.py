"""Token pieces against plain encoding, and packing against its own rules and the least possible number."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm.rows import documents, no_documents
from ledgerframe.llm.packing import best_fit, length_groups, pack, patterns
from ledgerframe.llm.tokens import token_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids(spark):
    docs = documents(spark).unionByName(spark.createDataFrame(
        [(5000, "don't <|endoftext|>x Á ́a  wide\x1cgap I'LL 1234 '''s")], "doc_id long, text string"), allowMissingColumns=True)
    tokenizer, ids = Tokenizer.from_file(FILE), defaultdict(list)
    for r in sorted(token_pieces(docs, FILE, 512).collect(), key=lambda r: r.piece):
        assert r.start == len(ids[r.doc_id]) == 512 * r.piece
        assert len(r.ids) == 4 * r.length <= 2048
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}


def test_groups_round_up_and_have_about_equal_numbers():
    counts = {length: 1 + length % 7 for length in range(200, 1000)}
    rounded = length_groups(counts, 20)
    sizes = Counter()
    for length, top in rounded.items():
        assert top >= length
        sizes[top] += counts[length]
    assert len(sizes) <= 21 and max(sizes.values()) <= 2 * sum(counts.values()) / 20


def test_patterns_use_every_piece_once_and_fit():
    counts, used = Counter({700: 50, 500: 31, 300: 80, 999: 4}), Counter()
    for filling, times in patterns(counts, 1000):
        assert sum(size * n for size, n in filling.items()) <= 1000
        used.update({size: n * times for size, n in filling.items()})
    assert used == counts


def test_best_fit_takes_the_tightest_room_first():
    assert best_fit({30: 3}, {30: 1, 35: 1, 90: 1}, 100) == [(30, 0, 1, 30, 0), (30, 1, 1, 35, 0), (30, 2, 1, 90, 0)]


def test_packing_is_gapless_complete_and_close_to_the_least_number(spark):
    chance = np.random.default_rng(3)
    lengths = np.r_[chance.integers(1, 1001, 3000), [1000] * 1500, [501] * 200]
    pieces = spark.createDataFrame([(i // 2, i % 2, int(n), "x") for i, n in enumerate(lengths)], "doc_id long, piece int, length long, offset string")
    packed = pack(pieces, 1000).collect()
    assert Counter((r.doc_id, r.piece, r.length) for r in packed) == Counter((r.doc_id, r.piece, r.length) for r in pieces.collect())
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [0, *ends[:-1]] == [offset for offset, _ in sorted(parts)] and ends[-1] <= 1000
    assert len(sequences) <= 1.005 * max(lengths.sum() / 1000, (lengths > 500).sum())


def test_few_and_repeated_pieces(spark):
    docs = documents(spark)
    pieces = token_pieces(docs.unionByName(docs).withColumn("doc_id", F.when(F.col("doc_id") > 100, F.col("doc_id"))), FILE, 2048)
    packed = pack(pieces, 2048)
    assert packed.count() == pieces.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").isEmpty()
    assert pack(token_pieces(no_documents(spark), FILE, 2048), 2048).count() == 0
