"""Alignment compared with walking both token lists of every text byte by byte."""

from __future__ import annotations

import hashlib
from collections import Counter
from functools import cache

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerframe.llm import alignment, jobs
from llm.rows import SCHEMA, documents, no_documents

ODD = [" a", "a ", "  a  b   c", "a\n b", "a \n\n  b\tc", "\n", "a ▁ b", "<|endoftext|> x", "<s> a </s>", "\0a b", "ﬁ ½ é", "don't 'S", "😀 x", "أهلا بك"]


@cache
def _sides():
    a_side = Tokenizer.from_file(jobs.tokenizer_file(jobs.BYTE_TOKENIZER))
    a_side.encode_special_tokens = True
    return a_side, SentencePieceProcessor(model_file=jobs.tokenizer_file(jobs.PIECE_TOKENIZER))


def _tokens(text):
    """Ids and bytes of both sides, encoded whole."""
    a_side, b_side = _sides()
    byte = alignment._byte_level()
    a = [(i, bytes(byte[c] for c in a_side.id_to_token(i))) for i in a_side.encode(f" {text}", add_special_tokens=False).ids]
    piece = lambda p: bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode()
    b = [(i, piece(b_side.id_to_piece(i))) for i in b_side.encode(text)]
    return (a, b) if b"".join(p for _, p in a) == b"".join(p for _, p in b) == f" {text}".encode() else ([], [])


def _owners(tokens):
    return [place for place, (_, piece) in enumerate(tokens) for _ in piece]


def _aligned(text):
    a, b = _tokens(text) if text else ([], [])
    links = sorted(set(zip(_owners(a), _owners(b))))
    groups, open_a, open_b = [], [], []
    of_a, of_b = _owners(a), _owners(b)
    for at in range(len(of_a)):
        ends = [at + 1 == len(of) or of[at + 1] != of[at] for of in (of_a, of_b)]
        open_a += [str(a[of_a[at]][0])] * ends[0]
        open_b += [str(b[of_b[at]][0])] * ends[1]
        if all(ends):
            groups.append(",".join(open_a) + "|" + ",".join(open_b))
            open_a, open_b = [], []
    return len(a), len(b), len(groups), [(a[i][0], b[j][0]) for i, j in links], ";".join(groups)


def test_every_text_is_aligned_as_byte_by_byte(spark, tmp_path):
    docs = documents(spark).where("length(text) < 3000 OR text IS NULL").unionByName(
        spark.createDataFrame([(5_000 + i, text, None, None, 0, None, 0, None) for i, text in enumerate(ODD)], SCHEMA))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = {row.doc_id: _aligned(row.text) for row in docs.collect()}
    repeated = {i for i, n in Counter(r.doc_id for r in docs.collect()).items() if n > 1}
    assert not repeated
    count = Counter(pair for *_, links, _ in expected.values() for pair in links)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    found = {row.doc_id: tuple(row)[1:] for row in jobs.align_tokenizers(spark, str(tmp_path)).collect()}
    assert found == {
        doc_id: (n_a, n_b, n_groups, len(links), sum(count[p] == best[p[1]] for p in links), sum(count[p] for p in links),
                 hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for doc_id, (n_a, n_b, n_groups, links, groups) in expected.items()}


def test_many_pairs_are_joined_without_a_broadcast(spark, monkeypatch):
    files = jobs.tokenizer_file(jobs.BYTE_TOKENIZER), jobs.tokenizer_file(jobs.PIECE_TOKENIZER)
    aligned = alignment.align(documents(spark), *files)
    usual = sorted(map(str, alignment.score_links(aligned).collect()))
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 0)
    assert sorted(map(str, alignment.score_links(aligned).collect())) == usual


def test_no_documents(spark):
    assert alignment.score_links(alignment.align(no_documents(spark), jobs.tokenizer_file(jobs.BYTE_TOKENIZER), jobs.tokenizer_file(jobs.PIECE_TOKENIZER))).count() == 0
