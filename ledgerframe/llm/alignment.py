"""Alignment of two tokenizers over the same texts.

Laid over a text's bytes, the tokens of both sides overlap, and here and there
both end at the same byte. Those common ends cut the tokens into groups that
say the same, and the overlaps show which tokens stand for each other. The
first side is a byte-level tokenizer, the second a sentence-piece model.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from ledgerframe.sources.scratch import stage

BATCH_BYTES = 1 << 20
KNOWN_WORDS = 300_000
BROADCAST_PAIRS = 2_000_000  # about 100 MB in each executor
# How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
MARKS = [",", "|", ";", ""]  # after an id: more of its side, the other side, the next group, the end
ALIGNED = "doc_id string, n_a long, n_b long, n_groups long, n_links long, groups string, a array<int>, b array<int>, times array<int>"


def _byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if printable, else one from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Side(dict):
    """Token ids of words after a space; None where their bytes are not the word's.

    No token of either side goes on from one word over a single space into the
    next, so a text's tokens are those of its words. To bound its memory, the
    table starts anew when full.
    """

    def __init__(self, pieces: list[bytes]) -> None:
        super().__init__()
        self.pieces = pieces
        self.sizes = np.array([len(p) for p in pieces], np.int64)

    def encode(self, words: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def learn(self, words: set[str]) -> None:
        """Have all ``words`` in the table; the new ones are encoded together, which is faster than one by one."""
        new = [word for word in words if word not in self]
        if len(self) + len(new) > KNOWN_WORDS:
            self.clear()
            new = list(words)
        encoded = self.encode(new)
        ids = np.fromiter(chain.from_iterable(encoded), "<i4")
        ends = np.cumsum([len(e) for e in encoded], dtype=np.int64)
        byte_ends = np.r_[0, np.cumsum(self.sizes[ids])][ends].tolist()
        packed, found = ids.tobytes(), b"".join([self.pieces[i] for i in ids.tolist()])
        start = byte_start = 0
        for word, end, byte_end in zip(new, (4 * ends).tolist(), byte_ends):
            self[word] = packed[start:end] if found[byte_start:byte_end] == b" " + word.encode() else None
            start, byte_start = end, byte_end


class ByteSide(Side):
    """A byte-level tokenizer whose ids follow the order of its merges, so that they serve as ranks."""

    def __init__(self, tokenizer: str) -> None:
        stored, byte = json.loads(tokenizer), _byte_level()
        special = {token["id"] for token in stored["added_tokens"]}  # in a text, their strings are plain text
        vocabulary = {i: bytes(byte[c] for c in piece) for piece, i in stored["model"]["vocab"].items() if i not in special}
        self.encoding = Encoding("byte side", pat_str=SPLIT, mergeable_ranks={piece: i for i, piece in vocabulary.items()}, special_tokens={})
        super().__init__([vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)])

    def encode(self, words: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(f" {word}") for word in words]


class PieceSide(Side):
    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = self.model.id_to_piece(list(range(self.model.vocab_size())))
        super().__init__([bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces])

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.model.encode(words, num_threads=1)


@lru_cache(maxsize=1)
def _sides(tokenizer: str, model: bytes) -> tuple[ByteSide, PieceSide]:
    return ByteSide(tokenizer), PieceSide(model)


def _tokens(side: Side, encoded: list[bytes]) -> pd.DataFrame:
    """All tokens of a batch, one document after another along one line of bytes."""
    ids = np.frombuffer(b"".join(encoded), "<i4")
    ends = np.cumsum(side.sizes[ids])
    return pd.DataFrame({"start": ends - side.sizes[ids], "end": ends, "id": ids,
                         "doc": np.repeat(np.arange(len(encoded)), [len(e) // 4 for e in encoded])})


@lru_cache(maxsize=1)
def _written_ids(ids: int) -> list[str]:
    return [f"{i}{mark}" for i in range(ids) for mark in MARKS]


def _group_texts(a: pd.DataFrame, b: pd.DataFrame, common: np.ndarray, docs: int, written: list[str]) -> list[str]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    group_and_side = np.concatenate([2 * np.searchsorted(common, a["end"].to_numpy()), 2 * np.searchsorted(common, b["end"].to_numpy()) + 1])
    order = np.argsort(group_and_side, kind="stable")
    group_and_side = group_and_side[order]
    ids, doc = (np.concatenate([a[c].to_numpy(), b[c].to_numpy()])[order] for c in ("id", "doc"))
    last = np.r_[group_and_side[1:] != group_and_side[:-1], True]
    closing = np.r_[doc[1:] != doc[:-1], True]
    mark = np.where(closing, 3, np.where(last, group_and_side % 2 + 1, 0))
    parts = [written[i] for i in (ids * len(MARKS) + mark).tolist()]
    starts = np.searchsorted(doc, np.arange(docs + 1)).tolist()
    return ["".join(parts[start:stop]) for start, stop in zip(starts, starts[1:])]


def align_batch(encoded_a: list[bytes], encoded_b: list[bytes], a_side: Side, b_side: Side) -> pd.DataFrame:
    """Groups and linked ids of documents whose tokens cover the same bytes on both sides.

    Each token's start lies in one token of the other side, which ``merge_asof``
    finds. Of two tokens that overlap, one starts within the other, so both
    directions together give every overlap.
    """
    a, b = _tokens(a_side, encoded_a), _tokens(b_side, encoded_b)
    seen_from_a = pd.merge_asof(a[["doc", "start", "id"]], b[["start", "id"]], on="start", suffixes=("_a", "_b"))
    seen_from_b = pd.merge_asof(b[["doc", "start", "id"]], a[["start", "id"]].assign(at=a["start"]), on="start", suffixes=("_b", "_a"))
    seen_from_b = seen_from_b[seen_from_b["at"] != seen_from_b["start"]]  # seen from the other side already
    doc, id_a, id_b = (np.concatenate([seen_from_a[c], seen_from_b[c]]).astype(np.int64) for c in ("doc", "id_a", "id_b"))
    docs, all_b = len(encoded_a), len(b_side.sizes)
    pairs, times = np.unique((doc * len(a_side.sizes) + id_a) * all_b + id_b, return_counts=True)
    owner = pairs // all_b // len(a_side.sizes)
    cuts = np.searchsorted(owner, np.arange(1, docs))
    common = np.intersect1d(a["end"], b["end"], assume_unique=True)
    doc_ends = np.cumsum([a_side.sizes[np.frombuffer(e, "<i4")].sum() for e in encoded_a])
    return pd.DataFrame({
        "n_a": [len(e) // 4 for e in encoded_a], "n_b": [len(e) // 4 for e in encoded_b],
        "n_groups": np.diff(np.searchsorted(common, doc_ends, side="right"), prepend=0), "n_links": np.bincount(doc, minlength=docs),
        "groups": _group_texts(a, b, common, docs, _written_ids(max(len(a_side.sizes), all_b))),
        "a": np.split((pairs // all_b % len(a_side.sizes)).astype(np.int32), cuts), "b": np.split((pairs % all_b).astype(np.int32), cuts),
        "times": np.split(times.astype(np.int32), cuts)})


def align_texts(doc_ids: pd.Series, texts: pd.Series, a_side: Side, b_side: Side) -> pd.DataFrame:
    """Encode a batch of texts on both sides and align those that both give back; the others have no tokens."""
    words = [BETWEEN_WORDS.split(text) if text else [] for text in texts]
    distinct = set(chain.from_iterable(words))
    for side in (a_side, b_side):
        side.learn(distinct)
    rows, encoded, left_out = [], [], []
    for doc_id, its in zip(doc_ids.array, words):
        ids = [list(map(side.__getitem__, its)) for side in (a_side, b_side)]
        if its and None not in ids[0] and None not in ids[1]:
            rows.append(doc_id)
            encoded.append([b"".join(side) for side in ids])
        else:
            left_out.append(doc_id)
    none = [[] for _ in left_out]
    parts = [pd.DataFrame({"doc_id": left_out, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups": "", "a": none, "b": none, "times": none})]
    if rows:
        parts.append(align_batch(*map(list, zip(*encoded)), a_side, b_side).assign(doc_id=rows))
    return pd.concat([part for part in parts if len(part)] or parts)


def align(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Align the tokens of both sides in each document's ``text``, read after a space.

    Returns for each ``doc_id`` the numbers of tokens, groups and overlaps
    (links), the ``groups`` as text, and the linked ids ``a`` and ``b`` with how
    many ``times`` each pair is linked. Missing and empty texts, and texts that one side does not give back byte for
    byte, have no tokens: zeros, an empty text and empty lists.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as tokenizer, open(model_file, "rb") as model:
        files = context.broadcast((tokenizer.read(), model.read()))

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sides = _sides(*files.value)
        for frame in frames:
            # Texts are dealt to batches by their running length.
            batch = frame["text"].str.len().fillna(0).cumsum() // BATCH_BYTES
            for _, some in frame.groupby(batch.to_numpy()):
                yield align_texts(some["doc_id"], some["text"], *sides)

    columns = [column.split()[0] for column in ALIGNED.split(", ")]
    doc_id = docs.schema["doc_id"].dataType
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        lambda frames: (frame[columns] for frame in batches(frames)), ALIGNED).withColumn("doc_id", F.col("doc_id").cast(doc_id))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the whole corpus hold each pair of ids, and whether none of its ``b`` holds more."""
    pairs = aligned.select(F.explode(F.arrays_zip("a", "b", "times")).alias("p")).groupBy("p.a", "p.b").agg(F.sum("p.times").alias("count"))
    return pairs.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def score_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best``, the links whose pair is the most frequent of its ``b``, and ``count_sum``, the pair counts of all links.

    ``aligned`` is written before, without the ``groups``, because it is read three times.
    """
    aligned = stage(aligned.drop("groups").withColumn("_row", F.monotonically_increasing_id()))
    counts = stage(pair_counts(aligned))
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("_row", F.explode(F.arrays_zip("a", "b", "times")).alias("p")).select("_row", "p.*")
    sums = links.join(counts, ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return aligned.join(sums, "_row", "left").fillna(0, ["n_best", "count_sum"]).drop("_row")
