"""Token ids of documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

ID_BYTES = 4
KNOWN_WORDS = 500_000
TEXTS_AT_ONCE = 500
LETTERS = "".join(c for c in map(chr, range(ord("A"), 0x100)) if c.isalpha() and c not in "ªµº")
PLAIN = re.compile(rf"([{LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")


class Words(dict):
    """Token ids of words, as little-endian 32-bit integers, worked out when first asked for.

    The tokenizer must never join what ASCII white space separates. Most words
    of a corpus are repeats, which are looked up many times faster than
    encoded. Most new ones are letters and perhaps punctuation; if the
    tokenizer takes these apart and writes letters one by one, such letters go
    straight to its model. To bound its memory, the table starts anew when full.
    """

    def __init__(self, tokenizer: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        written = {letter: self._parts(letter) for letter in LETTERS}
        self.letters = str.maketrans({letter: "".join(parts) for letter, parts in written.items()})
        self.direct = self._parts(f"{LETTERS}!?") == [LETTERS.translate(self.letters), "!?"]

    def _parts(self, text: str) -> list[str]:
        """What the tokenizer's model gets to see of a text."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        text = word.decode()
        plain = self.direct and PLAIN.fullmatch(text)
        if plain and plain[2]:
            ids = self[plain[1].encode()] + self[plain[2].encode()]
        elif plain:
            ids = _packed([token.id for token in self.tokenizer.model.tokenize(text.translate(self.letters))])
        else:
            ids = _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _words(tokenizer: str) -> Words:
    return Words(tokenizer)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Encode each document, end it with ``end_id``, and cut it into pieces of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``ids`` (little-endian 32-bit integers).
    Null and empty texts give one piece, the end id. Only longer documents are
    cut, and only their last piece may be shorter than ``capacity``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    step = capacity * ID_BYTES

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = _words(tokenizer.value)
        # Few texts at once, so that the ids of a whole frame are never in memory together.
        for frame in (whole[i:i + TEXTS_AT_ONCE] for whole in frames for i in range(0, len(whole), TEXTS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(frame["doc_id"].array, frame["text"]):
                ids = words.encode(text) + end
                rows += [(doc_id, i // step, i // ID_BYTES, ids[i:i + step]) for i in range(0, len(ids), step)]
            pieces = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "ids"])
            yield pieces.assign(length=pieces["ids"].str.len() // ID_BYTES)[["doc_id", "piece", "start", "length", "ids"]]

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids binary").withColumn("doc_id", F.col("doc_id").cast(doc_id))
