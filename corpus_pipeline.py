"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and
the folder of the other tables. ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.llm import exact_dedup, language, mixing, packing, simhash, tokens
from ledgerframe.llm.jobs import MOST_BITS, SEQUENCE_TOKENS, SHINGLE_WORDS, table, tokenizer_file
from ledgerframe.sources.scratch import stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are in no language; a missing language is filled in."""
    return language.keep_identified(docs)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MOST_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks, in training order."""
    return mixing.take_in_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into token pieces and pack these into training sequences."""
    return packing.pack(tokens.token_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_equal_texts),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for _, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
