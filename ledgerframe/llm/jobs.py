"""The operations of this package applied to whole tables, with production settings.

Each job takes the session and the folder that holds the tables, and returns
its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import alignment, collocations, exact_dedup, language, mixing, nearest, packing, personal_data, sharding, simhash, tokens, toxicity, warc
from ledgerframe.sources.scratch import output_folder

SEQUENCE_TOKENS = 2048
SHARDS = 40
SHINGLE_WORDS, MOST_BITS = 4, 4
NEIGHBOURS = 5
PHRASES = 2000
HELD_OUT = 5  # one label of so many is kept from training
TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer's path in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of e-mail addresses, IP addresses, card and phone numbers in every document."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    counts = [F.size(F.filter("certain", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    certain, spans = (personal_data.as_text(F.col(c)) for c in ("certain", "spans"))
    return found.select("doc_id", *counts, F.sha2(certain, 256).alias("base_sha256"), spans.alias("spans"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into training sequences."""
    pieces = tokens.token_pieces(table(spark, folder, "documents"), tokenizer_file(), SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, SEQUENCE_TOKENS)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed web archives and list the records read back from them."""
    pages, archive = table(spark, folder, "pages"), output_folder(spark, "archive")
    warc.write_archive(pages, archive)
    kind = pages.schema["page_id"].dataType
    return warc.read_archive(spark, archive).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources takes, in training order."""
    mixed = mixing.mix(table(spark, folder, "documents").select("doc_id", "source", "text"))
    first_due = F.element_at("positions", 1)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", F.when(F.size("positions") > 0, first_due).alias("first_due")).orderBy(F.asc_nulls_last("first_due"), "doc_id")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of ``SHARDS`` shards with nearly equal numbers of bytes."""
    placed = sharding.shard(table(spark, folder, "documents").select("doc_id", "text"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other vectors of every fiftieth vector."""
    return nearest.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, NEIGHBOURS)


def group_equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts and the one that stays."""
    marked = exact_dedup.mark_duplicates(table(spark, folder, "documents"), ["doc_id"])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def identify_page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page from its text, markup and address."""
    documents = table(spark, folder, "documents")
    model = language.train(documents.select("text", F.col("lang").alias("language")))
    found = language.identify(language.page_evidence(table(spark, folder, "pages")), model)
    return found.withColumnRenamed("id", "page_id")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    grouped = simhash.near_duplicates(table(spark, folder, "documents"), SHINGLE_WORDS, MOST_BITS)
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how usual these overlaps are."""
    aligned = alignment.align(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.score_links(aligned.withColumn("groups_sha256", digest)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words most belong together."""
    return collocations.best_collocations(collocations.collocations(table(spark, folder, "documents")), PHRASES)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0
    model = toxicity.train(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
