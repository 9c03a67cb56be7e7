"""Small made-up documents with odd cases, shared by the tests of this folder."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "the of and ledger entry total Année größer mañana report close year audit cash book 42 tax-free, (net) end.".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept int, sequence_id string"


def prose(words: int, seed: int) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) + chance.choice(["", "", "s", "ing", str(chance.randrange(99))]) for _ in range(words))


def texts() -> list[str | None]:
    """Plain, repeated, nearly equal, empty, blank, missing, very short and very long texts."""
    plain = [prose(20 + 7 * i, i) for i in range(60)]
    copies = [plain[3]] * 25 + [plain[5].replace(" ", "\n"), "  " + plain[5] + "\t"]
    near = [plain[50] + f" more{i}" for i in range(12)]
    return [*plain, *copies, *near, None, "", " \n\t ", None, "a", "a b", "!!! ???", "x" * 30_000, prose(9_000, 99)]


def documents(spark: SparkSession) -> DataFrame:
    """The texts as a table with sources of very unequal size, nulls, and further columns with names that jobs use."""
    rows = [(i * 7 % 1000, text, None if i % 11 == 0 else "en", None if i % 13 == 0 else f"s{i % 3 and i % 5}", len(text or ""), "own", i, "own")
            for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
