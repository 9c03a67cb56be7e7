"""The general ledger book in numbered pages, for copying by hand into bound books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions.money import add, money_sum, sub
from ledgerframe.sources.buckets import generations
from ledgerframe.sources.scratch import stage

PAGE_ENTRIES = 40
ENTRY = ["entry_no", "posting_date", "voucher_type", "voucher_no", "name", "party", "remarks", "debit", "credit", "balance"]


def book_pages(entries: DataFrame, per_page: int = PAGE_ENTRIES) -> DataFrame:
    """Set the entries of each account on pages, numbered through each company's book.

    ``entries`` come from ``books.general_ledger_book``. A page brings forward
    the balance before its first entry and carries forward that of its last.
    Entries are shuffled once, to their page's place in the order of all books.
    """
    first, last = F.col("entries")[0], F.element_at("entries", -1)
    entries = stage(entries.select("company", "account", *ENTRY))
    accounts_before = Window.partitionBy("company").orderBy("account").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(
        entries.groupBy("company", "account").agg(F.ceil(F.max("entry_no") / per_page).alias("_pages"))
        .select("company", "account", F.coalesce(F.sum("_pages").over(accounts_before), F.lit(0)).alias("_before")))
    page_no = F.col("_before") + F.floor((F.col("entry_no") - 1) / per_page) + 1
    return (
        entries.join(starts, ["company", "account"]).withColumn("page_no", page_no).repartitionByRange("company", "page_no")
        .groupBy("company", "page_no", "account")
        .agg(F.array_sort(F.collect_list(F.struct(*ENTRY))).alias("entries"), money_sum("debit").alias("debit"), money_sum("credit").alias("credit"))
        .select(
            "company", "page_no", "account", first["entry_no"].alias("first_entry"), last["entry_no"].alias("last_entry"),
            add(sub(first["balance"], first["debit"]), first["credit"]).alias("brought_forward"), "debit", "credit",
            last["balance"].alias("carried_forward"), "entries"))


def write_book(pages: DataFrame, path: str) -> None:
    """Write a new edition of the book at ``path``, page after page as ``book_pages`` deals them.

    Spark moves the pages into place only when all are written, and
    ``read_book`` opens the newest complete edition. So a write that fails adds
    no page, and the edition before stays in use.
    """
    done = generations(pages.sparkSession, path)
    (
        pages.sortWithinPartitions("company", "page_no")
        .write.mode("overwrite").option("mapreduce.fileoutputcommitter.algorithm.version", "1")
        .parquet(f"{path}/generation={done[-1] + 1 if done else 0}")
    )


def read_book(spark: SparkSession, path: str) -> DataFrame:
    """All pages of the newest complete edition, with their entries."""
    return spark.read.parquet(f"{path}/generation={generations(spark, path)[-1]}")
