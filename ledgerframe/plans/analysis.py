"""Jobs beside the filings: sales registers, text search and audit analysis.

Each job takes the session and the folder of the tables, and returns its result
over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators import projection, text_search, unusual
from ledgerframe.plans.filing import chart_postings
from ledgerframe.sources.scratch import output_folder, stage
from ledgerframe.sources.tables import Tables
from ledgerframe.streaming import registers

PROJECTED_YEAR = 2025
SEARCHES = ["cash advance", "audit finding", "según revisión"]


def register_readings(spark: SparkSession, base: str) -> DataFrame:
    """Interim (X) and end-of-day (Z) readings of every sales register, from the events as a stream."""
    out = output_folder(spark, "register_readings")
    registers.stream_sales(registers.read_events(spark, f"{base}/events*.parquet"), f"{out}/hours", f"{out}/checkpoint")
    return registers.read_readings(spark, f"{out}/hours")


def ledger_text_search(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Index the documents and the remarks of live postings, then run the standing searches and all benchmark texts."""
    out = out or output_folder(spark, "ledger_text_search")
    remarks = chart_postings(Tables.read(spark, base)).where("remarks IS NOT NULL").groupBy(F.col("remarks").alias("text")).agg(F.min("name").alias("id"))
    documents = spark.read.parquet(f"{base}/documents.parquet").select("text", F.col("doc_id").cast("string").alias("id"))
    text_search.write_index(documents.withColumn("source", F.lit("document")).unionByName(stage(remarks).withColumn("source", F.lit("remark"))), out)
    searches = spark.createDataFrame([(s,) for s in SEARCHES], "search string").union(
        spark.read.parquet(f"{base}/benchmark.parquet").select("text"))
    return text_search.search(spark, out, searches)


def unusual_vouchers(spark: SparkSession, base: str) -> DataFrame:
    """Every company's vouchers, those with the most unusual combination of accounts first in rank."""
    return unusual.unusual_vouchers(chart_postings(Tables.read(spark, base)))


def profit_projection(spark: SparkSession, base: str) -> DataFrame:
    """Expected monthly profit of every company for the coming year, with the forecast's test on the last one."""
    return projection.profit_projection(stage(projection.monthly_profit(chart_postings(Tables.read(spark, base)))), PROJECTED_YEAR)
