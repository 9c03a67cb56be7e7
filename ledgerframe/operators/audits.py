"""Ledger audits: fiscal-year labels, late entries and activity statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.operators.ledger import live_postings


def expected_fiscal_year(postings: DataFrame, fiscal_year: DataFrame) -> DataFrame:
    """Add ``expected_fiscal_year`` and ``expected_year_end`` to each posting.

    A year of the posting's company goes before one open to all; where several
    apply, the latest start wins, then the greatest name. Each company brings
    the list of its own years. Years open to all become one row per day.
    """
    years = fiscal_year.where(F.col("disabled") == 0).select("companies", F.struct("year_start_date", "name", "year_end_date").alias("_year"))
    own = years.select(F.explode("companies").alias("company"), "_year").groupBy("company").agg(F.collect_list("_year").alias("_own"))
    by_day = (
        years.where(F.size("companies") == 0)
        .select("_year", F.explode(F.sequence("_year.year_start_date", "_year.year_end_date")).alias("posting_date"))
        .groupBy("posting_date")
        .agg(F.max("_year").alias("_open"))
    )
    day = F.col("posting_date")
    in_own = F.array_max(F.filter("_own", lambda y: day.between(y["year_start_date"], y["year_end_date"])))
    year = F.coalesce(in_own, F.col("_open"))
    joined = postings.join(own, "company", "left").join(by_day, "posting_date", "left")
    return joined.withColumns({"expected_fiscal_year": year["name"], "expected_year_end": year["year_end_date"]}).drop("_own", "_open")


def fiscal_year_mismatch(gl: DataFrame, fiscal_year: DataFrame) -> DataFrame:
    """Live postings whose fiscal-year label is missing or differs from the expected one."""
    rows = expected_fiscal_year(live_postings(gl), fiscal_year)
    return rows.where(
        F.col("fiscal_year").isNull() | ~F.col("fiscal_year").eqNullSafe(F.col("expected_fiscal_year"))
    ).select("name", "company", "posting_date", "fiscal_year", "expected_fiscal_year")


def late_posting_audit(gl: DataFrame, fiscal_year: DataFrame) -> DataFrame:
    """Live postings created after the end of the fiscal year they are dated into."""
    rows = expected_fiscal_year(live_postings(gl), fiscal_year)
    created = F.to_date("creation")
    return rows.where(F.col("expected_year_end").isNotNull() & (created > F.col("expected_year_end"))).select(
        "name",
        "company",
        "posting_date",
        "creation",
        F.col("expected_year_end").alias("year_end_date"),
        F.datediff(created, F.col("expected_year_end")).cast("int").alias("days_late"),
    )


def approx_voucher_counts(gl: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vouchers per company and posting year."""
    return (
        live_postings(gl)
        .groupBy("company", F.year("posting_date").cast("int").alias("posting_year"))
        .agg(F.approx_count_distinct(F.struct("voucher_type", "voucher_no"), rsd).cast("long").alias("vouchers_estimate"))
    )


def posting_amount_quantiles(gl: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of posting amounts per voucher type."""
    amount = F.abs(F.col("debit") - F.col("credit")).cast("double")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return (
        live_postings(gl)
        .groupBy("voucher_type")
        .agg(F.count(F.lit(1)).alias("postings"), q.alias("_q"))
        .select("voucher_type", "postings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )
