"""Ledger feed hygiene: versions, validation, ingestion and control checks.

The feed holds every version of every posting, possibly delivered more than
once. Rows equal in ``(name, modified)`` are identical copies; the version with
the greatest ``modified`` is a posting's current state. Picking it needs all
versions of a name together, which is one shuffle by ``name``; Spark plans the
``row_number() == 1`` filter as a window group limit that already drops older
versions before that shuffle. Every check afterwards is a hash aggregate with
map-side partial aggregation, so hot companies and accounts never meet in one
task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.money import money_sum, sub
from ledgerframe.sources.buckets import SLICE_ROWS
from ledgerframe.sources.schemas import GL_ENTRY
from ledgerframe.sources.scratch import stage

GL_COLUMNS = [f.name for f in GL_ENTRY.fields]

REASONS = ("unknown_company", "unknown_account", "group_account", "negative_amount", "both_sides")


def current_versions(gl: DataFrame, *dealt_by: str) -> DataFrame:
    """The current version of every posting: greatest ``modified`` per ``name``.

    Rows that are already dealt to tasks by columns that follow from ``name``
    are not shuffled again if ``dealt_by`` names these.
    """
    latest_first = Window.partitionBy(*dealt_by, "name").orderBy(F.col("modified").desc())
    return gl.withColumn("_rank", F.row_number().over(latest_first)).where(F.col("_rank") == 1).drop("_rank")


def live(current: DataFrame) -> DataFrame:
    """Submitted, uncancelled current postings."""
    return current.where((F.col("is_cancelled") == 0) & (F.col("docstatus") == 1))


def live_postings(gl: DataFrame) -> DataFrame:
    return live(current_versions(gl))


def with_reason(rows: DataFrame, account: DataFrame, company: DataFrame) -> DataFrame:
    """Attach the first failing validation rule as ``reason`` (null when the row passes)."""
    companies = company.select(F.col("name").alias("company"), F.lit(True).alias("_company_known"))
    accounts = account.select(
        "company",
        F.col("name").alias("account"),
        F.lit(True).alias("_account_known"),
        (F.col("is_group") == 1).alias("_account_group"),
    )
    reason = (
        F.when(F.col("_company_known").isNull(), F.lit("unknown_company"))
        .when(F.col("_account_known").isNull(), F.lit("unknown_account"))
        .when(F.col("_account_group"), F.lit("group_account"))
        .when((F.col("debit") < 0) | (F.col("credit") < 0), F.lit("negative_amount"))
        .when((F.col("debit") != 0) & (F.col("credit") != 0), F.lit("both_sides"))
    )
    return (
        rows.join(companies, "company", "left")
        .join(accounts, ["company", "account"], "left")
        .withColumn("reason", reason)
        .drop("_company_known", "_account_known", "_account_group")
    )


def ledger_validate(gl: DataFrame, account: DataFrame, company: DataFrame) -> DataFrame:
    """One row per distinct delivered row ``(name, modified)``: copies and reason."""
    distinct_rows = gl.groupBy("name", "modified", "company", "account", "debit", "credit").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return with_reason(distinct_rows, account, company).select("name", "modified", "copies", "reason")


def current_by_year(gl: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The current version of every posting, dealt to tasks by company and ``posting_year``.

    Whole rows are shuffled once, to where they are written, large years in
    slices. The versions of a posting may lie in several years or companies.
    Names and dates alone tell where the newest one is; a marker in each other
    place outranks the versions there.
    """
    place = ["company", "posting_year"]
    versions = gl.withColumn("posting_year", F.year("posting_date"))
    here = F.struct(*place)
    newest = F.first(here).over(Window.partitionBy("name").orderBy(F.col("modified").desc(), *place))
    markers = (
        versions.select("name", "modified", *place).withColumn("_newest", newest).where(~here.eqNullSafe(F.col("_newest")))
        .select("name", *place).distinct().withColumn("_moved", F.lit(True))
    )
    large = versions.groupBy(*place).agg(F.floor(F.count(F.lit(1)) / slice_rows).alias("_more")).where("_more > 0")
    dealt = (
        versions.unionByName(markers, allowMissingColumns=True).join(F.broadcast(large), place, "left")
        .withColumn("_slice", F.pmod(F.hash("name"), F.coalesce("_more", F.lit(0)) + 1)).repartition(*place, "_slice")
    )
    first = Window.partitionBy(*place, "_slice", "name").orderBy(F.col("_moved").desc_nulls_last(), F.col("modified").desc())
    return dealt.withColumn("_rank", F.row_number().over(first)).where("_rank = 1 AND _moved IS NULL").drop("_rank", "_moved", "_more", "_slice")


def ingest_split(gl: DataFrame, account: DataFrame, company: DataFrame) -> DataFrame:
    """Current state of every posting with its validation reason (null when clean) and ``posting_year``."""
    return current_by_year(with_reason(gl, account, company)).select(*GL_COLUMNS, "reason", "posting_year")


def write_ingest(split: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean ledger partitioned by company and posting year, and the quarantine.

    Versions are picked and validated once, for both outputs. ``split`` comes
    from ``ingest_split``, so that few tasks hold rows of one company-year. Both
    writes overwrite, so re-running on the same input leaves the same tables.
    """
    split = stage(split)
    split.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").partitionBy("company", "posting_year").parquet(clean_path)
    split.where(F.col("reason").isNotNull()).drop("posting_year").write.mode("overwrite").parquet(quarantine_path)


def ledger_upsert(gl: DataFrame) -> DataFrame:
    """Current version of every posting, values unchanged."""
    return current_versions(gl).select(*GL_COLUMNS)


def duplicate_delivery_report(gl: DataFrame) -> DataFrame:
    """Rows delivered more than once, with their number of copies."""
    return (
        gl.groupBy("name", "modified", "company", "voucher_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("name", "modified", "copies", "company", "voucher_no")
    )


def voucher_balance_check(gl: DataFrame) -> DataFrame:
    """Vouchers whose live postings do not balance."""
    return (
        live_postings(gl)
        .groupBy("company", "voucher_type", "voucher_no")
        .agg(
            money_sum("debit").alias("total_debit"),
            money_sum("credit").alias("total_credit"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("total_debit") != F.col("total_credit"))
        .select(
            "company",
            "voucher_type",
            "voucher_no",
            "total_debit",
            "total_credit",
            sub(F.col("total_debit"), F.col("total_credit")).alias("difference"),
            "rows",
        )
    )


def ledger_control_totals(gl: DataFrame) -> DataFrame:
    """Rows, debits, credits and their difference per company and posting year."""
    return (
        live_postings(gl)
        .groupBy("company", F.year("posting_date").cast("int").alias("posting_year"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            money_sum("debit").alias("total_debit"),
            money_sum("credit").alias("total_credit"),
        )
        .withColumn("difference", sub(F.col("total_debit"), F.col("total_credit")))
    )


def cancellation_netting_check(gl: DataFrame) -> DataFrame:
    """Net of cancelled originals and reversals per voucher; it should be zero."""
    return (
        current_versions(gl)
        .where(F.col("is_cancelled") == 1)
        .groupBy("company", "voucher_type", "voucher_no")
        .agg(
            F.count(F.lit(1)).alias("cancelled_rows"),
            money_sum(F.col("debit") - F.col("credit")).alias("net"),
        )
        .withColumn("nets_to_zero", F.col("net") == 0)
    )


def posting_account_audit(gl: DataFrame, account: DataFrame) -> DataFrame:
    """Live postings to unknown, group or disabled accounts, summarised per account."""
    accounts = account.select(
        "company",
        F.col("name").alias("account"),
        F.lit(True).alias("_known"),
        (F.col("is_group") == 1).alias("_group"),
        (F.col("disabled") == 1).alias("_disabled"),
    )
    issue = (
        F.when(F.col("_known").isNull(), F.lit("unknown"))
        .when(F.col("_group"), F.lit("group"))
        .when(F.col("_disabled"), F.lit("disabled"))
    )
    # Aggregate first so the chart lookup joins per-account sums, not postings.
    per_account = (
        live_postings(gl)
        .groupBy("company", "account")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            money_sum("debit").alias("total_debit"),
            money_sum("credit").alias("total_credit"),
        )
    )
    return (
        per_account.join(accounts, ["company", "account"], "left")
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("company", "account", "issue", "rows", "total_debit", "total_credit")
    )
