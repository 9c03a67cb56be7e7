"""Named jobs: each reads the tables under a folder and returns its result.

Every job takes ``(spark, base)``, where ``base`` holds one Parquet file per
table, and returns a lazy DataFrame over the whole tables. The standard report
runs fiscal years 2022 to 2024, yearly, accumulated, with default-book entries,
as the statutory filing does.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions import labels as L
from ledgerframe.functions.money import add, money, money_sum, sub, zero
from ledgerframe.operators import balances as B
from ledgerframe.operators import chart as C
from ledgerframe.operators import currency as X
from ledgerframe.operators import ledger as G
from ledgerframe.operators import presentation as P
from ledgerframe.operators import statement as S
from ledgerframe.sources.scratch import output_folder, stage
from ledgerframe.operators.periods import period_calendar as _period_calendar
from ledgerframe.operators.postings import book_filter, chart_match, ledger_scan as _ledger_scan
from ledgerframe.operators.postings import cost_center_selection, dimension_filter as _dimension_filter
from ledgerframe.operators.postings import dimension_semi_join, statement_postings
from ledgerframe.operators import audits as A
from ledgerframe.operators import consolidation as CO
from ledgerframe.operators import schedules as SC
from ledgerframe.operators import tag_suggest as TS
from ledgerframe.plans import statements as ST
from ledgerframe.plans.batch import report_request_batch as run_queue
from ledgerframe.sources import requests as R
from ledgerframe.sources.export import read_statement, write_statement
from ledgerframe.sources.tables import Tables
from ledgerframe.streaming import ledger_stream as LS

FROM_YEAR, TO_YEAR = "2022", "2024"
REPORT_END = dt.date(2024, 12, 31)
OPENING_DATE = dt.date(2022, 1, 1)
STANDARD = ST.StatementOptions(from_fiscal_year=FROM_YEAR, to_fiscal_year=TO_YEAR)

LONG = ["company", "row_no", "row_kind", "account", "account_name", "indent", "period_end", "amount"]


def _tables(spark: SparkSession, base: str) -> Tables:
    return Tables.read(spark, base)


def _hierarchy(tables: Tables) -> DataFrame:
    return ST.resolve_chart(tables)[1]


# Ledger hygiene -----------------------------------------------------------------


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ledger_validate(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate every delivered row; rejected rows go to a quarantine table with their reason."""
    t = _tables(spark, base)
    out = out or output_folder(spark, "ledger_validate")
    checked = G.with_reason(t.gl_entry, t.account, t.company)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return G.ledger_validate(t.gl_entry, t.account, t.company)


def ledger_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the clean current-state ledger (by company and year) and its quarantine; read it back."""
    t = _tables(spark, base)
    out = out or output_folder(spark, "ledger_ingest")
    G.write_ingest(G.ingest_split(t.gl_entry, t.account, t.company), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean").select(*G.GL_COLUMNS)


def ledger_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the feed into a current-state table keyed by name and read the table back."""
    t = _tables(spark, base)
    out = out or output_folder(spark, "ledger_upsert")
    LS.merge_batch(t.gl_entry, f"{out}/state")
    return LS.read_current(spark, f"{out}/state")


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    return G.duplicate_delivery_report(_tables(spark, base).gl_entry)


def voucher_balance_check(spark: SparkSession, base: str) -> DataFrame:
    return G.voucher_balance_check(_tables(spark, base).gl_entry)


def ledger_control_totals(spark: SparkSession, base: str) -> DataFrame:
    return G.ledger_control_totals(_tables(spark, base).gl_entry)


def cancellation_netting_check(spark: SparkSession, base: str) -> DataFrame:
    return G.cancellation_netting_check(_tables(spark, base).gl_entry)


def posting_account_audit(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return G.posting_account_audit(t.gl_entry, t.account)


# Chart ------------------------------------------------------------------------------


def chart_load_validate(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the validated chart and read it back."""
    t = _tables(spark, base)
    return _written(C.chart_load_validate(t.account, ST.resolve_chart(t)[0]), out or output_folder(spark, "chart_load_validate"))


def account_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    return _hierarchy(_tables(spark, base))


def account_cycle_report(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return C.account_cycles(t.account, ST.resolve_chart(t)[0])


def schedule_tag_clean(spark: SparkSession, base: str) -> DataFrame:
    return C.schedule_tag_clean(_tables(spark, base).account)


def group_company_closure(spark: SparkSession, base: str) -> DataFrame:
    return C.group_company_closure(_tables(spark, base).company)


# Periods and postings ----------------------------------------------------------------


def period_calendar(spark: SparkSession, base: str) -> DataFrame:
    return _period_calendar(_tables(spark, base).fiscal_year, FROM_YEAR, TO_YEAR)


def ledger_scan(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return _ledger_scan(t.gl_entry, t.company, _hierarchy(t), REPORT_END)


def finance_book_filter(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    live = chart_match(G.live_postings(t.gl_entry), _hierarchy(t))
    out = None
    for include in (True, False):
        kept = book_filter(live, t.company, include).select(
            F.lit(include).alias("include_default"), "name", "company", "finance_book"
        )
        out = kept if out is None else out.unionByName(kept)
    return out


def dimension_filter(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    postings = statement_postings(t.gl_entry, t.company)
    postings = _dimension_filter(postings, {"branch": ("North Branch", "South Branch")})
    postings = dimension_semi_join(postings, "cost_center", cost_center_selection(t.cost_center, ("Main",)))
    return chart_match(postings, _hierarchy(t)).select(
        "name", "company", "account", "branch", "cost_center", "debit", "credit"
    )


# Balances ---------------------------------------------------------------------------


def _chart_and_periods(t: Tables, options: ST.StatementOptions):
    """Resolved hierarchy and periods of ``options``, without aggregating the ledger."""
    return _hierarchy(t), ST.periods_of(t, options)


def _prep(spark: SparkSession, base: str, options: ST.StatementOptions = STANDARD) -> ST.Prepared:
    return ST.prepare(_tables(spark, base), options)


def period_movements(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    hierarchy, periods = _chart_and_periods(t, STANDARD)
    postings = statement_postings(t.gl_entry, t.company)
    sums = B.attach_chart(B.period_sums(postings, periods, accumulated=False, upto_end=False), hierarchy)
    return B.to_long(sums, periods).select(
        "company", "account", "root_type", "period_end", F.col("amount").alias("movement")
    )


def opening_balances(spark: SparkSession, base: str) -> DataFrame:
    prep = _prep(spark, base)
    return S.openings(prep.sums)


def accumulated_balances(spark: SparkSession, base: str) -> DataFrame:
    prep = _prep(spark, base)
    own = B.to_long(prep.sums.where(F.col("root_type").isin(*L.SECTIONS)), prep.periods)
    return own.select("company", "account", "root_type", "period_end", F.col("amount").alias("balance"))


def hierarchy_rollup(spark: SparkSession, base: str) -> DataFrame:
    prep = _prep(spark, base)
    own = B.to_long(prep.sums.where(F.col("root_type").isin(*L.SECTIONS)), prep.periods)
    return B.hierarchy_rollup(own, prep.hierarchy, prep.periods).drop("period_idx")


def section_totals(spark: SparkSession, base: str) -> DataFrame:
    prep = _prep(spark, base)
    own = B.to_long(prep.sums.where(F.col("root_type").isin(*L.SECTIONS)), prep.periods)
    return B.section_totals(own).drop("period_idx")


def zero_row_suppress(spark: SparkSession, base: str) -> DataFrame:
    prep = _prep(spark, base)
    own = B.to_long(prep.sums.where(F.col("root_type").isin(*L.SECTIONS)), prep.periods)
    return B.kept_accounts(B.hierarchy_rollup(own, prep.hierarchy, prep.periods), prep.hierarchy)


def trial_balance(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    hierarchy = _hierarchy(t)
    postings = statement_postings(t.gl_entry, t.company).where(F.col("posting_date") <= F.lit(REPORT_END))
    start = dt.date(2024, 1, 1)
    before = F.col("posting_date") < F.lit(start)
    sums = postings.groupBy("company", "account").agg(
        money_sum(F.when(before, F.col("debit") - F.col("credit")).otherwise(F.lit(0))).alias("opening"),
        money_sum(F.when(~before, F.col("debit")).otherwise(F.lit(0))).alias("debit"),
        money_sum(F.when(~before, F.col("credit")).otherwise(F.lit(0))).alias("credit"),
    )
    return B.attach_chart(sums, hierarchy).select(
        "company", "account", "root_type", "opening", "debit", "credit",
        sub(add(F.col("opening"), F.col("debit")), F.col("credit")).alias("closing"),
    )


def monthly_account_balances(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    hierarchy, periods = _chart_and_periods(
        t, ST.StatementOptions(start_date=dt.date(2019, 1, 1), end_date=REPORT_END, periodicity="Monthly")
    )
    postings = statement_postings(t.gl_entry, t.company)
    sums = B.attach_chart(B.period_sums(postings, periods, accumulated=True), hierarchy)
    in_span = sums.where(F.col("postings") > F.col("before_postings"))
    return B.to_long(in_span, periods, signed=False).select(
        "company", "account", F.col("period_end").alias("month_end"), F.col("amount").alias("balance")
    )


# Statements -------------------------------------------------------------------------


def _bs(spark: SparkSession, base: str, options: ST.StatementOptions = STANDARD) -> ST.BalanceSheet:
    t = _tables(spark, base)
    return ST.balance_sheet(t, options)


def statement_assemble(spark: SparkSession, base: str) -> DataFrame:
    prep = _prep(spark, base)
    return ST.core_statement(prep).lines.select(*S.LINE_COLUMNS)


def balance_sheet(spark: SparkSession, base: str) -> DataFrame:
    return _bs(spark, base).lines.select(*S.LINE_COLUMNS)


def provisional_profit_loss(spark: SparkSession, base: str) -> DataFrame:
    prep = _prep(spark, base)
    return ST.core_statement(prep).provisional.select("company", "period_end", "account_name", "amount", "total")


def total_credit(spark: SparkSession, base: str) -> DataFrame:
    prep = _prep(spark, base)
    return ST.core_statement(prep).total_credit.select(
        "company", "period_end", "account_name", "amount", "total", "warn_if_negative"
    )


def unclosed_year_check(spark: SparkSession, base: str) -> DataFrame:
    prep = _prep(spark, base)
    return S.unclosed_year_check(S.openings(prep.sums))


def unclosed_year_adjust(spark: SparkSession, base: str) -> DataFrame:
    options = ST.StatementOptions(from_fiscal_year=FROM_YEAR, to_fiscal_year=TO_YEAR, detect_unclosed=True)
    return _bs(spark, base, options).lines.select(*S.LINE_COLUMNS)


def report_summary(spark: SparkSession, base: str) -> DataFrame:
    return _bs(spark, base).summary


def chart_series(spark: SparkSession, base: str) -> DataFrame:
    return _bs(spark, base).series


def pnl_crosscheck(spark: SparkSession, base: str) -> DataFrame:
    prep = _prep(spark, base)
    st = ST.core_statement(prep)
    pnl = (
        B.to_long(prep.sums.where(F.col("root_type").isin("Income", "Expense")), prep.periods)
        .groupBy("company", "period_idx")
        .agg(
            money_sum(F.when(F.col("root_type") == "Income", F.col("amount")).otherwise(-F.col("amount"))).alias(
                "income_minus_expense"
            )
        )
    )
    return (
        st.provisional.join(pnl, ["company", "period_idx"], "left")
        .select(
            "company",
            "period_end",
            F.col("amount").alias("provisional"),
            F.coalesce("income_minus_expense", zero()).alias("income_minus_expense"),
        )
        .withColumn("difference", sub(F.col("provisional"), F.col("income_minus_expense")))
    )


def statement_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    lines = _bs(spark, base).lines.select(*S.LINE_COLUMNS)
    target = out or output_folder(spark, "statement_export")
    write_statement(lines, target)
    return read_statement(spark, target).select(*S.LINE_COLUMNS)


def balance_sheet_readme_view(spark: SparkSession, base: str) -> DataFrame:
    lines = _bs(spark, base).lines
    return P.root_amount_mask(P.level_filter(lines, 3)).select(*S.LINE_COLUMNS)


def level_filter(spark: SparkSession, base: str) -> DataFrame:
    return P.level_filter(_bs(spark, base).lines, 2).select(*LONG)


def label_rename(spark: SparkSession, base: str) -> DataFrame:
    prep = _prep(spark, base)
    return P.renamed_rows(ST.core_statement(prep).lines)


def root_amount_mask(spark: SparkSession, base: str) -> DataFrame:
    return P.root_amount_mask(_bs(spark, base).lines).select(
        "company", "row_no", "row_kind", "account", "indent", "period_end", "amount"
    )


def growth_view(spark: SparkSession, base: str) -> DataFrame:
    return P.growth_view(_bs(spark, base).lines)


def statement_pivot(spark: SparkSession, base: str) -> DataFrame:
    bs = _bs(spark, base)
    return P.statement_pivot(bs.lines, bs.statement.periods)


def balance_sheet_quarterly(spark: SparkSession, base: str) -> DataFrame:
    options = ST.StatementOptions(from_fiscal_year=FROM_YEAR, to_fiscal_year=TO_YEAR, periodicity="Quarterly")
    return _bs(spark, base, options).lines.select(*LONG)


def balance_sheet_date_range(spark: SparkSession, base: str) -> DataFrame:
    options = ST.StatementOptions(start_date=dt.date(2022, 4, 1), end_date=REPORT_END)
    return _bs(spark, base, options).lines.select(*LONG)


def balance_sheet_by_branch(spark: SparkSession, base: str) -> DataFrame:
    options = ST.StatementOptions(
        from_fiscal_year=FROM_YEAR, to_fiscal_year=TO_YEAR, dimensions={"branch": ("North Branch",)}
    )
    return _bs(spark, base, options).lines.select(*LONG)


def balance_sheet_movements(spark: SparkSession, base: str) -> DataFrame:
    options = ST.StatementOptions(from_fiscal_year=FROM_YEAR, to_fiscal_year=TO_YEAR, accumulated=False)
    return _bs(spark, base, options).lines.select(*LONG)


def balance_sheet_own_book_only(spark: SparkSession, base: str) -> DataFrame:
    options = ST.StatementOptions(from_fiscal_year=FROM_YEAR, to_fiscal_year=TO_YEAR, include_default_book=False)
    return _bs(spark, base, options).lines.select(*LONG)


# Currency ---------------------------------------------------------------------------


def fx_rate_asof(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return X.fx_rate_asof(t.company, t.currency_exchange, REPORT_END, "USD")


def currency_convert(spark: SparkSession, base: str) -> DataFrame:
    prep = _prep(spark, base)
    own = B.to_long(prep.sums.where(F.col("root_type").isin(*L.SECTIONS)), prep.periods)
    rates = X.fx_rate_asof(prep.tables.company, prep.tables.currency_exchange, REPORT_END, "USD")
    return X.convert_balances(own, rates, "amount", "balance_usd").select(
        "company", "account", "period_end", "balance_usd"
    )


def balance_sheet_usd(spark: SparkSession, base: str) -> DataFrame:
    options = ST.StatementOptions(from_fiscal_year=FROM_YEAR, to_fiscal_year=TO_YEAR, presentation_currency="USD")
    lines = _bs(spark, base, options).lines
    return lines.select(
        *LONG[:-1], F.col("amount").cast("decimal(38,2)").alias("amount"), F.lit("USD").alias("currency")
    )


# Schedules --------------------------------------------------------------------------


def _statement_lines(spark: SparkSession, base: str) -> tuple[Tables, ST.Prepared, DataFrame]:
    t = _tables(spark, base)
    prep = ST.prepare(t, STANDARD)
    # Schedule plans read the statement lines several times; materialise them once.
    return t, prep, stage(ST.core_statement(prep).lines)


def schedule_lookup(spark: SparkSession, base: str) -> DataFrame:
    t, _, lines = _statement_lines(spark, base)
    return SC.schedule_lookup(lines, t.account)


def root_group_drop(spark: SparkSession, base: str) -> DataFrame:
    _, _, lines = _statement_lines(spark, base)
    return SC.root_group_drop(lines).select(
        "company", "row_no", "row_kind", "account", "account_name", "indent", "is_group", "period_end", "amount"
    )


def schedule_blocks(spark: SparkSession, base: str) -> DataFrame:
    t, _, lines = _statement_lines(spark, base)
    return SC.schedule_blocks(lines, t.account).drop("row_kind")


def schedule_subtotals(spark: SparkSession, base: str) -> DataFrame:
    t, _, lines = _statement_lines(spark, base)
    return SC.schedule_subtotals(SC.schedule_blocks(lines, t.account))


def schedule_balance_sheet(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Schedule statement of every company, written per company; its wide layout and summary figures beside it."""
    t = _tables(spark, base)
    bs = ST.balance_sheet(t, STANDARD)
    lines = stage(bs.statement.lines)
    out = out or output_folder(spark, "schedule_balance_sheet")
    statement = SC.schedule_statement(lines, t.account)
    write_statement(statement, f"{out}/statement")
    P.schedule_pivot(lines, t.account, bs.statement.periods).write.mode("overwrite").parquet(f"{out}/wide")
    bs.summary.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.schema(statement.schema).parquet(f"{out}/statement").select(*SC.OUTPUT)


def schedule_balance_sheet_subtree(spark: SparkSession, base: str) -> DataFrame:
    t, prep, lines = _statement_lines(spark, base)
    return SC.subtree_statement(lines, t.account, prep.hierarchy)


def schedule_tag_totals(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    hierarchy, periods = _chart_and_periods(t, STANDARD)
    sums = B.attach_chart(B.period_sums(statement_postings(t.gl_entry, t.company), periods), hierarchy)
    return SC.schedule_tag_totals(B.to_long(sums, periods), t.account, hierarchy, periods)


def schedule_tag_suggest(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return TS.schedule_tag_suggest(t.account, _hierarchy(t))


# Consolidation ----------------------------------------------------------------------


def consolidated_summary(spark: SparkSession, base: str) -> DataFrame:
    prep = _prep(spark, base)
    own = B.to_long(prep.sums.where(F.col("root_type").isin(*L.SECTIONS)), prep.periods)
    last = len(prep.periods) - 1
    at_end = B.section_totals(own).where(F.col("period_idx") == last).select("company", "root_type", "total")
    return CO.consolidated_summary(at_end, prep.tables.company, prep.tables.currency_exchange, REPORT_END)


def consolidated_balance_sheet(spark: SparkSession, base: str) -> DataFrame:
    prep = _prep(spark, base)
    rates = CO.member_rates(prep.tables.company, prep.tables.currency_exchange, REPORT_END)
    stated = [
        ST.core_statement(replace(prep, options=replace(STANDARD, presentation_currency=currency))).lines.withColumn("currency", F.lit(currency))
        for (currency,) in rates.select("to_currency").distinct().collect()
    ]
    return CO.consolidated_balance_sheet(reduce(DataFrame.unionByName, stated), rates)


# Audits -----------------------------------------------------------------------------


def fiscal_year_mismatch(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return A.fiscal_year_mismatch(t.gl_entry, t.fiscal_year)


def late_posting_audit(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return A.late_posting_audit(t.gl_entry, t.fiscal_year)


def approx_voucher_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_voucher_counts(_tables(spark, base).gl_entry)


def posting_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return A.posting_amount_quantiles(_tables(spark, base).gl_entry)


# Requests ---------------------------------------------------------------------------


def report_request_parse(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return R.parse_requests(t.prepared_report, t.company, t.fiscal_year).select(*R.PARSED)


def currency_resolve(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return X.currency_resolve(R.request_companies(t.prepared_report), t.company)


# Streaming --------------------------------------------------------------------------


def _feed(spark: SparkSession, base: str) -> DataFrame:
    # Spark streams what a pattern matches, a single file or a folder of files; a plain path must be a folder.
    return LS.read_feed(spark, f"{base.rstrip('/')}/gl_entry{{.parquet}}")


def _stream_folders(spark: SparkSession, job: str) -> dict[str, str]:
    root = output_folder(spark, job)
    return {k: f"{root}/{k}" for k in ("state", "out", "quarantine", "checkpoint")}


def ledger_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    f = _stream_folders(spark, "ledger_stream_upsert")
    LS.stream_upsert(_feed(spark, base), f["state"], f["checkpoint"])
    return LS.read_current(spark, f["state"]).select(
        "name", "modified", "is_cancelled", "docstatus", "company", "account", "posting_date", "debit", "credit"
    )


def ledger_stream_balances(spark: SparkSession, base: str) -> DataFrame:
    f = _stream_folders(spark, "ledger_stream_balances")
    LS.stream_balances(_feed(spark, base), f["state"], f["out"], f["checkpoint"])
    return LS.read_balances(spark, f["out"])


def ledger_stream_validate(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    f = _stream_folders(spark, "ledger_stream_validate")
    LS.stream_validate(
        _feed(spark, base), t.account, t.company, f["out"], f["quarantine"],
        f["checkpoint"],
    )
    return LS.read_validation(spark, f["out"], f["quarantine"])


def balance_sheet_stream_refresh(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    chart = ST.resolve_chart(t)
    f = _stream_folders(spark, "balance_sheet_stream_refresh")

    def restate(state: DataFrame) -> DataFrame:
        current = Tables(G.live(state), t.account, t.company, t.cost_center, t.fiscal_year, t.currency_exchange, t.prepared_report)
        prep = ST.prepare(current, STANDARD, chart, postings_are_live=True)
        return ST.balance_sheet(current, STANDARD, prep).lines.select(*S.LINE_COLUMNS)

    LS.stream_statements(_feed(spark, base), f["state"], f["out"], f["checkpoint"], restate)
    return LS.read_statements(spark, f["out"]).select(*LONG)


def report_request_batch(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return run_queue(spark, _tables(spark, base), out or output_folder(spark, "report_request_batch"))
