"""Jobs for the books of account and the yearly filing of every company.

Each job takes the session and the folder of the tables, and returns its result
over the whole tables. Years are 2022 to 2024.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.money import money, money_sum, sub, zero
from ledgerframe.operators import annual, books, closing, paper_book, restatement, sales
from ledgerframe.operators import presentation as P
from ledgerframe.operators import statement as S
from ledgerframe.operators.ledger import live_postings
from ledgerframe.operators.postings import chart_match, statement_postings
from ledgerframe.operators.series import voucher_series_gaps as series_gaps
from ledgerframe.operators.settlement import open_item_settlement as settle
from ledgerframe.plans import statements as ST
from ledgerframe.plans.jobs import STANDARD
from ledgerframe.sources.export import write_statement
from ledgerframe.sources.scratch import output_folder, stage
from ledgerframe.sources.tables import Tables

YEAR_END = dt.date(2024, 12, 31)
# Last year's balance sheet is drawn up in January.
LAST_YEAR_END, DRAWN_UP_BEFORE = dt.date(2023, 12, 31), dt.date(2024, 2, 1)


def chart_postings(tables: Tables) -> DataFrame:
    """Live postings of the chart in each company's default book, with their ``root_type``."""
    return chart_match(statement_postings(tables.gl_entry, tables.company), ST.resolve_chart(tables)[1])


def _until_year_end(postings: DataFrame) -> DataFrame:
    return postings.where(F.col("posting_date") <= F.lit(YEAR_END))


def general_ledger_book(spark: SparkSession, base: str) -> DataFrame:
    return books.general_ledger_book(chart_postings(Tables.read(spark, base)))


def journal_books(spark: SparkSession, base: str) -> DataFrame:
    tables = Tables.read(spark, base)
    return books.journal_books(chart_postings(tables), tables.account)


def party_balance_schedule(spark: SparkSession, base: str) -> DataFrame:
    tables = Tables.read(spark, base)
    return books.party_balance_schedule(chart_postings(tables), tables.account, YEAR_END)


def open_item_settlement(spark: SparkSession, base: str) -> DataFrame:
    """Statement of account of every party: which payment settled which invoice, and what is open."""
    tables = Tables.read(spark, base)
    return settle(chart_postings(tables), tables.account, YEAR_END).select("company", "account", "party", "item", "settlement", "amount")


def voucher_series_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Missing and repeated voucher numbers, which an examiner of the books asks to have explained."""
    return series_gaps(Tables.read(spark, base).gl_entry)


def gross_sales_declaration(spark: SparkSession, base: str) -> DataFrame:
    """Gross sales by branch, quarter and customer with all subtotals, for the renewal of business permits."""
    return sales.gross_sales_declaration(chart_postings(Tables.read(spark, base)))


def paper_book_pages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write every company's general ledger book in numbered pages and list them."""
    out = out or output_folder(spark, "paper_book_pages")
    paper_book.write_book(paper_book.book_pages(general_ledger_book(spark, base)), out)
    return paper_book.read_book(spark, out).drop("entries")


def restated_comparatives(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Last year's balance sheet as drawn up and as known today; the postings behind each difference are written beside it."""
    tables = Tables.read(spark, base)
    hierarchy = ST.resolve_chart(tables)[1]
    states = stage(restatement.posting_states(tables.gl_entry, tables.company, LAST_YEAR_END, DRAWN_UP_BEFORE))
    chart_match(restatement.differences(states), hierarchy).write.parquet(f"{out or output_folder(spark, 'restated_comparatives')}/differences")
    return restatement.restated_comparatives(states, hierarchy, tables.account, LAST_YEAR_END)


def year_end_closing(spark: SparkSession, base: str) -> DataFrame:
    """Closing entries of every year that has ended, so that statements stop reporting unclosed years."""
    tables = Tables.read(spark, base)
    hierarchy = ST.resolve_chart(tables)[1]
    postings = chart_match(statement_postings(tables.gl_entry, tables.company), hierarchy)
    return closing.closing_entries(postings, hierarchy, tables.account, tables.fiscal_year, YEAR_END)


def quarterly_vat_return(spark: SparkSession, base: str) -> DataFrame:
    """Value-added tax of every company and quarter, with excess input tax carried forward."""
    tables = Tables.read(spark, base)
    return closing.vat_returns(chart_postings(tables), tables.account, YEAR_END)


def income_statement(spark: SparkSession, base: str) -> DataFrame:
    prep = ST.prepare(Tables.read(spark, base), STANDARD)
    return annual.income_statement(chart_postings(prep.tables), prep.hierarchy, prep.tables.account, prep.periods)


def cash_flow_statement(spark: SparkSession, base: str) -> DataFrame:
    tables = Tables.read(spark, base)
    return annual.cash_flow_statement(_until_year_end(chart_postings(tables)), tables.account, ST.periods_of(tables, STANDARD))


def changes_in_equity(spark: SparkSession, base: str) -> DataFrame:
    tables = Tables.read(spark, base)
    return annual.changes_in_equity(_until_year_end(chart_postings(tables)), ST.periods_of(tables, STANDARD))


def schedule_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Wide schedule statement with the unclosed-year message; the summary figures are written beside it."""
    tables = Tables.read(spark, base)
    prep = ST.prepare(tables, replace(STANDARD, detect_unclosed=True))
    sheet = ST.balance_sheet(tables, prep.options, prep)
    unclosed = S.unclosed_year_check(ST.openings(prep))
    wide = P.schedule_pivot(stage(sheet.statement.lines), tables.account, prep.periods, unclosed=unclosed)
    sheet.summary.write.mode("overwrite").parquet(f"{out or output_folder(spark, 'schedule_report')}/summary")
    return wide.join(unclosed.select("company", "message"), "company", "left").select(
        "schedule", *[c for c in wide.columns if c not in ("schedule", "is_group")], "message")


def year_end_filing(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the four statements of every company and tie them out for the last year."""
    out = out or output_folder(spark, "year_end_filing")
    tables = Tables.read(spark, base)
    live = stage(live_postings(tables.gl_entry))
    current = replace(tables, gl_entry=live)
    prep = ST.prepare(current, STANDARD, postings_are_live=True)
    postings = chart_match(statement_postings(live, tables.company, postings_are_live=True), prep.hierarchy)
    until = stage(_until_year_end(postings))
    sheet = ST.balance_sheet(current, STANDARD, prep)
    statements = {
        "balance_sheet": sheet.lines.select(*S.LINE_COLUMNS),
        "income_statement": annual.income_statement(until, prep.hierarchy, tables.account, prep.periods),
        "cash_flow_statement": annual.cash_flow_statement(until, tables.account, prep.periods),
        "changes_in_equity": annual.changes_in_equity(until, prep.periods),
    }
    written = {}
    for name, lines in statements.items():
        write_statement(lines, f"{out}/{name}")
        written[name] = spark.read.schema(lines.schema).parquet(f"{out}/{name}").where(F.col("period_end") == F.lit(YEAR_END))

    section = lambda kind: F.max(F.when(F.col("root_type") == kind, F.col("amount")))
    position = written["balance_sheet"].where("row_kind = 'section_total'").groupBy("company").agg(
        section("Asset").alias("total_asset"), section("Liability").alias("total_liability"), section("Equity").alias("total_equity"))
    profit = written["income_statement"].where("row_kind = 'profit'").select("company", F.col("amount").alias("profit"))
    cash = written["cash_flow_statement"].where("row_kind = 'closing'").select("company", F.col("amount").alias("closing_cash"))
    result = F.when(F.col("root_type").isin(*annual.RESULT_TYPES), F.col("credit") - F.col("debit")).otherwise(0)
    kept = until.groupBy("company").agg(money_sum(result).alias("result_to_date"), F.count(F.lit(1)).alias("_kept"))
    everything = _until_year_end(live).groupBy("company").agg(F.count(F.lit(1)).alias("_all"))
    rows = tables.company.select(F.col("name").alias("company"))
    for part in (position, profit, cash, kept, everything, S.unclosed_year_check(S.openings(prep.sums)).select("company", "message")):
        rows = rows.join(part, "company", "left")
    figures = ["total_asset", "total_liability", "total_equity", "profit", "closing_cash", "result_to_date"]
    rows = rows.withColumns({name: money(F.coalesce(name, zero())) for name in figures})
    difference = sub(sub(sub(F.col("total_asset"), F.col("total_liability")), F.col("total_equity")), F.col("result_to_date"))
    return rows.withColumn("difference", difference).select(
        "company", *figures, "difference", (F.col("difference") == 0).alias("balanced"),
        (F.coalesce("_all", F.lit(0)) - F.coalesce("_kept", F.lit(0))).alias("left_out"), "message")
