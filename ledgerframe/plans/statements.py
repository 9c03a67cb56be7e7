"""End-to-end statement plans for many companies at once.

``prepare`` resolves the chart and the periods and builds the single ledger
aggregate; ``balance_sheet`` and the schedule plans then derive every figure
(lines, totals, derived rows, summary cards, chart series) from that one
aggregate, so the ledger is read once per statement however many companies,
periods and outputs are requested. Catalyst reuses the aggregate's exchange
where a plan branches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions import labels as L
from ledgerframe.functions.money import convert
from ledgerframe.operators import balances as B
from ledgerframe.operators import chart as C
from ledgerframe.operators import currency as X
from ledgerframe.operators import presentation as P
from ledgerframe.operators import statement as S
from ledgerframe.sources.scratch import stage
from ledgerframe.operators.periods import Period, resolve_periods
from ledgerframe.operators.postings import cost_center_selection, statement_postings
from ledgerframe.sources.tables import Tables


@dataclass(frozen=True)
class StatementOptions:
    """What a statement request asks for. Defaults follow the statutory report."""

    from_fiscal_year: str | None = None
    to_fiscal_year: str | None = None
    start_date: dt.date | None = None
    end_date: dt.date | None = None
    periodicity: str = "Yearly"
    accumulated: bool = True
    include_default_book: bool = True
    dimensions: Mapping[str, Sequence[str]] = field(default_factory=dict)
    cost_center_names: Sequence[str] = ()
    companies: Sequence[str] | None = None
    presentation_currency: str | None = None
    rate_date: dt.date | None = None
    detect_unclosed: bool = False
    level: str = "All"


@dataclass(frozen=True)
class Prepared:
    """Resolved chart, periods and the chart-matched ledger aggregate."""

    tables: Tables
    options: StatementOptions
    tree: DataFrame
    hierarchy: DataFrame
    periods: tuple[Period, ...]
    sums: DataFrame


def resolve_chart(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Resolved tree of every chart and its reachable hierarchy, computed once and kept."""
    tree = stage(C.with_positions(C.resolve_tree(tables.account)))
    return tree, C.reached(tree)


def periods_of(tables: Tables, options: StatementOptions) -> tuple[Period, ...]:
    """The reporting periods of a request."""
    return tuple(
        resolve_periods(
            tables.fiscal_year,
            periodicity=options.periodicity,
            from_fiscal_year=options.from_fiscal_year,
            to_fiscal_year=options.to_fiscal_year,
            start_date=options.start_date,
            end_date=options.end_date,
            company=options.companies[0] if options.companies and len(options.companies) == 1 else None,
        )
    )


def prepare(
    tables: Tables,
    options: StatementOptions,
    chart: tuple[DataFrame, DataFrame] | None = None,
    *,
    postings_are_live: bool = False,
) -> Prepared:
    """Resolve chart and periods and build the ledger aggregate of a request.

    ``postings_are_live`` says ``tables.gl_entry`` already holds only current,
    live postings (for example a materialised current-state ledger).
    """
    tree, hierarchy = resolve_chart(tables) if chart is None else chart
    periods = periods_of(tables, options)
    dimension_tables = {}
    if options.cost_center_names:
        dimension_tables["cost_center"] = cost_center_selection(tables.cost_center, options.cost_center_names)
    postings = statement_postings(
        tables.gl_entry,
        tables.company,
        include_default_book=options.include_default_book,
        dimensions=options.dimensions,
        dimension_tables=dimension_tables,
        companies=options.companies,
        postings_are_live=postings_are_live,
    )
    # The ledger aggregate is chart-sized; materialise it once before the statement plan branches.
    sums = stage(B.attach_chart(B.period_sums(postings, periods, accumulated=options.accumulated), hierarchy))
    return Prepared(tables, options, tree, hierarchy, periods, sums)


def company_rates(prep: Prepared, currency: str) -> DataFrame:
    """Every company's rate to ``currency`` at the report's end."""
    as_of = prep.options.rate_date or prep.periods[-1].to_date
    return X.fx_rate_asof(prep.tables.company, prep.tables.currency_exchange, as_of, currency)


def openings(prep: Prepared) -> DataFrame:
    """Balances brought forward, in the statement's currency: converted by account, so that they add up."""
    currency = prep.options.presentation_currency
    if not currency:
        return S.openings(prep.sums)
    converted = X.convert_balances(prep.sums, company_rates(prep, currency), "before", "before")
    return S.openings(converted)


def converted_own(prep: Prepared, currency: str) -> DataFrame:
    """Own balances stated in ``currency`` at the report-end rate, rounded to cents.

    Converting each account's own balance before the roll-up keeps every group
    and total an exact sum of converted figures.
    """
    own = B.own_wide(prep.sums)
    r9 = X.rate9(F.col("rate"))
    return own.join(company_rates(prep, currency).select("company", "rate"), "company", "left").select(
        "company", "account", "root_type", "postings",
        F.transform("amounts", lambda x: convert(x, r9).cast("decimal(38,9)")).alias("amounts"),
    )


def core_statement(prep: Prepared) -> S.Statement:
    """Ordered statement lines of every company, before any renames or cuts."""
    unclosed = None
    if prep.options.detect_unclosed:
        unclosed = S.unclosed_year_check(openings(prep))
    own = None
    if prep.options.presentation_currency:
        own = converted_own(prep, prep.options.presentation_currency)
    return S.build_statement(prep.sums, prep.hierarchy, prep.tables.account, prep.periods, unclosed=unclosed, own=own)


@dataclass(frozen=True)
class BalanceSheet:
    """The statutory balance sheet and what it delivers alongside its lines.

    ``messages`` has one row (company, message) for each warning: a year that
    was not closed, or no exchange rate, without which a company has no lines.
    """

    statement: S.Statement
    lines: DataFrame
    summary: DataFrame
    series: DataFrame
    messages: DataFrame


def balance_sheet(tables: Tables, options: StatementOptions, prep: Prepared | None = None) -> BalanceSheet:
    """Balance sheet of every company: renamed section totals, level cut, summary and series."""
    prep = prepare(tables, options) if prep is None else prep
    st = core_statement(prep)
    lines = P.level_filter(P.label_rename(st.lines), options.level)
    shown = st.lines.select("company").distinct()
    currency = options.presentation_currency
    company = tables.company.withColumn("default_currency", F.lit(currency)) if currency else tables.company
    summary = P.report_summary(
        shown, st.totals, st.provisional, company, accumulated=options.accumulated, last_idx=len(prep.periods) - 1
    )
    series = P.chart_series(st.totals, company, accumulated=options.accumulated)
    return BalanceSheet(st, lines, summary, series, messages(prep))


def messages(prep: Prepared) -> DataFrame:
    """Warnings about the companies that have postings."""
    found = S.unclosed_year_check(openings(prep)).where("message IS NOT NULL").select("company", "message")
    currency = prep.options.presentation_currency
    if currency:
        missing = company_rates(prep, currency).where("rate IS NULL").join(prep.sums, "company", "left_semi")
        found = found.unionByName(missing.select("company", F.lit(L.NO_RATE_MESSAGE.format(currency)).alias("message")))
    return found
