"""Live postings that statements read, and the filters applied to them.

Statements use current, submitted, uncancelled postings whose ``(company,
account)`` names an account reached from a root of that company's chart, in
the requested finance books and dimension values. Posting-level filters run
before aggregation; the chart match runs on per-account aggregates when a
statement is built, and on postings only for the posting-level listing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.labels import SECTIONS
from ledgerframe.functions.money import blank, signed_amount
from ledgerframe.operators.ledger import live_postings


def book_filter(postings: DataFrame, company: DataFrame, include_default: bool) -> DataFrame:
    """Keep postings outside any finance book, plus the company's default book if asked.

    A null default book matches nothing. The company master is a small dimension,
    so Spark broadcasts it when its size is under the broadcast threshold.
    """
    if not include_default:
        return postings.where(blank("finance_book"))
    books = company.select(F.col("name").alias("company"), F.col("default_finance_book").alias("_default_book"))
    return (
        postings.join(books, "company", "left")
        .where(blank("finance_book") | (F.col("finance_book") == F.col("_default_book")))
        .drop("_default_book")
    )


def dimension_filter(postings: DataFrame, selections: Mapping[str, Sequence[str]]) -> DataFrame:
    """Keep postings matching every selected dimension; values within one are alternatives.

    A null dimension value never matches. Selections are short value lists; a
    large selection should be passed as a DataFrame to ``dimension_semi_join``.
    """
    for column, values in selections.items():
        postings = postings.where(F.col(column).isin(*values))
    return postings


def dimension_semi_join(postings: DataFrame, column: str, allowed: DataFrame) -> DataFrame:
    """Keep postings whose ``(company, column)`` appears in ``allowed``."""
    return postings.join(allowed.select("company", F.col(column)).distinct(), ["company", column], "left_semi")


def statement_postings(
    gl: DataFrame,
    company: DataFrame,
    *,
    include_default_book: bool = True,
    dimensions: Mapping[str, Sequence[str]] | None = None,
    dimension_tables: Mapping[str, DataFrame] | None = None,
    companies: Sequence[str] | None = None,
    postings_are_live: bool = False,
) -> DataFrame:
    """Live postings after book and dimension filters, before the chart match."""
    postings = gl if postings_are_live else live_postings(gl)
    if companies is not None:
        postings = postings.where(F.col("company").isin(*companies))
    if dimensions:
        postings = dimension_filter(postings, dimensions)
    for column, allowed in (dimension_tables or {}).items():
        postings = dimension_semi_join(postings, column, allowed)
    return book_filter(postings, company, include_default_book)


def chart_match(postings: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Keep postings to accounts reached from a root, adding the resolved ``root_type``."""
    chart = hierarchy.select("company", "account", "root_type")
    return postings.join(chart, ["company", "account"])


def ledger_scan(
    gl: DataFrame,
    company: DataFrame,
    hierarchy: DataFrame,
    end_date: dt.date,
    *,
    include_default_book: bool = True,
) -> DataFrame:
    """Signed balance-sheet postings dated up to ``end_date``, all earlier years included."""
    postings = statement_postings(gl, company, include_default_book=include_default_book)
    return (
        chart_match(postings, hierarchy)
        .where((F.col("posting_date") <= F.lit(end_date)) & F.col("root_type").isin(*SECTIONS))
        .select("name", "company", "account", "root_type", "posting_date", signed_amount().alias("amount"))
    )


def cost_center_selection(cost_center: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cost-center ids of each company whose display name is one of ``names``."""
    return cost_center.where(F.col("cost_center_name").isin(*names)).select(
        "company", F.col("name").alias("cost_center")
    )
