"""Consolidation across holding companies.

A group company's figures are the sums of its members' (itself and all its
descendants in the company tree), each converted to the group's currency.
There are no intercompany eliminations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.labels import SECTIONS
from ledgerframe.functions.money import convert, money, round_cents, zero
from ledgerframe.operators.chart import group_company_closure
from ledgerframe.operators.currency import rate9, rate_lookup


def member_rates(company: DataFrame, currency_exchange: DataFrame, as_of: dt.date) -> DataFrame:
    """Each group company's members with the rate from member to group currency."""
    groups = company.where(F.col("is_group") == 1).select(
        F.col("name").alias("group_company"), F.col("default_currency").alias("to_currency")
    )
    members = group_company_closure(company).select(
        F.col("company").alias("member"), F.col("ancestor").alias("group_company")
    )
    currency = company.select(F.col("name").alias("member"), F.col("default_currency").alias("from_currency"))
    pairs = groups.join(members, "group_company").join(currency, "member", "left")
    return rate_lookup(pairs, currency_exchange, as_of)


def consolidated_summary(
    section_totals_at_end: DataFrame, company: DataFrame, currency_exchange: DataFrame, as_of: dt.date
) -> DataFrame:
    """Consolidated totals per group company at ``as_of``.

    ``section_totals_at_end`` has (company, root_type, total). Converted members
    are rounded to cents per product; a member without a rate nulls the group.
    """
    rates = member_rates(company, currency_exchange, as_of)
    per_member = section_totals_at_end.groupBy(F.col("company").alias("member")).agg(
        *[
            F.coalesce(money(F.sum(F.when(F.col("root_type") == s, F.col("total")))), zero()).alias(s)
            for s in ("Asset", "Liability", "Equity")
        ]
    )
    same = F.col("from_currency") == F.col("to_currency")

    def stated(c: str):
        value = F.coalesce(F.col(c), zero())
        return F.when(same, round_cents(value)).otherwise(convert(value, rate9(F.col("rate"))))

    joined = rates.join(per_member, "member", "left").select(
        "group_company",
        "to_currency",
        F.col("rate").isNull().alias("_no_rate"),
        *[stated(c).alias(c) for c in ("Asset", "Liability", "Equity")],
    )
    out = joined.groupBy("group_company", "to_currency").agg(
        F.count(F.lit(1)).alias("members"),
        F.max("_no_rate").alias("_missing"),
        *[F.sum(c).alias(c) for c in ("Asset", "Liability", "Equity")],
    )

    def guard(c):
        return F.when(F.col("_missing"), F.lit(None)).otherwise(F.col(c)).cast("decimal(38,2)")

    return out.select(
        F.col("group_company").alias("company"),
        F.col("to_currency").alias("currency"),
        "members",
        guard("Asset").alias("total_asset"),
        guard("Liability").alias("total_liability"),
        guard("Equity").alias("total_equity"),
        F.when(F.col("_missing"), F.lit(None))
        .otherwise(F.col("Asset") - (F.col("Liability") + F.col("Equity")))
        .cast("decimal(38,2)")
        .alias("provisional"),
    )


def consolidated_balance_sheet(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Balance sheet of each group company, merged across its members' charts.

    ``lines`` holds the members' statements in every group currency, named in
    ``currency``; ``rates`` comes from ``member_rates``. Accounts merge by
    section, display name and indent (charts built from one template share
    them), totals and derived rows by kind. Spacers are left out.

    ``consolidated`` is the sum of ``members``, which lists each member's
    amount. ``without_rate`` lists the members that are missing from it because
    no exchange rate is known.
    """
    keys = ["group_company", "currency", "row_kind", "root_type", "account_name", "indent", "period_end"]
    members = rates.select("group_company", F.col("member").alias("company"), F.col("to_currency").alias("currency"))
    per_member = (
        lines.where(F.col("row_kind") != "spacer")
        .join(members, ["company", "currency"])
        .groupBy(*keys, "company")
        .agg(money(F.sum("amount")).alias("amount"), F.min("row_no").alias("_row"))
    )
    merged = per_member.groupBy(*keys).agg(
        F.min("_row").alias("_row"),
        money(F.sum("amount")).alias("consolidated"),
        F.sort_array(F.collect_list(F.struct("company", "amount"))).alias("members"),
    )
    unknown = rates.where("rate IS NULL").groupBy("group_company").agg(F.sort_array(F.collect_list("member")).alias("without_rate"))
    section = F.coalesce(F.array_position(F.array(*map(F.lit, SECTIONS)), F.col("root_type")), F.lit(len(SECTIONS) + 1))
    in_order = Window.partitionBy("group_company").orderBy(
        section, F.col("row_kind") == "total_credit", F.col("row_kind") != "account", "_row", "account_name", "indent")
    return merged.join(unknown, "group_company", "left").select(
        F.col("group_company").alias("company"), "currency", F.dense_rank().over(in_order).alias("row_no"),
        "row_kind", "root_type", "account_name", "indent", "period_end", "consolidated", "members", "without_rate")
