"""Yearly statements beside the balance sheet: income, cash flow and changes in equity.

The ledger is reduced to debits and credits per account and year; each year
then compares sums of that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.money import money, money_sum, sub, zero
from ledgerframe.operators import balances as B
from ledgerframe.operators.books import CASH_TYPES, with_account_type
from ledgerframe.operators.periods import Period, period_index

RESULT_TYPES = ("Income", "Expense")
PROFIT_LABEL = "Profit for the year"


def income_statement(postings: DataFrame, hierarchy: DataFrame, account: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Income, expenses and profit of each year along the account tree.

    A section shows accounts with an amount in some year and those above them,
    then its total. The profit counts all postings of the company.
    """
    n = len(periods)
    own = B.own_wide(B.attach_chart(B.period_sums(postings, periods, accumulated=False), hierarchy), RESULT_TYPES)
    kept = B.kept_wide(B.rollup_wide(own, hierarchy, n, RESULT_TYPES), hierarchy)
    names = account.select("company", F.col("name").alias("account"), "account_name")
    section = F.when(F.col("root_type") == "Income", 0).otherwise(1)
    accounts = kept.join(hierarchy.select("company", "account", "position"), ["company", "account"]).join(names, ["company", "account"]).select(
        "company", section.alias("_section"), "position", F.lit("account").alias("row_kind"), "root_type", "account", "account_name",
        F.col("depth").cast("int").alias("indent"), "amounts")
    shown = kept.select("company", "root_type").distinct()
    totals = shown.join(own.groupBy("company", "root_type").agg(B.sum_arrays("amounts", n).alias("amounts")), ["company", "root_type"], "left").select(
        "company", section.alias("_section"), F.lit("section_total").alias("row_kind"), "root_type",
        F.when(section == 0, "Total Income (Credit)").otherwise("Total Expense (Debit)").alias("account_name"), F.coalesce("amounts", B.zeros(n)).alias("amounts"))
    signed = F.when(F.col("root_type") == "Income", F.col("amounts")).otherwise(F.transform("amounts", lambda x: -x))
    profit = own.withColumn("amounts", signed).groupBy("company").agg(B.sum_arrays("amounts", n).alias("amounts")).join(
        shown.select("company").distinct(), "company", "left_semi").select(
        "company", F.lit(2).alias("_section"), F.lit("profit").alias("row_kind"), F.lit(PROFIT_LABEL).alias("account_name"), "amounts")
    lines = accounts.unionByName(totals, allowMissingColumns=True).unionByName(profit, allowMissingColumns=True)
    order = Window.partitionBy("company").orderBy("_section", F.asc_nulls_last("position"))
    return B.explode_periods(lines.withColumn("row_no", F.row_number().over(order)), periods).select(
        "company", "row_no", "period_end", "row_kind", "root_type", "account", "account_name", "indent", "amount")


def _by_year(rows: DataFrame, keys: Sequence[str], periods: Sequence[Period]) -> DataFrame:
    """Debits and credits of each year, and debit - credit before it and up to its end, one row per key and year."""
    sums = rows.groupBy(*keys, period_index(F.col("posting_date"), periods).alias("_year")).agg(
        money_sum("debit").alias("debit"), money_sum("credit").alias("credit"))
    net = sub(F.col("debit"), F.col("credit"))
    of = lambda test, value: money_sum(F.when(test, value).otherwise(zero()))
    year = F.col("_year")
    years = [
        F.struct(F.lit(p.to_date).alias("period_end"), of(year < p.idx, net).alias("opening"), of(year == p.idx, F.col("debit")).alias("debit"),
                 of(year == p.idx, F.col("credit")).alias("credit"), of(year <= p.idx, net).alias("closing"))
        for p in periods]
    return sums.groupBy(*keys).agg(F.array(*years).alias("_years")).select(*keys, F.inline("_years"))


def changes_in_equity(postings: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Opening, increase, decrease and closing of each equity account and year.

    Income and expenses not yet closed into equity form one row without an account.
    ``postings`` carry their account's ``root_type`` and end with the last year.
    """
    rows = postings.where(F.col("root_type").isin("Equity", *RESULT_TYPES)).withColumn(
        "account", F.when(F.col("root_type") == "Equity", F.col("account")))
    result = sub(F.col("credit"), F.col("debit"))
    either = lambda of_account, of_result: F.when(F.col("account").isNull(), F.greatest(of_result, zero())).otherwise(of_account)
    return _by_year(rows, ["company", "account"], periods).select(
        "company", "period_end", "account", money(-F.col("opening")).alias("opening"), either(F.col("credit"), result).alias("increase"),
        either(F.col("debit"), -result).alias("decrease"), money(-F.col("closing")).alias("closing"))


def cash_flow_statement(postings: DataFrame, account: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Cash at the start and end of each year, and its flows by counter account.

    Flows are the other sides of vouchers that post to a cash account. What
    they leave open is unexplained. ``postings`` end with the last year.
    """
    voucher = ["company", "voucher_type", "voucher_no"]
    rows = with_account_type(postings, account)
    is_cash = F.coalesce(F.col("account_type").isin(*CASH_TYPES), F.lit(False))
    cash = _by_year(rows.where(is_cash), ["company"], periods)
    activity = (
        F.when(F.col("account_type") == "Fixed Asset", "Investing")
        .when((F.col("root_type") == "Equity") | (F.col("account_name") == "Loans Payable"), "Financing").otherwise("Operating"))
    year = period_index(F.col("posting_date"), periods)
    ends = F.array(*[F.lit(p.to_date) for p in periods])
    flows = (
        rows.where(~is_cash & (year >= 0)).join(rows.where(is_cash).select(*voucher).distinct(), voucher, "left_semi")
        .groupBy("company", F.element_at(ends, year + 1).alias("period_end"), "account", activity.alias("activity"))
        .agg(money_sum(F.col("credit") - F.col("debit")).alias("amount"))
    )
    explained = flows.groupBy("company", "period_end").agg(money_sum("amount").alias("_flows"))
    rest = sub(sub(F.col("closing"), F.col("opening")), F.coalesce("_flows", zero()))
    balances = cash.join(explained, ["company", "period_end"], "left").select("company", "period_end", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("row_kind"), amount.alias("amount"))
        for kind, amount in (("opening", F.col("opening")), ("closing", F.col("closing")), ("unexplained", rest))])))
    return balances.unionByName(flows.withColumn("row_kind", F.lit("flow")), allowMissingColumns=True).select(
        "company", "period_end", "row_kind", "account", "activity", "amount")
