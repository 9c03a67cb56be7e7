"""Closing of ended years, and the quarterly returns of value-added tax.

The ledger is first reduced to sums per account and day, so a busy company
costs no more than a quiet one afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.money import money, money_sum, sub, zero
from ledgerframe.operators.annual import RESULT_TYPES
from ledgerframe.operators.audits import expected_fiscal_year

RETAINED_EARNINGS = "Retained Earnings"
OUTPUT_VAT, INPUT_VAT = "Output VAT", "Input VAT"


def closing_entries(postings: DataFrame, hierarchy: DataFrame, account: DataFrame, fiscal_year: DataFrame, until: dt.date) -> DataFrame:
    """Entries that bring the income and expenses of each year ended by ``until`` to zero.

    ``postings`` carry their ``root_type``. Each account left with an amount in
    a year gets a ``close`` row, and one ``result`` row per company and year
    takes the balance to retained earnings. Postings outside every fiscal year
    stay open.
    """
    by_day = postings.where(F.col("root_type").isin(*RESULT_TYPES)).groupBy("company", "account", "posting_date").agg(
        money_sum(F.col("debit") - F.col("credit")).alias("_net"))
    left = (
        expected_fiscal_year(by_day, fiscal_year)
        .where(F.col("expected_year_end") <= F.lit(until))
        .groupBy("company", F.col("expected_fiscal_year").alias("fiscal_year"), F.col("expected_year_end").alias("posting_date"), "account")
        .agg(money_sum("_net").alias("_net"))
        .where(F.col("_net") != 0)
    )
    close = left.withColumns({"row_kind": F.lit("close"), "_net": money(-F.col("_net"))})
    earnings = (
        hierarchy.where((F.col("root_type") == "Equity") & ~F.col("is_group"))
        .join(account.where(F.col("account_name") == RETAINED_EARNINGS).select("company", F.col("name").alias("account")), ["company", "account"])
        .groupBy("company").agg(F.min("account").alias("account"))
    )
    result = left.groupBy("company", "fiscal_year", "posting_date").agg(money_sum("_net").alias("_net")).join(earnings, "company", "left")
    return close.unionByName(result.withColumn("row_kind", F.lit("result"))).select(
        "company", "fiscal_year", "row_kind", "account", "posting_date",
        F.greatest("_net", zero()).alias("debit"), F.greatest(money(-F.col("_net")), zero()).alias("credit"))


def vat_returns(postings: DataFrame, account: DataFrame, until: dt.date) -> DataFrame:
    """Output less input tax of every quarter from a company's first one on, excess input tax carried forward.

    What has been payable so far is the highest level that the running net tax
    ever reached, or 0. So no quarter has to wait for the one before.
    """
    vat = account.where(F.col("account_name").isin(OUTPUT_VAT, INPUT_VAT)).select("company", F.col("name").alias("account"), "account_name")
    quarter = F.trunc("posting_date", "quarter")
    by_account = postings.where(F.col("posting_date") <= F.lit(until)).groupBy("company", "account", quarter.alias("quarter")).agg(
        money_sum(F.col("credit") - F.col("debit")).alias("_tax"))
    tax = lambda name, amount: F.coalesce(money_sum(F.when(F.col("account_name") == name, amount)), zero())
    taxes = by_account.join(vat, ["company", "account"]).groupBy("company", "quarter").agg(
        tax(OUTPUT_VAT, F.col("_tax")).alias("output_tax"), tax(INPUT_VAT, -F.col("_tax")).alias("input_tax"))
    every_quarter = taxes.groupBy("company").agg(F.min("quarter").alias("_first")).select(
        "company", F.explode(F.sequence("_first", F.trunc(F.lit(until), "quarter"), F.expr("INTERVAL 3 MONTHS"))).alias("quarter"))
    rows = every_quarter.join(taxes, ["company", "quarter"], "left").withColumns(
        {name: F.coalesce(name, zero()) for name in ("output_tax", "input_tax")})

    in_order = Window.partitionBy("company").orderBy("quarter")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_net", money(F.sum(sub(F.col("output_tax"), F.col("input_tax"))).over(so_far)))
    rows = rows.withColumn("_payable", F.greatest(F.max("_net").over(so_far), zero()))
    rows = rows.withColumn("carried_out", sub(F.col("_payable"), F.col("_net")))
    before = lambda name: F.coalesce(F.lag(name).over(in_order), zero())
    return rows.select(
        "company", F.date_sub(F.add_months("quarter", 3), 1).alias("quarter_end"), "output_tax", "input_tax",
        before("carried_out").alias("carried_in"), sub(F.col("_payable"), before("_payable")).alias("payable"), "carried_out")
