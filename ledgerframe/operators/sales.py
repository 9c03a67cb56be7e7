"""Declarations of sales and value-added tax."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.money import money_sum

BREAKDOWN = {"branch": "all_branches", "quarter": "all_quarters", "customer": "all_customers"}


def gross_sales_declaration(postings: DataFrame) -> DataFrame:
    """Sales of each company and year by branch, quarter and customer, with every subtotal.

    ``postings`` carry their ``root_type``. Sales are what sales invoices add to
    income; a voucher's customer is the one party that its postings name. A
    subtotal's ``all_...`` column is true where it sums over a column, which is
    then null; a null beside false is a missing value.
    """
    income = F.when(F.col("root_type") == "Income", F.col("credit") - F.col("debit"))
    voucher = ["company", "voucher_no"]
    parts = postings.where(F.col("voucher_type") == "Sales Invoice").groupBy(
        *voucher, F.year("posting_date").alias("year"), F.quarter("posting_date").alias("quarter"), "branch",
    ).agg(money_sum(income).alias("_sales"), F.min("party").alias("_first"), F.max("party").alias("_last"))
    whole = Window.partitionBy(*voucher)
    first, last = F.min("_first").over(whole), F.max("_last").over(whole)
    sales = parts.withColumn("customer", F.when(first == last, first)).where("_sales IS NOT NULL")
    levels = [list(kept) for n in range(len(BREAKDOWN) + 1) for kept in combinations(BREAKDOWN, n)]
    totals = sales.groupingSets([["company", "year", *kept] for kept in levels], "company", "year", *BREAKDOWN).agg(
        *[(F.grouping(column) == 1).alias(flag) for column, flag in BREAKDOWN.items()],
        money_sum("_sales").alias("sales"), F.count_distinct("voucher_no").alias("vouchers"))
    return totals.select("company", "year", *BREAKDOWN, *BREAKDOWN.values(), "sales", "vouchers")
