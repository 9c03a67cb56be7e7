"""Books of account: the general ledger, the journals and the schedules of what parties owe.

``postings`` are the live postings of a company's chart in its default book.
Entry numbers and running balances start from sums per day, so an account or
journal that holds much of the ledger is spread over its days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.money import add, money, money_sum, sub, zero

CASH_TYPES = ("Cash", "Bank")
# Days overdue up to which an open amount counts in a column; the last column has no limit.
AGES = {"not_due": 0, "days_30": 30, "days_60": 60, "days_90": 90, "older": None}


def with_account_type(postings: DataFrame, account: DataFrame) -> DataFrame:
    return postings.join(account.select("company", F.col("name").alias("account"), "account_type", "account_name"), ["company", "account"])


def in_order(rows: DataFrame, keys: Sequence[str], order: Sequence[str], amount: Column) -> DataFrame:
    """Number rows from 1 within ``keys`` by ``posting_date`` and ``order``, with the running sum of ``amount``."""
    by_day = Window.partitionBy(*keys).orderBy("posting_date").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "posting_date").agg(F.count(F.lit(1)).alias("_rows"), money_sum(amount).alias("_sum")).select(
        *keys, "posting_date", F.coalesce(F.sum("_rows").over(by_day), F.lit(0)).alias("_earlier"),
        F.coalesce(money(F.sum("_sum").over(by_day)), zero()).alias("_before"))
    within = Window.partitionBy(*keys, "posting_date").orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(days, [*keys, "posting_date"]).withColumns({
        "entry_no": F.col("_earlier") + F.row_number().over(within),
        "balance": add(F.col("_before"), money(F.sum(amount).over(upto))),
    }).drop("_earlier", "_before")


def general_ledger_book(postings: DataFrame) -> DataFrame:
    """All postings of each account by date, voucher and name, with the running balance."""
    entries = in_order(postings, ["company", "account"], ["voucher_no", "name"], F.col("debit") - F.col("credit"))
    return entries.select(
        "company", "account", "entry_no", "name", "posting_date", "voucher_type", "voucher_no", "party", "remarks",
        "debit", "credit", "balance")


def journal_books(postings: DataFrame, account: DataFrame) -> DataFrame:
    """Each voucher's entry in the sales, purchase or cash books, or the general journal."""
    net = F.col("debit") - F.col("credit")
    of_type = lambda *types: money_sum(F.when(F.col("account_type").isin(*types), net).otherwise(0))
    vouchers = with_account_type(postings, account).groupBy("company", "voucher_type", "voucher_no").agg(
        F.min("posting_date").alias("posting_date"),
        F.when(F.min("party") == F.max("party"), F.min("party")).alias("party"),
        money_sum("debit").alias("total"), of_type("Tax").alias("_tax"), of_type(*CASH_TYPES).alias("cash"))
    kind = F.col("voucher_type")
    book = (
        F.when(kind == "Sales Invoice", "Sales").when(kind == "Purchase Invoice", "Purchases")
        .when(F.col("cash") > 0, "Cash Receipts").when(F.col("cash") < 0, "Cash Disbursements").otherwise("General Journal"))
    tax = F.when(F.col("book") == "Sales", -F.col("_tax")).when(F.col("book") == "Purchases", F.col("_tax"))
    return in_order(vouchers.withColumn("book", book), ["company", "book"], ["voucher_no", "voucher_type"], F.col("total")).select(
        "company", "book", "entry_no", "posting_date", "voucher_type", "voucher_no", "party", "total", money(tax).alias("tax"), "cash")


def party_postings(postings: DataFrame, account: DataFrame, until: dt.date) -> DataFrame:
    """Postings to receivable and payable accounts, with what each adds to the debt as ``_owed``."""
    owed = F.when(F.col("account_type") == "Receivable", F.col("debit") - F.col("credit")).otherwise(F.col("credit") - F.col("debit"))
    return with_account_type(postings, account).where(
        F.col("account_type").isin("Receivable", "Payable") & (F.col("posting_date") <= F.lit(until))).withColumn("_owed", owed)


def party_balance_schedule(postings: DataFrame, account: DataFrame, year_end: dt.date) -> DataFrame:
    """What each party owes or is owed at ``year_end``, by age.

    Payments settle the earliest due amounts first. All amounts in an older
    column are due before those in a younger one, so settling whole columns in
    turn gives the same open amounts as settling one invoice after another.
    """
    late = F.datediff(F.lit(year_end), F.coalesce("due_date", "posting_date"))
    limits = [limit for limit in AGES.values() if limit is not None]
    age = F.lit(len(limits))
    for place, limit in reversed(list(enumerate(limits))):
        age = F.when(late <= limit, place).otherwise(age)
    sums = party_postings(postings, account, year_end).select("company", "account", "party", "account_type", "_owed", age.alias("_age")).groupBy(
        "company", "account", "party", "account_type").agg(
        money_sum("_owed").alias("balance"), money_sum(F.when(F.col("_owed") < 0, -F.col("_owed")).otherwise(0)).alias("_paid"),
        *[money_sum(F.when((F.col("_owed") > 0) & (F.col("_age") == i), F.col("_owed")).otherwise(0)).alias(f"_{name}") for i, name in enumerate(AGES)])
    paid, columns = F.col("_paid"), {}
    for name in reversed(AGES):
        columns[name] = F.greatest(sub(F.col(f"_{name}"), paid), zero())
        paid = F.greatest(sub(paid, F.col(f"_{name}")), zero())
    return sums.select("company", "account", "party", "account_type", "balance", *[columns[name].alias(name) for name in AGES], paid.alias("advance"))
