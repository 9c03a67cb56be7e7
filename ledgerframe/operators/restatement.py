"""A past balance sheet as it was known then, beside what is known now.

Every delivered version of a posting says what it was from ``modified`` on. So
the ledger as of any moment is made of the latest versions up to it, and one
grouping by posting finds both the version known then and today's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.money import money, money_sum, sub
from ledgerframe.operators import balances as B
from ledgerframe.operators.ledger import live
from ledgerframe.operators.periods import Period
from ledgerframe.operators.postings import book_filter
from ledgerframe.operators.presentation import label_rename
from ledgerframe.operators.statement import build_statement

FIGURES = ("reported", "added", "removed", "changed", "restated")
_VERSION = ("company", "account", "finance_book", "posting_date", "docstatus", "is_cancelled", "debit", "credit")


def posting_states(gl: DataFrame, company: DataFrame, until: dt.date, known_before: dt.date) -> DataFrame:
    """What each posting put on an account as known before ``known_before``, and now.

    ``old_amount`` and ``new_amount`` are debit - credit, null where the posting
    did not count on the account in that state. A posting that has since moved
    to another account has a row for each.
    """
    known = F.when(F.col("modified") < F.lit(known_before), F.col("modified"))
    versions = gl.groupBy("name").agg(
        F.max_by(F.struct(*_VERSION), known).alias("then"), F.max_by(F.struct(*_VERSION), "modified").alias("now"))
    states = F.array(*[F.struct(F.lit(state).alias("state"), F.col(state).alias("version")) for state in ("then", "now")])
    rows = versions.select("name", F.inline(states)).select("name", "state", "version.*")
    counted = book_filter(live(rows).where(F.col("posting_date") <= F.lit(until)), company, True)
    amount = money(F.col("debit") - F.col("credit"))
    return counted.groupBy("name", "company", "account").agg(
        F.max(F.when(F.col("state") == "then", amount)).alias("old_amount"),
        F.max(F.when(F.col("state") == "now", amount)).alias("new_amount"))


def differences(states: DataFrame) -> DataFrame:
    """The postings that make the restated figures differ from the reported ones."""
    return states.where(~F.col("old_amount").eqNullSafe(F.col("new_amount")))


def restated_comparatives(states: DataFrame, hierarchy: DataFrame, account: DataFrame, until: dt.date) -> DataFrame:
    """The balance sheet at ``until`` as reported and as restated, with what led from one to the other.

    ``added`` and ``removed`` are postings that count on the account in one
    state only, ``changed`` those whose amount differs. All five figures follow
    the account tree, so each line and total satisfies
    ``restated = reported + added + removed + changed``.
    """
    old, new = F.col("old_amount"), F.col("new_amount")
    figures = {
        "reported": old, "added": F.when(old.isNull(), new), "removed": F.when(new.isNull(), -old), "changed": sub(new, old), "restated": new}
    amounts = F.array(*[F.coalesce(money_sum(figures[name]), F.lit(0).cast("decimal(38,9)")) for name in FIGURES])
    sums = states.groupBy("company", "account").agg(F.count(F.lit(1)).alias("postings"), amounts.alias("amounts"))
    columns = [Period(i, name, until, until, until) for i, name in enumerate(FIGURES)]
    sheet = build_statement(B.attach_chart(sums, hierarchy), hierarchy, account, columns)
    return label_rename(sheet.wide).select(
        "company", "row_no", "row_kind", "root_type", "account", "account_name", "indent",
        *[F.col("amounts")[i].alias(name) for i, name in enumerate(FIGURES)])
