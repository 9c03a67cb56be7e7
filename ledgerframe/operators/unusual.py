"""Vouchers whose combination of accounts is unusual for their company.

Millions of vouchers share few combinations of accounts. So vouchers are first
counted by combination; pairs of accounts are then counted, judged and ranked
on these, and a company's size no longer matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VOUCHER = ("company", "voucher_type", "voucher_no")
_PAIR = ("account_a", "account_b")


def _pairs(accounts: str) -> Column:
    """Every pair of a sorted array's accounts, the smaller one first."""
    later = lambda a, i: F.transform(F.slice(accounts, i + 2, F.size(accounts)), lambda b: F.struct(a.alias("account_a"), b.alias("account_b")))
    return F.flatten(F.transform(accounts, later))


def _digits(part: str, whole: str) -> Column:
    """``part / whole`` as 45 decimal places in three numbers.

    Two different fractions with denominators of up to 22 digits differ within
    these places, so they sort and compare exactly.
    """
    step = "struct(({r} * 1000000000000000BD) div {w} AS digits, CAST(({r} * 1000000000000000BD) % {w} AS DECIMAL(22, 0)) AS rest)"
    rest, places = f"CAST({part} AS DECIMAL(22, 0))", []
    for _ in range(3):
        places.append(step.format(r=rest, w=whole) + ".digits")
        rest = step.format(r=rest, w=whole) + ".rest"
    return F.expr(f"struct({', '.join(f'{p} AS d{i}' for i, p in enumerate(places))})")


def unusual_vouchers(postings: DataFrame) -> DataFrame:
    """Rank each company's vouchers by the pair of accounts that meets least often for how common both are.

    The lift of two accounts compares the vouchers posting to both with what
    chance would give; below 1 they meet less often. A voucher is judged by its
    pair of lowest lift, and vouchers of equal lift share a rank. Vouchers on a
    single account have no pair and are left out.
    """
    vouchers = postings.groupBy(*VOUCHER).agg(F.array_sort(F.collect_set("account")).alias("accounts"))
    combinations = vouchers.groupBy("company", "accounts").agg(F.count(F.lit(1)).alias("vouchers"))
    totals = combinations.groupBy("company").agg(F.sum("vouchers").alias("_all"))
    single = combinations.select("company", "vouchers", F.explode("accounts").alias("account")).groupBy("company", "account").agg(F.sum("vouchers").alias("n"))
    pairs = combinations.select("company", "accounts", "vouchers", F.inline(_pairs("accounts")))
    together = pairs.groupBy("company", *_PAIR).agg(F.sum("vouchers").alias("together"))
    of = lambda side: single.select("company", F.col("account").alias(f"account_{side}"), F.col("n").alias(f"_{side}"))
    apart = "CAST(CAST(_a AS DECIMAL(11, 0)) * CAST(_b AS DECIMAL(11, 0)) AS DECIMAL(22, 0))"
    lifts = together.join(of("a"), ["company", "account_a"]).join(of("b"), ["company", "account_b"]).join(totals, "company").select(
        "company", *_PAIR, "together", _digits("together", apart).alias("_order"),
        (F.expr("CAST(_all AS DECIMAL(19, 0)) * together").cast("double") / F.expr(apart).cast("double")).alias("lift"))

    lowest = pairs.join(lifts, ["company", *_PAIR]).groupBy("company", "accounts").agg(
        F.first("vouchers").alias("vouchers"), F.min(F.struct("_order", *_PAIR, "together", "lift")).alias("_pair"))
    # Few pairs are left per company, however many vouchers they stand for.
    by_lift = lowest.groupBy("company", F.col("_pair._order").alias("_order")).agg(F.sum("vouchers").alias("_here"))
    lower = Window.partitionBy("company").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_lift.select("company", "_order", (F.coalesce(F.sum("_here").over(lower), F.lit(0)) + 1).alias("rank"))
    judged = lowest.select("company", "accounts", "_pair.*").join(ranks, ["company", "_order"])
    return vouchers.join(judged, ["company", "accounts"]).select(*VOUCHER, *_PAIR, "together", "lift", "rank")
