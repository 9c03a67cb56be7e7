"""Per-account balances by period, roll-ups and section totals.

The ledger is aggregated exactly once per statement, to one sum per account and
period. Spark combines these partially on the map side, so only one small row
per account, period and map task crosses the shuffle no matter how skewed
companies or accounts are. Everything downstream is chart-sized:
``accounts x periods``, accumulated over the periods where asked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.labels import DEBIT_NATURED, SECTIONS
from ledgerframe.functions.money import money, money_sum, zero
from ledgerframe.operators.chart import closure
from ledgerframe.operators.periods import Period, period_index


def period_sums(
    postings: DataFrame,
    periods: Sequence[Period],
    *,
    accumulated: bool = True,
    upto_end: bool = True,
    keys: Sequence[str] = ("company", "account"),
) -> DataFrame:
    """One row per ``keys`` group: debit-positive sums per period and before the first.

    Columns: ``postings`` (rows counted), ``before_postings``, ``before``
    (debit - credit dated before the first period) and ``amounts``, an array
    with one debit-positive amount per period. With ``upto_end`` postings dated
    after the last period are dropped first (a predicate Spark evaluates in the
    scan's stage).
    """
    last = periods[-1]
    if upto_end:
        postings = postings.where(F.col("posting_date") <= F.lit(last.to_date))
    by_period = postings.groupBy(*keys, period_index(F.col("posting_date"), periods).alias("_period")).agg(
        F.count(F.lit(1)).alias("_postings"), money_sum(F.col("debit") - F.col("credit")).alias("_amount"))
    period, before = F.col("_period"), F.col("_period") < 0

    def amount(idx: int) -> Column:
        inside = period <= idx if accumulated else period == idx
        return money_sum(F.when(inside, F.col("_amount")).otherwise(zero()))

    return by_period.groupBy(*keys).agg(
        F.sum("_postings").alias("postings"),
        F.sum(F.when(before, F.col("_postings")).otherwise(0)).alias("before_postings"),
        money_sum(F.when(before, F.col("_amount")).otherwise(zero())).alias("before"),
        F.array(*[amount(idx) for idx in range(len(periods))]).alias("amounts"),
    )


def sign(root_type: Column, debit_positive: Column) -> Column:
    """Natural sign by root type: debit-natured roots keep it, the others flip it."""
    return money(F.when(root_type.isin(*DEBIT_NATURED), debit_positive).otherwise(-debit_positive))


def attach_chart(sums: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Match aggregated accounts to the resolved chart and add ``root_type``."""
    return sums.join(hierarchy.select("company", "account", "root_type"), ["company", "account"])


def to_long(sums: DataFrame, periods: Sequence[Period], *, signed: bool = True) -> DataFrame:
    """Explode the per-period array into ``(period_idx, period_end, amount)`` rows."""
    ends = F.array(*[F.lit(p.to_date) for p in periods])
    exploded = sums.select("*", F.posexplode("amounts").alias("period_idx", "_dc"))
    amount = sign(F.col("root_type"), F.col("_dc")) if signed else money(F.col("_dc"))
    return exploded.select(
        *[c for c in sums.columns if c not in ("amounts", "before", "before_postings")],
        F.col("period_idx").cast("int").alias("period_idx"),
        F.element_at(ends, F.col("period_idx") + 1).alias("period_end"),
        amount.alias("amount"),
    )


def period_grid(frame: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Repeat each row once per period (a generator, not a join)."""
    ends = F.array(*[F.lit(p.to_date) for p in periods])
    return frame.select("*", F.posexplode(ends).alias("period_idx", "period_end")).withColumn(
        "period_idx", F.col("period_idx").cast("int")
    )


def hierarchy_rollup(own: DataFrame, hierarchy: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Balance of every balance-sheet account including all its descendants, per period.

    Own balances are joined to the ancestor closure and summed per ancestor; the
    result is laid over the full ``account x period`` grid so accounts without
    postings show 0.
    """
    ups = closure(hierarchy)
    rolled = (
        own.select("company", "account", "period_idx", "amount")
        .join(ups, ["company", "account"])
        .groupBy("company", F.col("ancestor").alias("account"), "period_idx")
        .agg(money_sum("amount").alias("_rolled"))
    )
    grid = period_grid(
        hierarchy.where(F.col("root_type").isin(*SECTIONS)).select("company", "account", "root_type", "depth"),
        periods,
    )
    return grid.join(rolled, ["company", "account", "period_idx"], "left").select(
        "company",
        "account",
        "root_type",
        F.col("depth").cast("int").alias("depth"),
        "period_idx",
        "period_end",
        F.coalesce(F.col("_rolled"), zero()).alias("balance"),
    )


def section_totals(own: DataFrame) -> DataFrame:
    """Per company, section and period: the sum of the section's own balances."""
    return own.groupBy("company", "root_type", "period_idx", "period_end").agg(money_sum("amount").alias("total"))


def kept_accounts(rollup: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Accounts a statement shows: non-zero in some period, or an ancestor of such an account."""
    nonzero = rollup.where(F.col("balance") != 0).select("company", "account").distinct()
    with_ancestors = (
        nonzero.join(hierarchy.select("company", "account", "path"), ["company", "account"])
        .select("company", F.explode("path").alias("account"))
        .distinct()
    )
    shown = rollup.select("company", "account").distinct()
    return with_ancestors.join(shown, ["company", "account"], "left_semi")


# Wide form: one row per account with an array of per-period amounts. Statement
# plans stay in this form until the very end, so joins and shuffles carry one
# row per account instead of one per account and period.


def signed_amounts(sums: DataFrame) -> Column:
    """The debit-positive ``amounts`` array signed by the row's root type."""
    debit_natured = F.col("root_type").isin(*DEBIT_NATURED)
    return F.transform("amounts", lambda x: money(F.when(debit_natured, x).otherwise(-x)))


def own_wide(sums: DataFrame, sections: Sequence[str] = SECTIONS) -> DataFrame:
    """Signed own balances per posted account: company, account, root_type, amounts."""
    return sums.where(F.col("root_type").isin(*sections)).select(
        "company", "account", "root_type", "postings", signed_amounts(sums).alias("amounts")
    )


def zeros(n: int) -> Column:
    return F.array(*[zero() for _ in range(n)])


def sum_arrays(col: str, n: int) -> Column:
    """Element-wise sum of an array column over a group, as an array of ``n`` sums."""
    return F.array(*[money_sum(F.col(col)[i]) for i in range(n)])


def rollup_wide(own: DataFrame, hierarchy: DataFrame, n: int, sections: Sequence[str] = SECTIONS) -> DataFrame:
    """Roll-up of every account in ``sections`` of the chart, posted to or not.

    Columns: company, account, root_type, depth, amounts (0 where nothing is below).
    """
    rolled = (
        own.select("company", "account", "amounts")
        .join(closure(hierarchy), ["company", "account"])
        .groupBy("company", "ancestor")
        .agg(sum_arrays("amounts", n).alias("_rolled"))
        .withColumnRenamed("ancestor", "account")
    )
    chart = hierarchy.where(F.col("root_type").isin(*sections)).select("company", "account", "root_type", "depth")
    return chart.join(rolled, ["company", "account"], "left").select(
        "company", "account", "root_type", "depth", F.coalesce("_rolled", zeros(n)).alias("amounts")
    )


def kept_wide(rollup: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Accounts to show: those with a non-zero roll-up in some period, and their ancestors.

    An account is shown exactly when some descendant-or-self has a non-zero
    roll-up, which one aggregation over the ancestor closure decides.
    """
    nonzero = rollup.select(
        "company", "account", F.exists("amounts", lambda x: x != 0).alias("_nonzero")
    ).where(F.col("_nonzero"))
    shown = (
        nonzero.join(closure(hierarchy), ["company", "account"])
        .select("company", F.col("ancestor").alias("account"))
        .distinct()
    )
    return rollup.join(shown, ["company", "account"], "left_semi")


def explode_periods(frame: DataFrame, periods: Sequence[Period], col: str = "amounts", out: str = "amount") -> DataFrame:
    """One row per period from an amounts array, with ``period_idx`` and ``period_end``."""
    ends = F.array(*[F.lit(p.to_date) for p in periods])
    rest = [c for c in frame.columns if c != col]
    return frame.select(*rest, F.posexplode(col).alias("period_idx", out)).select(
        *rest,
        F.col("period_idx").cast("int").alias("period_idx"),
        F.element_at(ends, F.col("period_idx") + 1).alias("period_end"),
        out,
    )
