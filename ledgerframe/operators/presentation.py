"""Presentation of a finished statement: renames, level cut, masks, growth, pivot,
summary cards and chart series. All of these are chart-sized projections,
filters and company-partitioned windows over the long statement lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions import labels as L
from ledgerframe.functions.money import add, money, sub, zero
from ledgerframe.operators.periods import Period
from ledgerframe.operators.schedules import OUTPUT as SCHEDULE_OUTPUT
from ledgerframe.operators.schedules import schedule_statement


def label_rename(lines: DataFrame, mapping: Mapping[str, str] = L.FILING_RENAMES) -> DataFrame:
    """Exact-match renames of ``account_name``; ``account`` is left alone."""
    name = F.col("account_name")
    for old, new in mapping.items():
        name = F.when(F.col("account_name") == old, F.lit(new)).otherwise(name)
    return lines.withColumn("account_name", name)


def renamed_rows(lines: DataFrame, mapping: Mapping[str, str] = L.FILING_RENAMES) -> DataFrame:
    """The rows a rename changes, with their old and new names."""
    table = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return lines.where(F.col("account_name").isin(*mapping)).select(
        "company", "row_no", "period_end", F.col("account_name").alias("old_name"),
        F.element_at(table, F.col("account_name")).alias("new_name"),
    )


def level_filter(lines: DataFrame, level: str | int | None) -> DataFrame:
    """Keep rows with ``indent + 1 <= level``; a missing indent counts as 0.

    Empty or 'All' keeps everything. Amounts are not recomputed and rows are not
    renumbered, so deeper accounts still count in their parents.
    """
    if level is None or str(level) in ("", "All"):
        return lines
    return lines.where(F.coalesce(F.col("indent"), F.lit(0)) + 1 <= F.lit(int(level)))


def root_amount_mask(lines: DataFrame, columns: Sequence[str] = ("amount",)) -> DataFrame:
    """Blank amounts on rows whose indent is exactly 0; rows without indent keep theirs."""
    for c in columns:
        lines = lines.withColumn(c, F.when(F.col("indent") == 0, F.lit(None)).otherwise(F.col(c)))
    return lines


def growth_view(lines: DataFrame) -> DataFrame:
    """Percentage change of each line from the previous period.

    growth = 100 * (amount - previous) / abs(previous) as a double; null in the
    first period, after a zero, or when either amount is null.
    """
    by_row = Window.partitionBy("company", "row_no").orderBy("period_end")
    previous = F.lag("amount").over(by_row)
    ratio = F.try_divide(
        F.lit(100.0) * sub(F.col("amount"), previous).cast("double"), F.abs(previous).cast("double")
    )
    growth = F.when(previous.isNull() | (previous == 0) | F.col("amount").isNull(), F.lit(None)).otherwise(ratio)
    return lines.where(F.col("row_kind") != "spacer").select(
        "company", "row_no", "period_end", "amount", growth.cast("double").alias("growth")
    )


def _wide(lines: DataFrame, keys: Sequence[str], periods: Sequence[Period], total: Column) -> DataFrame:
    """One row per line: its keys, a column per period named by the period's key, and a total."""
    by_period = [F.max(F.when(F.col("period_end") == F.lit(p.to_date), F.col("amount"))).alias(p.key) for p in periods]
    return lines.groupBy(*keys).agg(*by_period, money(total).alias("total"))


def _line_total(periods: Sequence[Period], accumulated: bool) -> Column:
    """The last period where accounts accumulate, the sum of periods otherwise and on derived rows.

    The amount of unclosed years is the same in all periods and counts once.
    """
    last = F.max(F.when(F.col("period_end") == F.lit(periods[-1].to_date), F.col("amount")))
    summed = F.max(F.col("row_kind").isin("provisional", "total_credit") | (F.lit(not accumulated) & (F.col("row_kind") != "unclosed")))
    return F.when(summed, money(F.sum("amount"))).otherwise(last)


def statement_pivot(lines: DataFrame, periods: Sequence[Period], *, accumulated: bool = True) -> DataFrame:
    """One row per statement line with a column per period and a ``total``, null on spacers."""
    keys = ["company", "row_no", "row_kind", "account", "account_name", "indent"]
    return _wide(lines, keys, periods, _line_total(periods, accumulated))


def schedule_pivot(
    lines: DataFrame, account: DataFrame, periods: Sequence[Period], *, accumulated: bool = True, unclosed: DataFrame | None = None
) -> DataFrame:
    """Schedule statement with a column per period and a ``total``, the schedule tag first.

    Each line's total takes part in the statement like one more period, so a
    block's subtotal carries the sum of its lines' totals. The total of the
    provisional result still has in it what ``unclosed`` (company, unclosed)
    took out of its periods.
    """
    rest = [c for c in lines.columns if c not in ("period_end", "period_idx", "amount")]
    totals = lines.groupBy(*rest).agg(money(_line_total(periods, accumulated)).alias("amount"))
    if unclosed is not None:
        taken = money(F.coalesce("unclosed", F.lit(0)) * len(periods))
        totals = totals.join(unclosed.select("company", "unclosed"), "company", "left").withColumn(
            "amount", F.when(F.col("row_kind") == "provisional", add(F.col("amount"), taken)).otherwise(F.col("amount"))).drop("unclosed")
    with_totals = lines.select(*rest, "period_end", "amount").unionByName(totals, allowMissingColumns=True)
    keys = [c for c in SCHEDULE_OUTPUT if c not in ("period_end", "amount")]
    total = F.max(F.when(F.col("period_end").isNull(), F.col("amount")))
    return _wide(schedule_statement(with_totals, account), keys, periods, total)


def report_summary(
    companies_shown: DataFrame,
    totals: DataFrame,
    provisional: DataFrame,
    company: DataFrame,
    *,
    accumulated: bool = True,
    last_idx: int,
) -> DataFrame:
    """Summary cards per company: section totals, provisional result and indicator.

    Figures are the last period when accumulated, else the sum of periods.
    primitive_summary is A - L + E, as the statutory report computes it.
    """
    pick = (lambda c: F.when(F.col("period_idx") == last_idx, c)) if accumulated else (lambda c: c)
    sections = totals.groupBy("company").agg(
        *[
            F.coalesce(money(F.sum(pick(F.when(F.col("root_type") == s, F.col("total"))))), zero()).alias(k)
            for s, k in zip(L.SECTIONS, ("total_asset", "total_liability", "total_equity"))
        ]
    )
    prov = provisional.groupBy("company").agg(money(F.sum(pick(F.col("amount")))).alias("provisional"))
    currency = company.select(F.col("name").alias("company"), F.col("default_currency").alias("currency"))
    out = (
        companies_shown.join(sections, "company", "left")
        .join(prov, "company", "left")
        .join(currency, "company", "left")
    )
    p = F.coalesce(F.col("provisional"), zero())
    return out.select(
        "company",
        *[F.coalesce(F.col(k), zero()).alias(k) for k in ("total_asset", "total_liability", "total_equity")],
        p.alias("provisional"),
        F.when(p > 0, F.lit("Green")).otherwise(F.lit("Red")).alias("indicator"),
        add(
            sub(F.coalesce(F.col("total_asset"), zero()), F.coalesce(F.col("total_liability"), zero())),
            F.coalesce(F.col("total_equity"), zero()),
        ).alias("primitive_summary"),
        "currency",
    )


def chart_series(totals: DataFrame, company: DataFrame, *, accumulated: bool = True) -> DataFrame:
    """Asset, liability and equity series by period for each company; absent sections give none."""
    series = F.create_map(*[F.lit(x) for kv in L.SERIES_NAMES.items() for x in kv])
    currency = company.select(F.col("name").alias("company"), F.col("default_currency").alias("currency"))
    return totals.join(currency, "company", "left").select(
        "company",
        F.element_at(series, F.col("root_type")).alias("series"),
        "period_end",
        F.col("total").alias("value"),
        F.lit("line" if accumulated else "bar").alias("chart_type"),
        "currency",
    )
