"""Statement assembly: ordered lines, section totals and derived rows.

A statement is kept in long form, one row per line and period, so any number
of periods needs no schema change; ``statement_pivot`` turns it wide at the
end. Line order is decided once per company on the period-free line skeleton
(``row_number`` over the company, ordered by section, line kind and the
account's pre-order position) and then joined to the per-period amounts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions import labels as L
from ledgerframe.functions.money import add, money, money_sum, sub, zero
from ledgerframe.operators import balances as B
from ledgerframe.operators.periods import Period

LINE_COLUMNS = [
    "company",
    "row_no",
    "row_kind",
    "root_type",
    "account",
    "account_name",
    "parent_account",
    "indent",
    "is_group",
    "period_end",
    "amount",
]

_SECTION_ORDER = {name: i for i, name in enumerate(L.SECTIONS)}
_DERIVED = len(L.SECTIONS)
# Order of derived rows after the sections.
_DERIVED_KIND = {"unclosed": 0, "provisional": 1, "total_credit": 2}


@dataclass(frozen=True)
class Statement:
    """A statement of many companies and its shared figures, all lazy.

    ``wide`` holds the lines with one row each and an array of their ``amounts``.
    """

    wide: DataFrame
    lines: DataFrame
    totals: DataFrame
    provisional: DataFrame
    total_credit: DataFrame
    rollup: DataFrame
    own: DataFrame
    periods: tuple[Period, ...]


def _section_idx(root_type):
    expr = F.lit(None).cast("int")
    for name, i in _SECTION_ORDER.items():
        expr = F.when(root_type == name, F.lit(i)).otherwise(expr)
    return expr


def _section_label(root_type):
    expr = F.lit(None).cast("string")
    for name, label in L.SECTION_TOTAL_LABELS.items():
        expr = F.when(root_type == name, F.lit(label)).otherwise(expr)
    return expr


def _elementwise(n: int, fn) -> Column:
    """An array of ``n`` elements built from ``fn(i)``."""
    return F.array(*[fn(i) for i in range(n)])


def derived_wide(totals: DataFrame, n: int) -> DataFrame:
    """Provisional result and total credit per company with an Asset section, wide.

    provisional = A - (L + E) per period, absent sections counting 0; it is
    named only when non-zero in some period. total credit = provisional + L + E.
    Columns: company, name, provisional, credit (arrays of ``n``).
    """
    def section(s: str, i: int) -> Column:
        return F.coalesce(money_sum(F.when(F.col("root_type") == s, F.col("amounts")[i])), zero())

    per_company = totals.groupBy("company").agg(
        F.max(F.col("root_type") == "Asset").alias("_has_asset"),
        *[_elementwise(n, lambda i, s=s: section(s, i)).alias(s) for s in L.SECTIONS],
    )
    a, li, e = (F.col(s) for s in L.SECTIONS)
    provisional = _elementwise(n, lambda i: sub(a[i], add(li[i], e[i])))
    return (
        per_company.where(F.col("_has_asset"))
        .select("company", provisional.alias("provisional"), "Liability", "Equity")
        .select(
            "company",
            F.when(F.exists("provisional", lambda x: x != 0), F.lit(L.PROVISIONAL_LABEL)).alias("name"),
            "provisional",
            _elementwise(n, lambda i: add(F.col("provisional")[i], li[i], e[i])).alias("credit"),
        )
    )


def _array_total(col: Column) -> Column:
    return F.aggregate(col, zero(), lambda acc, x: add(acc, x))


def build_statement(
    sums: DataFrame,
    hierarchy: DataFrame,
    account: DataFrame,
    periods: Sequence[Period],
    *,
    unclosed: DataFrame | None = None,
    own: DataFrame | None = None,
) -> Statement:
    """Assemble the ordered statement of every company from per-account period sums.

    ``sums`` is the chart-matched ledger aggregate (``balances.period_sums`` then
    ``balances.attach_chart``); ``own`` (company, account, root_type, amounts)
    may replace the signed balances derived from it, for example after currency
    conversion. ``unclosed`` (company, unclosed) adds the unclosed-years line and
    takes it out of the provisional figures.
    """
    periods = tuple(periods)
    n = len(periods)
    own = B.own_wide(sums) if own is None else own
    rollup = B.rollup_wide(own, hierarchy, n)
    kept = B.kept_wide(rollup, hierarchy)
    info = account.select("company", F.col("name").alias("account"), "account_name", "parent_account")
    accounts = (
        kept.join(hierarchy.select("company", "account", "position", "is_group"), ["company", "account"])
        .join(info, ["company", "account"], "left")
        .select(
            "company",
            _section_idx(F.col("root_type")).alias("_section"),
            F.lit(0).alias("_kind"),
            F.col("position").alias("_position"),
            F.lit("account").alias("row_kind"),
            "root_type",
            "account",
            "account_name",
            "parent_account",
            F.col("depth").cast("int").alias("indent"),
            "is_group",
            "amounts",
        )
    )
    present = kept.select("company", "root_type").distinct()
    section_sums = own.groupBy("company", "root_type").agg(B.sum_arrays("amounts", n).alias("_sums"))
    totals = present.join(section_sums, ["company", "root_type"], "left").select(
        "company", "root_type", F.coalesce("_sums", B.zeros(n)).alias("amounts")
    )
    derived = derived_wide(totals, n)
    if unclosed is not None:
        derived = derived.join(unclosed.select("company", "unclosed"), "company", "left").withColumn(
            "provisional",
            F.transform("provisional", lambda x: sub(x, F.coalesce(F.col("unclosed"), zero()))),
        )

    def line(frame: DataFrame, section, kind: int, row_kind: str, root_type, name, is_group, amounts) -> DataFrame:
        return frame.select(
            "company",
            section.alias("_section"),
            F.lit(kind).alias("_kind"),
            F.lit(0).alias("_position"),
            F.lit(row_kind).alias("row_kind"),
            root_type.cast("string").alias("root_type"),
            F.lit(None).cast("string").alias("account"),
            name.cast("string").alias("account_name"),
            F.lit(None).cast("string").alias("parent_account"),
            F.lit(None).cast("int").alias("indent"),
            is_group.cast("boolean").alias("is_group"),
            amounts.alias("amounts"),
        )

    nulls = F.array_repeat(F.lit(None).cast("decimal(38,9)"), n)
    derived_section = F.lit(_DERIVED)
    wide = (
        accounts.unionByName(
            line(totals, _section_idx(F.col("root_type")), 1, "section_total", F.col("root_type"),
                 _section_label(F.col("root_type")), F.lit(False), F.col("amounts"))
        )
        .unionByName(
            line(present, _section_idx(F.col("root_type")), 2, "spacer", F.lit(None), F.lit(None), F.lit(None), nulls)
        )
        .unionByName(
            line(derived, derived_section, _DERIVED_KIND["provisional"], "provisional", F.lit(None), F.col("name"),
                 F.lit(False), F.col("provisional"))
        )
        .unionByName(
            line(derived, derived_section, _DERIVED_KIND["total_credit"], "total_credit", F.lit(None),
                 F.lit(L.TOTAL_CREDIT_LABEL), F.lit(False), F.col("credit"))
        )
    )
    if unclosed is not None:
        shown = unclosed.where(F.col("unclosed").isNotNull()).join(present.select("company").distinct(), "company", "left_semi")
        wide = wide.unionByName(
            line(shown, derived_section, _DERIVED_KIND["unclosed"], "unclosed", F.lit(None), F.lit(L.UNCLOSED_LABEL),
                 F.lit(None), F.array_repeat(money(F.col("unclosed")), n))
        )
    order = Window.partitionBy("company").orderBy("_section", "_kind", "_position")
    numbered = wide.withColumn("row_no", F.row_number().over(order).cast("int")).select(*LINE_COLUMNS[:-2], "amounts")
    lines = B.explode_periods(numbered, periods).select(*LINE_COLUMNS, "period_idx")
    totals_long = B.explode_periods(totals, periods, out="total")
    provisional = B.explode_periods(
        derived.select("company", F.col("name").alias("account_name"), "provisional",
                       _array_total(F.col("provisional")).alias("total")).withColumnRenamed("provisional", "amounts"),
        periods,
    )
    total_credit = B.explode_periods(
        derived.select("company", F.lit(L.TOTAL_CREDIT_LABEL).alias("account_name"), "credit",
                       _array_total(F.col("credit")).alias("total"), F.lit(True).alias("warn_if_negative"))
        .withColumnRenamed("credit", "amounts"),
        periods,
    )
    return Statement(numbered, lines, totals_long, provisional, total_credit, rollup, own, periods)


def openings(sums: DataFrame) -> DataFrame:
    """Balance brought forward per company and root type, signed by root type.

    Only groups with at least one posting before the first period appear.
    """
    return (
        sums.where(F.col("before_postings") > 0)
        .groupBy("company", "root_type")
        .agg(money_sum(B.sign(F.col("root_type"), F.col("before"))).alias("opening"))
    )


def unclosed_year_check(opening: DataFrame) -> DataFrame:
    """Profit or loss of earlier years never closed into equity.

    Each section opening is rounded to cents, then unclosed = round(A - L - E, 2);
    zero gives nulls.
    """
    per_company = opening.groupBy("company").agg(
        *[
            F.round(F.coalesce(money_sum(F.when(F.col("root_type") == s, F.col("opening"))), zero()), 2).alias(s)
            for s in L.SECTIONS
        ]
    )
    raw = F.round(sub(sub(F.col("Asset"), F.col("Liability")), F.col("Equity")), 2).cast("decimal(38,2)")
    return per_company.select(
        "company",
        F.when(raw != 0, raw).alias("unclosed"),
        F.when(raw != 0, F.lit(L.UNCLOSED_MESSAGE)).alias("message"),
    )
