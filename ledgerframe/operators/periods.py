"""Reporting periods.

Periods are consecutive blocks of 12, 6, 3 or 1 months from the range start,
inclusive at both ends, the last one clipped to the range end. The calendar is
computed with Spark from the fiscal-year master. Statements then use the
resulting dates as literals in their plans. A posting's period follows from its
date by arithmetic, in the same stage as the scan, however many periods a
request has. Their number depends on the request, never on the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.labels import PERIOD_MONTHS


@dataclass(frozen=True)
class Period:
    idx: int
    key: str
    from_date: dt.date
    to_date: dt.date
    year_start_date: dt.date


def applicable_years(fiscal_year: DataFrame, company: str | None = None) -> DataFrame:
    """Enabled fiscal years open to ``company`` (all companies when it is None)."""
    open_to_all = F.size("companies") == 0
    scope = open_to_all if company is None else (open_to_all | F.array_contains("companies", company))
    return fiscal_year.where((F.col("disabled") == 0) & scope)


def calendar(
    fiscal_year: DataFrame,
    start: dt.date,
    end: dt.date,
    periodicity: str,
    *,
    key_by_fiscal_year: bool,
    company: str | None = None,
) -> DataFrame:
    """Periods of ``periodicity`` from ``start`` to ``end`` as a small DataFrame."""
    months = PERIOD_MONTHS[periodicity]
    spark = fiscal_year.sparkSession
    base = spark.range(1).select(F.lit(start).alias("range_start"), F.lit(end).alias("range_end"))
    count = F.ceil(F.months_between(F.date_add("range_end", 1), "range_start") / F.lit(months)).cast("int")
    periods = base.select(
        "range_start", "range_end", F.explode(F.sequence(F.lit(0), count - 1)).alias("period_idx")
    ).select(
        F.lit(periodicity).alias("periodicity"),
        F.col("period_idx").cast("int").alias("period_idx"),
        F.add_months("range_start", F.col("period_idx") * months).alias("from_date"),
        F.least(F.date_sub(F.add_months("range_start", (F.col("period_idx") + 1) * months), 1), "range_end").alias(
            "to_date"
        ),
    )
    years = (
        applicable_years(fiscal_year, company)
        .where((F.col("year_start_date") >= F.lit(start)) & (F.col("year_start_date") <= F.lit(end)))
        .select(F.col("name").alias("fy_name"), "year_start_date", F.col("year_end_date").alias("fy_end"))
    )
    joined = periods.join(
        years,
        (F.col("from_date") >= F.col("year_start_date")) & (F.col("from_date") <= F.col("fy_end")),
        "left",
    )
    best = joined.groupBy("periodicity", "period_idx", "from_date", "to_date").agg(
        F.max_by(F.struct("year_start_date", "fy_name"), "year_start_date").alias("fy")
    )
    key = F.date_format("to_date", "yyyy_MM")
    if key_by_fiscal_year and periodicity == "Yearly":
        key = F.coalesce(F.col("fy.fy_name"), key)
    return best.select(
        "periodicity",
        "period_idx",
        "from_date",
        "to_date",
        F.coalesce(F.col("fy.year_start_date"), F.lit(start)).alias("year_start_date"),
        key.alias("period_key"),
    )


def fiscal_year_bounds(fiscal_year: DataFrame, from_year: str, to_year: str) -> tuple[dt.date, dt.date]:
    """Start of ``from_year`` and end of ``to_year``, looked up in the fiscal-year master."""
    rows = fiscal_year.where(F.col("name").isin(from_year, to_year)).select(
        "name", "year_start_date", "year_end_date"
    ).collect()
    by_name = {r["name"]: r for r in rows}
    if from_year not in by_name or to_year not in by_name:
        raise ValueError(f"unknown fiscal year in range {from_year!r} to {to_year!r}")
    return by_name[from_year]["year_start_date"], by_name[to_year]["year_end_date"]


def resolve_periods(
    fiscal_year: DataFrame,
    *,
    periodicity: str = "Yearly",
    from_fiscal_year: str | None = None,
    to_fiscal_year: str | None = None,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    company: str | None = None,
) -> list[Period]:
    """Periods of a request, by fiscal-year range or by date range, as plan constants."""
    if periodicity not in PERIOD_MONTHS:
        raise ValueError(f"unknown periodicity {periodicity!r}")
    by_year = start_date is None
    if by_year:
        if from_fiscal_year is None or to_fiscal_year is None:
            raise ValueError("a fiscal-year range or a date range is required")
        start_date, end_date = fiscal_year_bounds(fiscal_year, from_fiscal_year, to_fiscal_year)
    if end_date is None or end_date < start_date:
        raise ValueError("the period range ends before it starts")
    frame = calendar(fiscal_year, start_date, end_date, periodicity, key_by_fiscal_year=by_year, company=company)
    rows = frame.orderBy("period_idx").collect()
    return [Period(r["period_idx"], r["period_key"], r["from_date"], r["to_date"], r["year_start_date"]) for r in rows]


def period_calendar(fiscal_year: DataFrame, from_fiscal_year: str, to_fiscal_year: str) -> DataFrame:
    """Periods of the fiscal-year range at every periodicity."""
    bounds = fiscal_year.where(F.col("name").isin(from_fiscal_year, to_fiscal_year))
    start_row = bounds.where(F.col("name") == from_fiscal_year).select("year_start_date")
    end_row = bounds.where(F.col("name") == to_fiscal_year).select("year_end_date")
    # The range bounds come from two single-row lookups of the master.
    start = start_row.first()[0]
    end = end_row.first()[0]
    frames = [
        calendar(fiscal_year, start, end, p, key_by_fiscal_year=True).drop("period_key") for p in PERIOD_MONTHS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def period_index(date: Column, periods: Sequence[Period]) -> Column:
    """The index of the period that holds ``date``; -1 before the first, their number after the last."""
    start, last = periods[0].from_date, periods[-1]
    months = 1 if len(periods) == 1 else _month(periods[1].from_date) - _month(start)
    begun = F.dayofmonth(date) >= F.least(F.lit(start.day), F.dayofmonth(F.last_day(date)))
    passed = F.year(date) * 12 + F.month(date) - _month(start) - F.when(begun, 0).otherwise(1)
    return (
        F.when(date < F.lit(start), -1)
        .when(date > F.lit(last.to_date), len(periods))
        .when(F.lit(len(periods) == 1), 0)
        .otherwise(F.floor(passed / months))
        .cast("int")
    )


def _month(date: dt.date) -> int:
    return date.year * 12 + date.month
