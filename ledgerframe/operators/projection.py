"""Expected monthly profit, from each company's level and how seasonal it is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.money import money_sum, zero
from ledgerframe.operators.annual import RESULT_TYPES

LEARNED_MONTHS = 36


def monthly_profit(postings: DataFrame) -> DataFrame:
    """Income less expenses per company and month, from postings with their ``root_type``."""
    return postings.where(F.col("root_type").isin(*RESULT_TYPES)).groupBy("company", F.trunc("posting_date", "month").alias("month")).agg(
        money_sum(F.col("credit") - F.col("debit")).alias("profit"))


def _learn(profits: DataFrame, started: DataFrame, year: int) -> DataFrame:
    """Each company's ``level`` and ``season`` from the last months before ``year``.

    ``level`` is the mean month. ``season`` is the correlation of a month with
    the same month a year earlier: how much of last year's departure from the
    level is to be expected again. It is 0 without two years to compare.
    """
    start = dt.date(year - LEARNED_MONTHS // 12, 1, 1)
    months = started.select("company", F.explode(F.sequence(F.greatest("_first", F.lit(start)), F.lit(dt.date(year - 1, 12, 1)), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    company, in_order = Window.partitionBy("company"), Window.partitionBy("company").orderBy("month")
    known = months.join(profits, ["company", "month"], "left").withColumn("_profit", F.coalesce("profit", zero()).cast("double"))
    known = known.withColumn("level", F.avg("_profit").over(company)).withColumn("_off", F.col("_profit") - F.col("level"))
    known = known.withColumn("_again", F.col("_off") * F.lag("_off", 12).over(in_order))
    spread = F.sum(F.col("_off") * F.col("_off"))
    season = F.when(spread > 0, F.greatest(F.sum("_again") / spread, F.lit(0.0)))
    return known.groupBy("company", "level").agg(F.coalesce(season, F.lit(0.0)).alias("season"))


def profit_projection(profits: DataFrame, year: int) -> DataFrame:
    """Expected profit of each month of ``year``, and the same forecast tested on the year before.

    ``profits`` come from ``monthly_profit``.
    A forecast learns only from postings dated before its year. It starts from
    the company's mean month and adds the part of last year's departure that its
    seasons explain. Companies are those with a result before the tested year.
    """
    tested = dt.date(year - 1, 1, 1)
    started = profits.groupBy("company").agg(F.min("month").alias("_first")).where(F.col("_first") < F.lit(tested))
    years = []
    for of in (year - 1, year):
        months = F.sequence(F.lit(dt.date(of, 1, 1)), F.lit(dt.date(of, 12, 1)), F.expr("INTERVAL 1 MONTH"))
        years.append(_learn(profits, started, of).select("*", F.explode(months).alias("month")))
    earlier = profits.select("company", F.add_months("month", 12).alias("month"), F.col("profit").alias("last_year"))
    rows = years[0].unionByName(years[1]).join(profits, ["company", "month"], "left").join(earlier, ["company", "month"], "left")
    last_year = F.coalesce("last_year", zero())
    return rows.select(
        "company", "month", F.when(F.year("month") < year, F.coalesce("profit", zero())).alias("actual"), last_year.alias("last_year"),
        (F.col("level") + F.col("season") * (last_year.cast("double") - F.col("level"))).alias("expected"))
