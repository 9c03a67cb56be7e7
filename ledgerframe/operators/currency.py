"""Presentation currency: resolution, as-of rates and exact conversion.

Rates are a dimension (pairs x days), so the as-of lookup ranks rate rows per
currency pair once and joins the winning rate to companies by currency pair;
the ledger itself is never joined to the rate table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.money import blank, convert


def latest_rates(currency_exchange: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Latest selling rate per pair on or before ``as_of``; ties go to the smallest name."""
    bound = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    ranked = Window.partitionBy("from_currency", "to_currency").orderBy(F.col("date").desc(), F.col("name").asc())
    return (
        currency_exchange.where((F.col("for_selling") == 1) & (F.col("date") <= bound))
        .withColumn("_rank", F.row_number().over(ranked))
        .where(F.col("_rank") == 1)
        .select("from_currency", "to_currency", "exchange_rate", "date")
    )


def rate_lookup(pairs: DataFrame, currency_exchange: DataFrame, as_of: dt.date) -> DataFrame:
    """Resolve a rate for each ``(from_currency, to_currency)`` row of ``pairs``.

    Same currency gives 1.0 with no date. Otherwise the latest direct selling
    rate wins; failing that, the latest rate of the reversed pair, inverted.
    Adds ``rate``, ``rate_date`` and ``inverse``; both are null when no rate exists.
    """
    rates = latest_rates(currency_exchange, as_of)
    direct = rates.select(
        "from_currency", "to_currency", F.col("exchange_rate").alias("_d_rate"), F.col("date").alias("_d_date")
    )
    reverse = rates.select(
        F.col("to_currency").alias("from_currency"),
        F.col("from_currency").alias("to_currency"),
        F.col("exchange_rate").alias("_r_rate"),
        F.col("date").alias("_r_date"),
    )
    same = F.col("from_currency") == F.col("to_currency")
    joined = pairs.join(direct, ["from_currency", "to_currency"], "left").join(
        reverse, ["from_currency", "to_currency"], "left"
    )
    return joined.select(
        *pairs.columns,
        F.when(same, F.lit(1.0))
        .when(F.col("_d_rate").isNotNull(), F.col("_d_rate"))
        .otherwise(F.try_divide(F.lit(1.0), F.col("_r_rate")))
        .alias("rate"),
        F.when(same, F.lit(None).cast("date")).otherwise(F.coalesce("_d_date", "_r_date")).alias("rate_date"),
        (~same & F.col("_d_rate").isNull() & F.col("_r_rate").isNotNull()).alias("inverse"),
    )


def fx_rate_asof(company: DataFrame, currency_exchange: DataFrame, as_of: dt.date, target: str) -> DataFrame:
    """Rate from each company's default currency to ``target`` as of ``as_of``."""
    pairs = company.select(
        F.col("name").alias("company"),
        F.col("default_currency").alias("from_currency"),
        F.lit(target).alias("to_currency"),
    )
    return rate_lookup(pairs, currency_exchange, as_of).select("company", "from_currency", "rate", "rate_date", "inverse")


def rate9(rate: Column) -> Column:
    """A double rate as an exact decimal rounded to 9 places."""
    return F.round(rate.cast("decimal(38,20)"), 9).cast("decimal(19,9)")


def convert_balances(balances: DataFrame, rates: DataFrame, amount_col: str, out_col: str) -> DataFrame:
    """Convert ``amount_col`` with each company's rate: round(amount * round(rate, 9), 2)."""
    return balances.join(rates.select("company", "rate"), "company", "left").withColumn(
        out_col, convert(F.col(amount_col), rate9(F.col("rate")))
    )


def currency_resolve(requests: DataFrame, company: DataFrame) -> DataFrame:
    """Requested presentation currency, else the company's default currency.

    ``requests`` has ``name``, ``company`` and ``presentation_currency``; only
    requests naming a known company appear.
    """
    companies = company.select(F.col("name").alias("company"), "default_currency")
    return requests.join(companies, "company").select(
        "name",
        "company",
        F.when(~blank("presentation_currency"), F.col("presentation_currency"))
        .otherwise(F.col("default_currency"))
        .alias("currency"),
    )
