"""Lazy readers for the ledger tables, always with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.sources import schemas


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table stored as ``{base}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The ledger feed and its master data as lazy DataFrames."""

    gl_entry: DataFrame
    account: DataFrame
    company: DataFrame
    cost_center: DataFrame
    fiscal_year: DataFrame
    currency_exchange: DataFrame
    prepared_report: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base: str) -> "Tables":
        """Open every table under ``base``; nothing is scanned until an action runs."""
        return cls(**{name: read_table(spark, base, name) for name in schemas.TABLES})
