"""Statement delivery: one output folder per company, rows in statement order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.sources.schemas import SUM_MONEY

STATEMENT_SCHEMA = (
    "row_no int, row_kind string, root_type string, account string, account_name string, "
    f"parent_account string, indent int, is_group boolean, period_end date, amount {SUM_MONEY.simpleString()}, "
    "company string"
)


def write_statement(lines: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write statement lines partitioned by company, ordered by row and period.

    Lines are hash-partitioned by company so each company's folder is written by
    one task, then sorted within partitions; re-running replaces the output.
    """
    order = [c for c in ("company", "row_no", "period_end") if c in lines.columns]
    (
        lines.repartition("company")
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .partitionBy("company")
        .format(fmt)
        .option("header", "true")
        .save(path)
    )


def read_statement(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read written statement lines back with their declared schema."""
    return spark.read.schema(STATEMENT_SCHEMA).format(fmt).option("header", "true").load(path)
