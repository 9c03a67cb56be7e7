"""Readings of sales registers, kept from a stream of events.

An X reading shows a register's day so far at the end of each hour with sales,
a Z reading the whole day. Both show the grand total, which never starts anew.
Each micro-batch adds its sales per register and hour to a table; readings are
worked out from those sums, so a late sale corrects every reading after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerframe.sources.schemas import EVENTS
from ledgerframe.streaming.ledger_stream import run_batches

HOURS = "register long, day date, hour int, sales long, total decimal(38,9), beyond double"


def read_events(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The events as a stream of the Parquet files at ``path``: a folder, or a pattern for files or folders."""
    reader = spark.readStream.schema(EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_sales(events: DataFrame, hours_path: str, checkpoint: str) -> StreamingQuery:
    """Add the sales among ``events`` to the hourly sums at ``hours_path``.

    Purchases with a time, a user (the register) and a finite value are sales.
    The stream's state remembers every sale, because equal rows count once
    however late they come; keep it in RocksDB where it outgrows memory. Amounts
    are summed as decimals, in which no order of arrival changes the last digit.
    """
    value = F.col("value")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    sales = events.where((F.col("event_type") == "purchase") & F.col("ts").isNotNull() & F.col("user_id").isNotNull() & finite)
    amount = value.try_cast("decimal(29,9)")

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.groupBy(F.col("user_id").alias("register"), F.to_date("ts").alias("day"), F.hour("ts").alias("hour")).agg(
            F.count(F.lit(1)).alias("sales"), F.sum(amount).cast("decimal(38,9)").alias("total"),
            F.sum(F.when(amount.isNull(), value)).alias("beyond"),  # amounts too large for the decimal
        ).write.mode("overwrite").parquet(f"{hours_path}/epoch={epoch}")

    return run_batches(sales.dropDuplicates(), handle, checkpoint)


def read_readings(spark: SparkSession, hours_path: str) -> DataFrame:
    """X and Z readings of every register over all sales so far."""
    hours = spark.read.schema(HOURS).parquet(hours_path).groupBy("register", "day", "hour").agg(
        F.sum("sales").alias("sales"), F.sum("total").cast("decimal(38,9)").alias("total"), F.sum("beyond").alias("beyond"))
    register, day = Window.partitionBy("register").orderBy("day", "hour"), Window.partitionBy("register", "day").orderBy("hour")
    so_far = lambda window: (
        F.coalesce(F.sum("total").over(window).cast("double"), F.lit(0.0)) + F.coalesce(F.sum("beyond").over(window), F.lit(0.0)))
    midnight = F.col("day").cast("timestamp_ntz")
    seen = hours.select(
        "register", F.sum("sales").over(day).alias("sales"), so_far(day).alias("total"), so_far(register).alias("grand_total"),
        (midnight + F.make_dt_interval(F.lit(0), F.col("hour") + 1)).alias("_hour_end"),
        (midnight + F.make_dt_interval(F.lit(1))).alias("_day_end"),
        F.dense_rank().over(Window.partitionBy("register").orderBy("day")).cast("long").alias("_day_no"),
        F.lead("hour").over(day).isNull().alias("_closes"))
    x = F.struct(F.lit("X").alias("reading_type"), F.col("_hour_end").alias("reading_at"), F.lit(None).cast("long").alias("z_no"))
    z = F.struct(F.lit("Z").alias("reading_type"), F.col("_day_end").alias("reading_at"), F.col("_day_no").alias("z_no"))
    return seen.select("register", F.inline(F.when(F.col("_closes"), F.array(x, z)).otherwise(F.array(x))), "sales", "total", "grand_total")
