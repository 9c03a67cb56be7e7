"""Completeness of voucher numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.operators.ordered import in_parts, look_back

LAST_DIGITS = r"[0-9]{1,18}\z"


def voucher_series_gaps(gl: DataFrame) -> DataFrame:
    """Runs of numbers that no voucher of a series carries, and numbers that several carry.

    A voucher's number is the digits at its end, at most 18, and its series is
    what stands before them. Vouchers differ in company, type or full number.
    Cancelled vouchers keep their number; vouchers without one are left out.
    """
    digits = F.regexp_extract("voucher_no", LAST_DIGITS, 0)
    series = F.expr("substring(voucher_no, 1, length(voucher_no) - length(_digits))")
    numbers = (
        gl.select("company", "voucher_type", "voucher_no").distinct().withColumn("_digits", digits).where("_digits != ''")
        .groupBy(series.alias("series"), F.col("_digits").cast("long").alias("number")).agg(F.count(F.lit(1)).alias("vouchers"))
    )
    seen = look_back(in_parts(numbers, "series", "number"), ["series"], ["number"], ["number"])
    number, before = F.col("number"), F.col("before_number")
    finding = lambda kind, first, last, count: F.struct(
        F.lit(kind).alias("kind"), first.alias("first_no"), last.alias("last_no"), count.alias("count"))
    gap = F.when(number > before + 1, finding("gap", before + 1, number - 1, number - before - 1))
    repeat = F.when(F.col("vouchers") > 1, finding("repeat", number, number, F.col("vouchers")))
    return seen.select("series", F.inline(F.array_compact(F.array(gap, repeat))))
