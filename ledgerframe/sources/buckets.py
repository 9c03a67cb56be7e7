"""Tables that a merge rewrites bucket by bucket.

A row's bucket is a hash of its ``name``. Each merge writes the buckets that it
touches, whole, into a folder of its own (``generation=N/bucket=B``), and a
bucket's content is what the newest complete generation holds for it. Readers
so find one row per name without comparing versions, a merge reads and writes
only the buckets it needs, and one that stops halfway leaves the table as it
was. Generations whose buckets were all written again later may be deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

BUCKETS = 64
SLICE_ROWS = 250_000


def with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("name"), F.lit(BUCKETS)).cast("int"))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that ``pattern`` matches, if any."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def _number(path: str, key: str) -> int:
    return int(path.split(f"{key}=")[1].split("/")[0])


def generations(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the generations that were written to their end, in order."""
    return sorted(_number(p, "generation") for p in matching(spark, f"{path}/generation=*/_SUCCESS"))


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, before: int | None = None, buckets: Sequence[int] | None = None
) -> DataFrame:
    """The table's rows and their ``bucket``: all, or those of ``buckets``, as they were ``before`` a generation."""
    complete = {g for g in generations(spark, path) if before is None or g < before}
    newest: dict[int, tuple[int, str]] = {}
    for folder in matching(spark, f"{path}/generation=*/bucket=*"):
        generation, bucket = _number(folder, "generation"), _number(folder, "bucket")
        if generation in complete and (buckets is None or bucket in buckets):
            newest[bucket] = max(newest.get(bucket, (generation, folder)), (generation, folder))
    columns = StructType([*schema.fields, StructField("bucket", IntegerType())])
    if not newest:
        return spark.createDataFrame([], columns)
    read = spark.read.schema(columns).option("basePath", path).parquet(*[folder for _, folder in newest.values()])
    return read.select(*columns.fieldNames())


def deal_by_bucket(rows: DataFrame, most_rows: int) -> DataFrame:
    """Deal rows to tasks by bucket, for a bucket of ``most_rows`` at most.

    All rows with one ``name`` meet in one task. ``slice`` numbers the tasks that share a large bucket.
    """
    slices = 1 + most_rows // SLICE_ROWS
    slice_of = F.pmod(F.hash("name"), F.lit(slices))
    return rows.withColumn("slice", slice_of).repartition(BUCKETS * slices, "bucket", "slice")


def write_generation(rows: DataFrame, path: str, generation: int) -> None:
    """Write whole buckets, whose rows are already together in few tasks."""
    rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/generation={generation}")
