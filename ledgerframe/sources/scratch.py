"""The shared folder where jobs write output and staged intermediate results.

The session names that folder in ``spark.checkpoint.dir``; every machine of the
cluster must reach it. A session that runs on one machine only may leave the
setting out and then uses a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession


@cache
def _own_folder(application: str) -> str:
    return tempfile.mkdtemp(prefix=f"ledgerframe-{application}-")


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder; an error on a cluster that names none."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    context = spark.sparkContext
    if context.master.startswith("local") and not context.master.startswith("local-cluster"):
        return _own_folder(context.applicationId)
    raise ValueError("name a folder that every machine reaches in spark.checkpoint.dir: this job writes files there")


def output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for the output of one run of ``job``."""
    return f"{shared_folder(spark)}/ledgerframe/{job}/{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return a scan of it.

    Later plans start from a flat scan whose size Spark knows, and the rows
    outlive the executors that made them, with the numbers they were given. The
    files go when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/ledgerframe/staged/{uuid.uuid4().hex}"
    df.write.parquet(path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)
