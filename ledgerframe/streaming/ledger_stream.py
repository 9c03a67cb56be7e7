"""Structured Streaming jobs over the ledger feed.

Every job reads the feed with its declared schema and handles each micro-batch
in ``foreachBatch``. A batch's id is also the number of what it writes, and it
reads only what batches before it wrote. If a job stops after writing but
before Spark commits the batch, the restarted query replays the same batch over
the same state and overwrites the same output, so nothing is lost or applied
twice. The checkpoint location records progress.

* Current state: one row per posting, its newest version, in a bucketed table
  (``sources.buckets``). Late, older versions never win.
* Balances: debit, credit and number of live postings per account, kept for
  each bucket of the state and written again with it.
* Validation: accepted and quarantined raw rows, with reasons.
* Statements: balance sheets restated for the companies a batch touched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerframe.functions.money import money_sum, sub
from ledgerframe.operators.ledger import GL_COLUMNS, current_versions, live, with_reason
from ledgerframe.sources.buckets import deal_by_bucket, generations, matching, read_buckets, with_bucket, write_generation
from ledgerframe.sources.export import STATEMENT_SCHEMA
from ledgerframe.sources.schemas import GL_ENTRY, SUM_MONEY

BALANCES = (
    StructType().add("company", "string").add("account", "string")
    .add("debit", SUM_MONEY).add("credit", SUM_MONEY).add("postings", "long")
)
CHECKED = "name string, modified timestamp_ntz, reason string"


def read_feed(
    spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The ledger feed as a stream of the Parquet files arriving in ``folder``, or at what it matches as a pattern.

    ``file_glob`` restricts the files read (for a folder shared with other
    tables); ``files_per_batch`` caps how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(GL_ENTRY)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_current(spark: SparkSession, state_path: str) -> DataFrame:
    """The current-state table: one row per posting, its newest version."""
    return read_buckets(spark, state_path, GL_ENTRY).select(*GL_COLUMNS)


def merge_batch(batch: DataFrame, state_path: str, epoch: int | None = None) -> list[int]:
    """Merge posting versions into the current-state table; return the buckets written.

    The newest version of each posting stays, whatever the order of arrival.
    ``epoch`` numbers the batches of one stream. Without it, the merge follows
    whatever the table holds.
    """
    spark = batch.sparkSession
    done = generations(spark, state_path)
    if epoch is None:
        epoch = done[-1] + 1 if done else 0
    elif done and done[-1] > epoch:
        raise ValueError(f"{state_path} holds newer merges than batch {epoch}: keep a table and its checkpoint together")
    arrived = with_bucket(batch.select(*GL_COLUMNS))
    sizes = {row["bucket"]: row["count"] for row in arrived.groupBy("bucket").count().collect()}
    touched = list(sizes)
    stored = read_buckets(spark, state_path, GL_ENTRY, before=epoch, buckets=touched)
    for row in stored.groupBy("bucket").count().collect():
        sizes[row["bucket"]] += row["count"]
    dealt = deal_by_bucket(arrived.unionByName(stored), max(sizes.values(), default=0))
    write_generation(current_versions(dealt, "bucket", "slice").drop("slice"), state_path, epoch)
    return touched


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Handle what has arrived, batch by batch, then stop; a later run goes on from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the batches of a stream wrote to ``path``; no rows before the first batch."""
    return spark.read.schema(schema).parquet(path) if matching(spark, path) else spark.createDataFrame([], schema)


def stream_upsert(stream: DataFrame, state_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the current-state ledger at ``state_path`` up to date from the feed."""

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_batch(batch, state_path, epoch)

    return run_batches(stream, handle, checkpoint)


def _sums(rows: DataFrame, *keys: str, postings) -> DataFrame:
    return rows.groupBy(*keys).agg(
        money_sum("debit").alias("debit"), money_sum("credit").alias("credit"), postings.cast("long").alias("postings"))


def stream_balances(stream: DataFrame, state_path: str, balances_path: str, checkpoint: str) -> StreamingQuery:
    """Running debit, credit and balance per (company, account) of the live postings.

    A batch sums the buckets of the state that it changed, so a cancellation
    takes out what its original added.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        touched = merge_batch(batch, state_path, epoch)
        changed = read_buckets(batch.sparkSession, state_path, GL_ENTRY, buckets=touched)
        sums = _sums(live(changed), "bucket", "company", "account", postings=F.count(F.lit(1)))
        # A bucket without live postings still needs a row, to replace its earlier sums.
        empty = changed.select("bucket").distinct().withColumn("postings", F.lit(0).cast("long"))
        write_generation(sums.unionByName(empty, allowMissingColumns=True).hint("rebalance", "bucket"), balances_path, epoch)

    return run_batches(stream, handle, checkpoint)


def read_balances(spark: SparkSession, path: str) -> DataFrame:
    """The latest balances: accounts with at least one live posting."""
    parts = read_buckets(spark, path, BALANCES).where(F.col("postings") > 0)
    return _sums(parts, "company", "account", postings=F.sum("postings")).select(
        "company", "account", "debit", "credit", sub(F.col("debit"), F.col("credit")).alias("balance"), "postings")


def stream_validate(
    stream: DataFrame, account: DataFrame, company: DataFrame, accepted_path: str, quarantine_path: str,
    checkpoint: str,
) -> StreamingQuery:
    """Route each raw row to the accepted table or, with its reason, to quarantine."""

    def handle(batch: DataFrame, epoch: int) -> None:
        checked = with_reason(batch.select(*GL_COLUMNS), account, company)
        accepted, rejected = F.col("reason").isNull(), F.col("reason").isNotNull()
        for rows, path in ((checked.where(accepted), accepted_path), (checked.where(rejected), quarantine_path)):
            rows.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")

    return run_batches(stream, handle, checkpoint)


def read_validation(spark: SparkSession, accepted_path: str, quarantine_path: str) -> DataFrame:
    """One row per distinct raw row (name, modified) with its copies and reason."""
    rows = _read_output(spark, accepted_path, CHECKED).unionByName(_read_output(spark, quarantine_path, CHECKED))
    return rows.groupBy("name", "modified").agg(F.count(F.lit(1)).alias("copies"), F.max("reason").alias("reason"))


def stream_statements(
    stream: DataFrame,
    state_path: str,
    statements_path: str,
    checkpoint: str,
    restate: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Restate the statements of the companies each batch touches.

    ``restate`` turns a current-state ledger into statement lines. A company is
    touched if a posting of it arrives, or if one moves to another company.
    Only the touched companies' parts of the statements table are replaced,
    also where no line is left.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        buckets = merge_batch(batch, state_path, epoch)
        replaced = read_buckets(spark, state_path, GL_ENTRY, before=epoch, buckets=buckets).join(
            batch.select("name"), "name", "left_semi")
        touched = batch.select("company").union(replaced.select("company")).where("company IS NOT NULL").distinct()
        lines = restate(read_current(spark, state_path).join(touched, "company", "left_semi"))
        # A row without a number makes Spark replace the part of a company that has no lines any more.
        whole = lines.join(touched, "company", "left_semi").unionByName(touched, allowMissingColumns=True)
        (
            whole.repartition("company")
            .sortWithinPartitions("company", "row_no", "period_end")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("company")
            .parquet(statements_path)
        )

    return run_batches(stream, handle, checkpoint)


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """The maintained statement lines."""
    return _read_output(spark, path, STATEMENT_SCHEMA).where("row_no IS NOT NULL")
