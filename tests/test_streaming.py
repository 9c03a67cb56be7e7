"""Streaming jobs give the batch result whatever the batch split, order or restarts."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from compare import diff
from ledgerframe.operators import ledger as G
from ledgerframe.operators import statement as S
from ledgerframe.plans import jobs
from ledgerframe.plans import statements as ST
from ledgerframe.sources import buckets
from ledgerframe.sources.tables import Tables
from ledgerframe.streaming import ledger_stream as LS


@pytest.fixture(scope="module")
def feed(spark, odd):
    """The odd ledger split into four files that arrive newest versions first.

    Files are ordered so later versions of a posting often arrive before older
    ones; each file becomes one micro-batch.
    """
    folder = tempfile.mkdtemp(prefix="ledgerframe-feed-")
    gl = Tables.read(spark, odd).gl_entry
    ranked = gl.withColumn("_part", F.pmod(F.xxhash64("name", "modified"), F.lit(4)))
    for part in (3, 2, 1, 0):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{folder}/part{part}")
        for f in glob.glob(f"{folder}/part{part}/*.parquet"):
            shutil.move(f, f"{folder}/batch-{3 - part}.parquet")
        shutil.rmtree(f"{folder}/part{part}")
    yield folder, gl


def _run_in_two_stages(spark, feed_folder, start_job):
    """Run a stream on the first two files, stop, then restart on all four."""
    staging = tempfile.mkdtemp(prefix="ledgerframe-arrivals-")
    out = tempfile.mkdtemp(prefix="ledgerframe-out-")
    for i in (0, 1):
        shutil.copy(f"{feed_folder}/batch-{i}.parquet", f"{staging}/batch-{i}.parquet")
    start_job(LS.read_feed(spark, staging, files_per_batch=1), out)
    for i in (2, 3):
        shutil.copy(f"{feed_folder}/batch-{i}.parquet", f"{staging}/batch-{i}.parquet")
    start_job(LS.read_feed(spark, staging, files_per_batch=1), out)
    return out


def test_stream_upsert_equals_batch_upsert(spark, feed):
    folder, gl = feed

    def start(stream, out):
        LS.stream_upsert(stream, f"{out}/state", f"{out}/checkpoint")

    out = _run_in_two_stages(spark, folder, start)
    streamed = LS.read_current(spark, f"{out}/state")
    expected = G.ledger_upsert(gl)
    assert diff([tuple(r) for r in streamed.collect()], [tuple(r) for r in expected.collect()]) == ""


def test_stream_balances_equal_live_totals(spark, feed):
    folder, gl = feed

    def start(stream, out):
        LS.stream_balances(stream, f"{out}/state", f"{out}/balances", f"{out}/checkpoint")

    out = _run_in_two_stages(spark, folder, start)
    streamed = LS.read_balances(spark, f"{out}/balances")
    expected = (
        G.live_postings(gl)
        .groupBy("company", "account")
        .agg(
            F.sum("debit").cast("decimal(38,9)").alias("debit"),
            F.sum("credit").cast("decimal(38,9)").alias("credit"),
            (F.sum("debit") - F.sum("credit")).cast("decimal(38,9)").alias("balance"),
            F.count(F.lit(1)).alias("postings"),
        )
    )
    assert diff([tuple(r) for r in streamed.collect()], [tuple(r) for r in expected.collect()]) == ""


def _stored(spark, state):
    """What the table holds: its newest rows as they are stored, without picking versions."""
    return sorted((tuple(r) for r in LS.read_current(spark, state).collect()), key=str)


def test_merges_add_to_the_table_in_any_order(spark, feed):
    folder, gl = feed
    first, second = (spark.read.parquet(f"{folder}/batch-{i}.parquet") for i in (0, 1))
    expected = sorted((tuple(r) for r in G.current_versions(first.unionByName(second)).select(*G.GL_COLUMNS).collect()), key=str)
    for order in ((first, second), (second, first)):
        state = tempfile.mkdtemp(prefix="ledgerframe-merge-")
        for batch in order:
            LS.merge_batch(batch, state)
        assert _stored(spark, state) == expected
        LS.merge_batch(order[0], state)  # a replay
        assert _stored(spark, state) == expected


def test_a_merge_shuffles_its_rows_once(spark, feed, monkeypatch):
    _, gl = feed
    monkeypatch.setattr(buckets, "SLICE_ROWS", 10)
    merged = G.current_versions(buckets.deal_by_bucket(buckets.with_bucket(gl), 25), "bucket", "slice").select(*G.GL_COLUMNS)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert diff([tuple(r) for r in merged.collect()], [tuple(r) for r in G.ledger_upsert(gl).collect()]) == ""


def test_a_table_with_another_history_is_refused(spark, feed):
    folder, _ = feed
    state = tempfile.mkdtemp(prefix="ledgerframe-merge-")
    for _ in range(2):
        LS.merge_batch(spark.read.parquet(f"{folder}/batch-0.parquet"), state)
    with pytest.raises(ValueError, match="newer merges"):
        LS.merge_batch(spark.read.parquet(f"{folder}/batch-1.parquet"), state, epoch=0)


def test_statements_follow_cancellations_of_a_whole_company(spark, odd, feed):
    folder, gl = feed
    tables = Tables.read(spark, odd)
    company = "Amihan Textiles Corp."
    later = F.col("modified") + F.expr("INTERVAL 9 YEARS")
    cancelled = G.live_postings(gl).where(F.col("company") == company).select(
        *[c for c in gl.columns if c not in ("modified", "is_cancelled", "docstatus")], later.alias("modified"),
        F.lit(1).alias("is_cancelled"), F.lit(2).alias("docstatus")).select(*gl.columns)
    arrivals = tempfile.mkdtemp(prefix="ledgerframe-arrivals-")
    out = tempfile.mkdtemp(prefix="ledgerframe-out-")
    chart = ST.resolve_chart(tables)

    def statement(ledger):
        prep = ST.prepare(replace(tables, gl_entry=ledger), jobs.STANDARD, chart, postings_are_live=True)
        return ST.core_statement(prep).lines.select(*S.LINE_COLUMNS)

    def run():
        stream = LS.read_feed(spark, arrivals, files_per_batch=2)
        LS.stream_statements(stream, f"{out}/state", f"{out}/lines", f"{out}/checkpoint", lambda state: statement(G.live(state)))
        return LS.read_statements(spark, f"{out}/lines").select(*S.LINE_COLUMNS)

    for i in range(4):
        shutil.copy(f"{folder}/batch-{i}.parquet", f"{arrivals}/batch-{i}.parquet")
    assert run().where(F.col("company") == company).count() > 0
    cancelled.coalesce(1).write.parquet(f"{out}/cancelled")
    for i, file in enumerate(glob.glob(f"{out}/cancelled/*.parquet")):
        shutil.copy(file, f"{arrivals}/cancelled-{i}.parquet")
    lines = run()
    assert lines.where(F.col("company") == company).count() == 0
    expected = statement(G.live_postings(gl.unionByName(cancelled)))
    assert diff([tuple(r) for r in lines.collect()], [tuple(r) for r in expected.collect()]) == ""


@pytest.fixture(scope="module")
def in_files(spark, small):
    """The small tables, with the ledger as a folder of several files."""
    folder = tempfile.mkdtemp(prefix="ledgerframe-files-")
    for name in os.listdir(small):
        if name != "gl_entry.parquet":
            os.symlink(f"{small}/{name}", f"{folder}/{name}")
    Tables.read(spark, small).gl_entry.repartition(3).write.parquet(f"{folder}/gl_entry.parquet")
    return folder


@pytest.mark.parametrize("streamed, batch", [
    ("ledger_stream_validate", "ledger_validate"),
    ("balance_sheet_stream_refresh", "balance_sheet"),
])
def test_a_ledger_of_several_files_is_streamed_whole(spark, small, in_files, streamed, batch):
    found = getattr(jobs, streamed)(spark, in_files)
    expected = getattr(jobs, batch)(spark, small).select(found.columns)
    assert expected.count() > 0
    assert diff([tuple(r) for r in found.collect()], [tuple(r) for r in expected.collect()]) == ""


@pytest.mark.parametrize("streamed", ["ledger_stream_validate", "balance_sheet_stream_refresh"])
def test_a_ledger_without_files_yet_gives_no_rows(spark, small, tmp_path, streamed):
    for name in os.listdir(small):
        if name != "gl_entry.parquet":
            os.symlink(f"{small}/{name}", tmp_path / name)
    (tmp_path / "gl_entry.parquet").mkdir()
    assert getattr(jobs, streamed)(spark, str(tmp_path)).collect() == []
