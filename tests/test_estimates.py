"""Approximate statistics, tag suggestions and request parsing, checked against exact answers."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from ledgerframe.operators import audits as A
from ledgerframe.operators import chart as C
from ledgerframe.operators import ledger as G
from ledgerframe.operators import tag_suggest as TS
from ledgerframe.sources import requests as R
from ledgerframe.sources.schemas import PREPARED_REPORT
from ledgerframe.sources.tables import Tables


def test_voucher_estimates_within_five_percent(spark, odd):
    gl = Tables.read(spark, odd).gl_entry
    est = A.approx_voucher_counts(gl)
    exact = (
        G.live_postings(gl)
        .groupBy("company", F.year("posting_date").cast("int").alias("posting_year"))
        .agg(F.countDistinct("voucher_type", "voucher_no").alias("exact"))
    )
    joined = est.join(exact, ["company", "posting_year"], "full").collect()
    assert joined and all(r["exact"] and abs(r["vouchers_estimate"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)


def test_quantiles_within_rank_tolerance(spark, odd):
    gl = Tables.read(spark, odd).gl_entry
    live = G.live_postings(gl).select("voucher_type", F.abs(F.col("debit") - F.col("credit")).cast("double").alias("x"))
    by_type = {}
    for r in live.collect():
        by_type.setdefault(r["voucher_type"], []).append(r["x"])
    for r in A.posting_amount_quantiles(gl).collect():
        values = sorted(by_type[r["voucher_type"]])
        assert r["postings"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            share = sum(1 for x in values if x <= v) / len(values)
            exact = values[math.ceil(q * len(values)) - 1]
            assert abs(share - q) <= 0.01 or abs(v - exact) <= 0.05 * exact


def test_tag_suggestions_on_held_out_labels(spark, small):
    account = Tables.read(spark, small).account
    labels = TS.labelled_groups(account)
    held_out = F.pmod(F.xxhash64("account"), F.lit(5)) == 0
    hidden = labels.where(held_out).select(F.col("account").alias("name"), F.lit(True).alias("_hidden"), "label")
    # Retrain as if the held-out tags had never been stored.
    blinded = account.join(hidden.select("name", "_hidden"), "name", "left").withColumn(
        "schedule", F.when(F.col("_hidden"), F.lit(None)).otherwise(F.col("schedule"))
    ).drop("_hidden")
    hierarchy = C.account_hierarchy(blinded)
    got = (
        TS.schedule_tag_suggest(blinded, hierarchy)
        .join(hidden.withColumnRenamed("name", "account"), "account")
        .collect()
    )
    assert got
    hits = sum(1 for r in got if r["suggested"] == r["label"])
    assert hits / len(got) >= 0.8


def test_suggestions_cover_every_candidate(spark, small):
    account = Tables.read(spark, small).account
    hierarchy = C.account_hierarchy(account)
    out = TS.schedule_tag_suggest(account, hierarchy)
    assert out.count() == TS.candidates(account, hierarchy).count()
    assert out.where("confidence < 0 or confidence > 1").count() == 0


def test_request_parsing_flags_first_defect(spark, small):
    t = Tables.read(spark, small)
    known = t.company.first()["name"]

    def req(name, report, filters):
        text = filters if isinstance(filters, str) else json.dumps(filters)
        return (name, report, "Queued", text, "tester", None, None, None)

    base = {"company": known, "filter_based_on": "Fiscal Year", "from_fiscal_year": "2022", "to_fiscal_year": "2023",
            "periodicity": "Yearly"}
    # Made-up queue entries, one per defect.
    rows = [
        req("ok", "Statutory Balance Sheet", base),
        req("json", "Statutory Balance Sheet", '{"company": "x"'),
        req("array", "Statutory Balance Sheet", "[1, 2]"),
        req("company", "Statutory Balance Sheet", {**base, "company": "Nobody"}),
        req("range", "Statutory Balance Sheet", {**base, "from_fiscal_year": "2024"}),
        req("dates", "Statutory Balance Sheet", {**base, "filter_based_on": "Date Range", "period_start_date": "2024-13-01",
                                                  "period_end_date": "2024-12-31"}),
        req("period", "Statutory Balance Sheet", {**base, "periodicity": "Weekly"}),
        req("level", "Statutory Balance Sheet", {**base, "level": 5}),
        req("currency", "Statutory Balance Sheet", {**base, "presentation_currency": "php"}),
        req("dimension", "Schedule Balance Sheet", {**base, "cost_center": ["Main"]}),
        req("checks", "Schedule Balance Sheet", {**base, "accumulated_values": "0", "level": "9"}),
    ]
    queue = spark.createDataFrame(rows, PREPARED_REPORT)
    out = {r["name"]: r for r in R.parse_requests(queue, t.company, t.fiscal_year).collect()}
    assert out["ok"]["valid"] and out["ok"]["level"] == "All" and out["ok"]["accumulated_values"] is True
    assert out["json"]["error"] == "bad_json" and out["json"]["company"] is None
    assert out["array"]["error"] == "bad_json"
    assert out["company"]["error"] == "unknown_company"
    assert out["range"]["error"] == "bad_range"
    assert out["dates"]["error"] == "bad_range"
    assert out["period"]["error"] == "bad_periodicity"
    assert out["level"]["error"] == "bad_level"
    assert out["currency"]["error"] == "bad_currency"
    assert out["dimension"]["error"] == "dimension_not_allowed"
    assert out["checks"]["valid"] and out["checks"]["accumulated_values"] is False and out["checks"]["level"] is None
