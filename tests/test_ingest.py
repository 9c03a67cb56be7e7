"""Ingestion keeps one current version of each posting, wherever its versions were dated."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerframe.operators import ledger as G
from ledgerframe.sources.schemas import ACCOUNT, COMPANY, GL_ENTRY


@pytest.fixture(scope="module")
def moved(spark):
    """Postings whose versions change company, year, both or neither; every third version arrives twice."""
    rows = []
    for n in range(120):
        for version in range(1 + n % 3):
            row = {"name": f"P{n}", "modified": dt.datetime(2024, 1, 1 + (version * 7 + n) % 28), "company": f"C{n * version % 2}",
                   "posting_date": dt.date(2022 + (n // 2 * version) % 3, 5, 5), "account": "Cash"}
            rows += [row] * (2 if len(rows) % 3 == 0 else 1)
    return spark.createDataFrame([tuple(r.get(f.name) for f in GL_ENTRY.fields) for r in rows], GL_ENTRY)


@pytest.mark.parametrize("slice_rows", [5, 1000])
def test_versions_in_several_years_leave_one_posting(moved, slice_rows):
    found = G.current_by_year(moved, slice_rows).select(*G.GL_COLUMNS).collect()
    assert sorted(map(str, found)) == sorted(map(str, G.ledger_upsert(moved).collect())) and len(found) == 120


def test_whole_rows_are_shuffled_once_to_their_year(spark, moved):
    split = G.ingest_split(moved, spark.createDataFrame([], ACCOUNT), spark.createDataFrame([], COMPANY))
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1 and "Exchange hashpartitioning(company" in plan
