"""Every job with reference SQL returns exactly what DuckDB computes from that SQL."""

from __future__ import annotations

import pytest

from compare import diff, duck
from ledgerframe.plans import analysis, filing, jobs
from ledgerframe.plans.reference_sql import available, reference_sql


def _job(name: str):
    return next(getattr(module, name) for module in (jobs, filing, analysis) if hasattr(module, name))


@pytest.mark.parametrize("job", available())
def test_job_matches_reference_sql_on_odd_tables(spark, odd, job):
    expected = duck(odd).execute(reference_sql(job)).fetchall()
    actual = [tuple(r) for r in _job(job)(spark, odd).collect()]
    assert diff(actual, expected) == ""


@pytest.mark.parametrize("job", ["balance_sheet", "ledger_scan", "trial_balance"])
def test_job_matches_reference_sql_on_small_tables(spark, small, job):
    expected = duck(small).execute(reference_sql(job)).fetchall()
    actual = [tuple(r) for r in getattr(jobs, job)(spark, small).collect()]
    assert diff(actual, expected) == ""
