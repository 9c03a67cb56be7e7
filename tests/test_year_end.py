"""Restated comparatives, closing entries, tax returns, odd vouchers and projections on ledgers made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerframe.operators.closing import closing_entries, vat_returns
from ledgerframe.operators.projection import monthly_profit, profit_projection
from ledgerframe.operators.unusual import unusual_vouchers
from ledgerframe.plans import analysis, filing
from test_small_ledger import write_tables

END = dt.date(2024, 12, 31)
POSTING = "company string, account string, root_type string, voucher_type string, voucher_no string, posting_date date, debit decimal(21,9), credit decimal(21,9)"
CHART = [("Assets", None, "Asset", 1), ("Cash", "Assets", "Asset", 0), ("Stock", "Assets", "Asset", 0),
         ("Equity", None, "Equity", 1), ("Capital", "Equity", "Equity", 0)]


def _version(name: str, account: str, debit: int, modified: str, **other) -> dict:
    return {"name": name, "company": "Alpha", "account": account, "posting_date": "2023-06-30", "creation": modified, "modified": modified,
            "docstatus": 1, "is_cancelled": 0, "debit": debit, "credit": 0} | other


VERSIONS = [
    _version("same", "Cash", 100, "2023-07-01"),
    _version("late", "Cash", 7, "2024-03-01"),
    _version("edited", "Cash", 20, "2023-07-01"), _version("edited", "Cash", 25, "2024-02-01"),
    _version("moved", "Cash", 3, "2023-07-01"), _version("moved", "Stock", 3, "2024-05-01"),
    _version("cancelled", "Stock", 50, "2024-01-31T23:59:59"), _version("cancelled", "Stock", 50, "2024-06-01", is_cancelled=1, docstatus=2),
    _version("next year", "Cash", 1000, "2024-01-10", posting_date="2024-01-05"),
    _version("unknown account", "Nowhere", 1000, "2024-03-10"),
]


@pytest.fixture
def restated(spark, tmp_path):
    def run(versions, name):
        write_tables(spark, f"{tmp_path}/{name}", {
            "gl_entry": versions,
            "account": [{"name": n, "account_name": n, "parent_account": p, "company": "Alpha", "root_type": r, "is_group": g, "disabled": 0} for n, p, r, g in CHART],
            "company": [{"name": "Alpha", "default_currency": "PHP", "is_group": 0}],
            "cost_center": [], "fiscal_year": [], "currency_exchange": [], "prepared_report": []})
        return filing.restated_comparatives(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}-out").collect()
    return run


def test_restated_figures_add_up_and_name_their_postings(spark, restated, tmp_path):
    lines = restated(VERSIONS, "once")
    figures = {r.account or r.row_kind: tuple(None if x is None else int(x) for x in r[7:]) for r in lines}
    assert figures == {
        "Assets": (173, 10, -53, 5, 135), "Cash": (123, 7, -3, 5, 132), "Stock": (50, 3, -50, 0, 3),
        "section_total": (173, 10, -53, 5, 135), "spacer": (None,) * 5, "provisional": (173, 10, -53, 5, 135), "total_credit": (173, 10, -53, 5, 135)}
    written = spark.read.parquet(f"{tmp_path}/once-out/differences").collect()
    assert {(r.name, r.account, r.old_amount, r.new_amount) for r in written} == {
        ("late", "Cash", None, 7), ("edited", "Cash", 20, 25), ("moved", "Cash", 3, None), ("moved", "Stock", None, 3), ("cancelled", "Stock", 50, None)}


def test_restated_figures_ignore_order_and_repeated_deliveries(restated):
    assert restated(VERSIONS, "once") == restated(VERSIONS[::-1] + VERSIONS, "twice")


def _postings(spark, rows):
    return spark.createDataFrame(
        [(c, a, r, "Journal Entry", v, dt.date.fromisoformat(d), Decimal(max(net, 0)), Decimal(max(-net, 0))) for c, a, r, v, d, net in rows], POSTING)


def test_a_closed_year_has_nothing_left_to_close(spark):
    postings = _postings(spark, [
        ("Alpha", "Sales", "Income", "1", "2023-02-01", -100), ("Alpha", "Rent", "Expense", "2", "2023-03-01", 30),
        ("Alpha", "Rent", "Expense", "3", "2024-03-01", 40), ("Alpha", "Fees", "Income", "4", "2024-03-01", -40),
        ("Alpha", "Fees", "Income", "5", "2025-03-01", -9), ("Alpha", "Cash", "Asset", "6", "2023-03-01", 70),
        ("Beta", "Sales", "Income", "7", "2023-02-01", -5), ("Beta", "Sales", "Income", "8", "2010-02-01", -5)])
    hierarchy = spark.createDataFrame(
        [("Alpha", "Earnings 2", "Equity", False), ("Alpha", "Earnings 1", "Equity", False), ("Alpha", "Earnings 0", "Equity", True)],
        "company string, account string, root_type string, is_group boolean")
    account = hierarchy.select("company", F.col("account").alias("name"), F.lit("Retained Earnings").alias("account_name"))
    years = spark.createDataFrame(
        [([], 0, str(y), dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in (2023, 2024, 2025)],
        "companies array<string>, disabled int, name string, year_start_date date, year_end_date date")
    entries = closing_entries(postings, hierarchy, account, years, END)
    assert {(r.company, r.fiscal_year, r.row_kind, r.account, int(r.debit), int(r.credit)) for r in entries.collect()} == {
        ("Alpha", "2023", "close", "Sales", 100, 0), ("Alpha", "2023", "close", "Rent", 0, 30), ("Alpha", "2023", "result", "Earnings 1", 0, 70),
        ("Alpha", "2024", "close", "Fees", 40, 0), ("Alpha", "2024", "close", "Rent", 0, 40), ("Alpha", "2024", "result", "Earnings 1", 0, 0),
        ("Beta", "2023", "close", "Sales", 5, 0), ("Beta", "2023", "result", None, 0, 5)}
    types = postings.select("company", "account", "root_type").distinct()
    posted = entries.join(types, ["company", "account"], "left").withColumns({"voucher_type": F.lit("Journal Entry"), "voucher_no": F.lit("closing")})
    assert closing_entries(postings.unionByName(posted.select(postings.columns)), hierarchy, account, years, END).isEmpty()


def test_excess_input_tax_is_carried_forward(spark):
    rows = [("Alpha", "In", "Asset", "1", "2024-01-05", 10), ("Alpha", "Out", "Liability", "2", "2024-04-05", -4), ("Alpha", "Out", "Liability", "3", "2024-10-01", -9)]
    account = spark.createDataFrame([("Alpha", "In", "Input VAT"), ("Alpha", "Out", "Output VAT")], "company string, name string, account_name string")
    found = vat_returns(_postings(spark, rows), account, END).orderBy("quarter_end").collect()
    assert [(r.quarter_end.month, *(int(x) for x in r[2:])) for r in found] == [(3, 0, 10, 0, 0, 10), (6, 4, 0, 10, 0, 6), (9, 0, 0, 6, 0, 6), (12, 9, 0, 6, 3, 0)]


def test_planted_odd_voucher_ranks_first(spark):
    usual = [(a, str(n)) for n in range(40) for a in (("Sales", "Cash") if n % 2 else ("Rent", "Bank"))]
    rows = [*usual, ("Sales", "odd"), ("Bank", "odd"), ("Sales", "odd"), ("Cash", "single")]
    found = unusual_vouchers(_postings(spark, [("Alpha", a, "Asset", v, "2024-01-01", 1) for a, v in rows])).collect()
    first = min(found, key=lambda r: r["rank"])
    assert (first.voucher_no, first.account_a, first.account_b, first.together) == ("odd", "Bank", "Sales", 1)
    assert first.lift == pytest.approx(42 / (21 * 21))
    assert sorted(r["rank"] for r in found) == [1] + [2] * 20 + [22] * 20  # Cash also stands alone once, so Rent and Bank meet more often


def _seasonal(spark, changed: int = 0):
    months = [dt.date(y, m, 9) for y in range(2020, 2025) for m in range(1, 13)]
    rows = [("Seasonal", "Sales", "Income", "1", str(d), -(1000 if d.month == 12 else 100) - changed * (d.year == 2024)) for d in months]
    rows += [("Erratic", "Sales", "Income", "1", str(d), -(d.year * 7919 + d.month * 104729) % 1000 + 1) for d in months]
    rows += [("New", "Sales", "Income", "1", "2024-01-01", -5), ("Young", "Sales", "Income", "1", "2023-12-01", -5)]
    return {(r.company, r.month): r for r in profit_projection(monthly_profit(_postings(spark, rows)), 2025).collect()}


def test_projection_learns_seasons_from_earlier_years_only(spark):
    found = _seasonal(spark)
    assert {company for company, _ in found} == {"Seasonal", "Erratic", "Young"} and len(found) == 72
    december, june = found["Seasonal", dt.date(2025, 12, 1)], found["Seasonal", dt.date(2025, 6, 1)]
    assert december.expected > 700 and june.expected < 130 and december.actual is None and december.last_year == 1000
    assert found["Young", dt.date(2024, 6, 1)].expected == 5
    changed = _seasonal(spark, changed=500)
    assert all(row.expected == changed[key].expected for key, row in found.items() if key[1].year == 2024)
    assert changed["Seasonal", dt.date(2025, 6, 1)].expected != june.expected


def test_projection_beats_last_years_figures(spark, small):
    rows = [r for r in analysis.profit_projection(spark, small).collect() if r.actual is not None]
    assert sum(abs(r.expected - float(r.actual)) for r in rows) < sum(abs(float(r.last_year - r.actual)) for r in rows)
