"""Jobs on a small ledger made up for these tests, with figures worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from ledgerframe.functions.money import convert
from ledgerframe.operators import presentation as P
from ledgerframe.plans import batch, filing, jobs
from ledgerframe.plans import statements as ST
from ledgerframe.sources import schemas
from ledgerframe.sources.tables import Tables

COMPANIES = {"Alpha": "PHP", "Beta": "USD", "Gamma": "EUR"}  # Alpha owns the others; no rate is known for EUR
POSTINGS = [  # company, date, amount, branch, finance book, entered
    ("Alpha", "2022-03-10", 100, "North Branch", None, "2022-03-10"),
    ("Alpha", "2023-05-10", 30, None, "Own", "2024-02-01"),
    ("Beta", "2024-02-15", 10, None, None, "2024-02-15"),
    ("Gamma", "2024-02-15", 7, None, None, "2024-02-15"),
]


def _gl() -> list[dict]:
    rows = []
    for n, (company, day, amount, branch, book, entered) in enumerate(POSTINGS):
        for side, account in (("debit", "Cash"), ("credit", "Capital")):
            rows.append({
                "name": f"{n}-{side}", "company": company, "account": f"{account} - {company}", "posting_date": day,
                "creation": entered, "modified": entered, "docstatus": 1, "is_cancelled": 0, "branch": branch,
                "finance_book": book, "debit": 0, "credit": 0, "voucher_type": "Journal Entry", "voucher_no": str(n)} | {side: amount})
    return rows


def _accounts() -> list[dict]:
    chart = [("Assets", None, "Asset", 1, None), ("Bank", "Assets", "Asset", 1, "SCHED 1"), ("Cash", "Bank", "Asset", 0, None),
             ("Equity", None, "Equity", 1, None), ("Capital", "Equity", "Equity", 0, None)]
    return [
        {"name": f"{name} - {c}", "account_name": name, "parent_account": parent and f"{parent} - {c}", "company": c,
         "root_type": root, "is_group": group, "schedule": tag, "disabled": 0}
        for c in COMPANIES for name, parent, root, group, tag in chart]


def _request(name: str, filters: dict | str, report: str = "Statutory Balance Sheet", status: str = "Queued") -> dict:
    return {"name": name, "report_name": report, "status": status, "filters": filters if isinstance(filters, str) else json.dumps(filters)}


YEARLY = {"filter_based_on": "Fiscal Year", "from_fiscal_year": "2022", "to_fiscal_year": "2024", "periodicity": "Yearly"}
REQUESTS = [
    _request("alpha", YEARLY | {"company": "Alpha", "selected_view": "Growth"}),
    _request("beta", YEARLY | {"company": "Beta", "level": "1"}),
    _request("schedule", YEARLY | {"company": "Alpha"}, "Schedule Balance Sheet"),
    _request("dollars", YEARLY | {"company": "Alpha", "presentation_currency": "USD"}),
    _request("broken", '{"company": '),
    _request("done", YEARLY | {"company": "Alpha"}, status="Completed"),
]
ROWS = {
    "gl_entry": _gl(),
    "account": _accounts(),
    "company": [{"name": c, "default_currency": money, "is_group": int(c == "Alpha"), "parent_company": None if c == "Alpha" else "Alpha",
                 "default_finance_book": "Own"} for c, money in COMPANIES.items()],
    "cost_center": [],
    "fiscal_year": [{"name": str(y), "year_start_date": f"{y}-01-01", "year_end_date": f"{y}-12-31", "disabled": 0, "companies": []}
                    for y in (2022, 2023, 2024)],
    "currency_exchange": [{"name": "r", "date": "2024-06-01", "from_currency": "USD", "to_currency": "PHP", "exchange_rate": 50.0,
                           "for_buying": 1, "for_selling": 1}],
    "prepared_report": REQUESTS,
}


def write_tables(spark, folder: str, tables: dict[str, list[dict]]) -> None:
    for name, rows in tables.items():
        schema = schemas.TABLES[name]
        frame = spark.createDataFrame([(json.dumps(r),) for r in rows], "row string").select(F.from_json("row", schema).alias("r")).select("r.*")
        frame.coalesce(1).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("ledger"))
    write_tables(spark, folder, ROWS)
    return folder


def amounts(lines, account: str, column: str = "amount") -> list[float]:
    return [float(r[column]) for r in lines.where(F.col("account") == account).orderBy("period_end").collect()]


@pytest.mark.parametrize("job, expected", [
    ("balance_sheet", [100, 130, 130]),
    ("statement_export", [100, 130, 130]),
    ("balance_sheet_quarterly", [100] * 5 + [130] * 7),
    ("balance_sheet_date_range", [100, 130, 130]),
    ("balance_sheet_by_branch", [100, 100, 100]),
    ("balance_sheet_movements", [100, 30, 0]),
    ("balance_sheet_own_book_only", [100, 100, 100]),
    ("balance_sheet_usd", [2, 2.6, 2.6]),
])
def test_cash_in_each_kind_of_statement(spark, ledger, job, expected):
    lines = getattr(jobs, job)(spark, ledger)
    assert amounts(lines, "Cash - Alpha") == amounts(lines, "Assets - Alpha") == expected


def test_a_company_without_a_rate_is_reported(spark, ledger):
    options = ST.StatementOptions(from_fiscal_year="2022", to_fiscal_year="2024", presentation_currency="USD")
    sheet = ST.balance_sheet(Tables.read(spark, ledger), options)
    assert {r["company"] for r in sheet.lines.select("company").distinct().collect()} == {"Alpha", "Beta"}
    assert [tuple(r) for r in sheet.messages.collect()] == [("Gamma", "No exchange rate to USD")]
    assert {r["currency"] for r in sheet.summary.collect()} == {r["currency"] for r in sheet.series.collect()} == {"USD"}


def test_unclosed_years_are_reported_and_converted(spark, ledger):
    tables = Tables.read(spark, ledger)
    one_sided = replace(tables, gl_entry=tables.gl_entry.where("name != '0-credit'"))
    options = ST.StatementOptions(from_fiscal_year="2023", to_fiscal_year="2024", detect_unclosed=True, presentation_currency="USD")
    sheet = ST.balance_sheet(one_sided, options)
    unclosed = sheet.lines.where("row_kind = 'unclosed'").select("company", "amount").distinct().collect()
    assert [(r["company"], float(r["amount"])) for r in unclosed] == [("Alpha", 2.0)]
    assert ("Alpha", "Previous Financial Year is not closed") in [tuple(r) for r in sheet.messages.collect()]


def test_monthly_balances(spark, ledger):
    months = jobs.monthly_account_balances(spark, ledger)
    assert months.count() == 72 * 6
    cash = months.where("account = 'Cash - Alpha'").orderBy("month_end").collect()
    assert [float(r["balance"]) for r in cash] == [0] * 38 + [100] * 14 + [130] * 20
    assert cash[0]["month_end"] == dt.date(2019, 1, 31)


def test_more_than_a_thousand_periods(spark, ledger):
    options = ST.StatementOptions(start_date=dt.date(1940, 1, 31), end_date=dt.date(2024, 12, 31), periodicity="Monthly")
    prep = ST.prepare(Tables.read(spark, ledger), options)
    assert len(prep.periods) == 1020
    (cash,) = prep.sums.where("account = 'Cash - Alpha'").collect()
    ends = [p.to_date for p in prep.periods]
    assert [float(x) for x in cash["amounts"]] == [100 * (e >= dt.date(2022, 3, 10)) + 30 * (e >= dt.date(2023, 5, 10)) for e in ends]


def test_conversion_is_exact_at_high_rates(spark):
    cases = [("123456789012345678.123456789", "1.000000001"), ("999999999999.995", "25000.123456789"), ("-0.005", "1"), ("-1234.565", "23456.7")]
    frame = spark.createDataFrame(cases, "a string, r string").select(
        "a", "r", convert(F.col("a").cast("decimal(38,9)"), F.col("r").cast("decimal(19,9)")).alias("got"))
    for row in frame.collect():
        with localcontext(prec=80):
            assert row["got"] == (Decimal(row["a"]) * Decimal(row["r"])).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_period_calendar(spark, ledger):
    rows = jobs.period_calendar(spark, ledger).orderBy("periodicity", "period_idx").collect()
    by_kind = {}
    for r in rows:
        by_kind.setdefault(r["periodicity"], []).append((r["from_date"], r["to_date"], r["year_start_date"].year))
    assert {k: len(v) for k, v in by_kind.items()} == {"Yearly": 3, "Half-Yearly": 6, "Quarterly": 12, "Monthly": 36}
    assert by_kind["Monthly"][13] == (dt.date(2023, 2, 1), dt.date(2023, 2, 28), 2023)
    assert by_kind["Half-Yearly"][-1] == (dt.date(2024, 7, 1), dt.date(2024, 12, 31), 2024)


def test_schedules(spark, ledger, tmp_path):
    tags = {r["account"]: r["schedule"] for r in jobs.schedule_lookup(spark, ledger).where("company = 'Alpha'").collect()}
    assert tags == {"Assets - Alpha": None, "Bank - Alpha": "SCHED 1", "Cash - Alpha": None, "Equity - Alpha": None, "Capital - Alpha": None}
    totals = jobs.schedule_tag_totals(spark, ledger).where("company = 'Alpha'").orderBy("period_end").collect()
    assert [(r["schedule"], float(r["amount"]), r["groups"]) for r in totals] == [("SCHED 1", x, 1) for x in (100, 130, 130)]

    out = str(tmp_path / "schedules")
    jobs.schedule_balance_sheet(spark, ledger, out)
    wide = spark.read.parquet(f"{out}/wide").where("company = 'Alpha'").orderBy("row_no")
    assert wide.columns[0] == "schedule" and wide.columns[-4:] == ["2022", "2023", "2024", "total"]
    # Groups at the root are dropped, so no other group closes the block and it takes every line, totals too.
    lines = [(r["schedule"], r["account_name"], r["total"] if r["total"] is None else float(r["total"])) for r in wide.collect()]
    assert lines == [
        ("SCHED 1", "Bank", None), ("", "Cash", 130), ("", "Total Asset (Debit)", 130), ("", None, None),
        ("", "Capital", 130), ("", "Total Equity (Credit)", 130), ("", None, None), ("", None, 0), ("", "Total (Credit)", 360), ("", "Total", 880)]
    summary = {r["company"]: float(r["total_asset"]) for r in spark.read.parquet(f"{out}/summary").collect()}
    assert summary == {"Alpha": 130, "Beta": 10, "Gamma": 7}


def test_consolidation(spark, ledger):
    (summary,) = jobs.consolidated_summary(spark, ledger).collect()
    assert (summary["company"], summary["members"], summary["total_asset"], summary["provisional"]) == ("Alpha", 3, None, None)
    sheet = jobs.consolidated_balance_sheet(spark, ledger).where("period_end = '2024-12-31'").orderBy("row_no").collect()
    assert [r["account_name"] for r in sheet] == ["Assets", "Bank", "Cash", "Total Asset (Debit)", "Equity", "Capital", "Total Equity (Credit)", None, "Total (Credit)"]
    for row in sheet:
        assert row["consolidated"] == sum(m["amount"] for m in row["members"]) and row["without_rate"] == ["Gamma"]
    assert [(m["company"], float(m["amount"])) for m in sheet[2]["members"]] == [("Alpha", 130), ("Beta", 500)]


def test_late_postings(spark, ledger):
    late = jobs.late_posting_audit(spark, ledger).orderBy("name").collect()
    assert [(r["name"], r["year_end_date"], r["days_late"]) for r in late] == [(n, dt.date(2023, 12, 31), 32) for n in ("1-credit", "1-debit")]


def test_requests_share_plans_and_record_their_status(spark, ledger, tmp_path, monkeypatch):
    currencies = {r["name"]: r["currency"] for r in jobs.currency_resolve(spark, ledger).collect()}
    assert currencies == {"alpha": "PHP", "beta": "USD", "schedule": "PHP", "dollars": "USD", "done": "PHP"}
    plans, options_of = [], batch.statement_options

    def options(shared):
        plans.append(shared["currency"])
        if shared["currency"]:
            raise ValueError("made to fail")
        return options_of(shared)

    monkeypatch.setattr(batch, "statement_options", options)
    out = str(tmp_path / "batch")
    status = {r["name"]: r for r in jobs.report_request_batch(spark, ledger, out).collect()}
    assert sorted(plans, key=str) == [None, "USD"]
    assert {n: r["status"] for n, r in status.items()} == {
        "alpha": "Completed", "beta": "Completed", "schedule": "Completed", "dollars": "Failed", "broken": "Invalid"}
    assert status["broken"]["error"] == "bad_json" and status["dollars"]["error"] == "made to fail"
    assert spark.read.parquet(f"{out}/status").count() == 5
    alpha = spark.read.parquet(status["alpha"]["output"])
    assert amounts(alpha, "Cash - Alpha") == [100, 130, 130]
    assert [r["growth"] for r in alpha.where("account = 'Cash - Alpha'").orderBy("period_end").collect()] == [None, 30.0, 0.0]
    assert {r["indent"] for r in spark.read.parquet(status["beta"]["output"]).collect()} == {0, None}
    assert status["schedule"]["rows"] == spark.read.parquet(status["schedule"]["output"]).count() > 0


def test_pivot_total_of_movements(spark, ledger):
    options = ST.StatementOptions(from_fiscal_year="2022", to_fiscal_year="2024", accumulated=False)
    sheet = ST.balance_sheet(Tables.read(spark, ledger), options)
    (cash,) = P.statement_pivot(sheet.lines, sheet.statement.periods, accumulated=False).where("account = 'Cash - Alpha'").collect()
    assert [float(cash[c]) for c in ("2022", "2023", "2024", "total")] == [100, 30, 0, 130]


def test_schedule_report_counts_unclosed_years_once(spark, tmp_path_factory, ledger):
    folder = str(tmp_path_factory.mktemp("unclosed"))
    early = [r | {"name": f"early-{r['name']}", "posting_date": "2021-05-01"} for r in _gl()[:1]]  # cash without its other side
    write_tables(spark, folder, ROWS | {"gl_entry": _gl() + early})
    report = filing.schedule_report(spark, folder).where("company = 'Alpha'")
    assert report.columns[0] == "schedule" and {r["message"] for r in report.collect()} == {"Previous Financial Year is not closed"}
    by_name = {r["account_name"]: [r[c] if r[c] is None else float(r[c]) for c in ("2022", "2023", "2024", "total")] for r in report.collect()}
    assert by_name["Unclosed Fiscal Years Profit / Loss (Credit)"] == [100, 100, 100, 100]
    # 100 a year of provisional result, all of it unclosed; the total is that before the reduction.
    assert by_name["Provisional Profit / Loss (Credit)"] == [0, 0, 0, 300]


def test_year_end_filing_ties_out(spark, ledger, tmp_path):
    out = str(tmp_path / "filing")
    filed = {r["company"]: r for r in filing.year_end_filing(spark, ledger, out).collect()}
    alpha = filed["Alpha"]
    assert [float(alpha[c]) for c in ("total_asset", "total_liability", "total_equity", "profit", "result_to_date", "difference")] == [130, 0, 130, 0, 0, 0]
    assert alpha["balanced"] and alpha["left_out"] == 0 and alpha["message"] is None and set(filed) == set(COMPANIES)
    for statement in ("balance_sheet", "income_statement", "cash_flow_statement", "changes_in_equity"):
        assert os.path.isdir(f"{out}/{statement}")
