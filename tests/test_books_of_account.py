"""Settlement, voucher numbers, sales and paper books on small ledgers made up for these tests."""

from __future__ import annotations

import datetime as dt
import glob
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerframe.operators import paper_book
from ledgerframe.operators.books import general_ledger_book
from ledgerframe.operators.sales import gross_sales_declaration
from ledgerframe.operators.series import voucher_series_gaps
from ledgerframe.operators.settlement import open_item_settlement

POSTING = """company string, account string, root_type string, party string, voucher_type string, voucher_no string, branch string,
    remarks string, name string, posting_date date, due_date date, debit decimal(21,9), credit decimal(21,9)"""
END = dt.date(2024, 12, 31)


def _postings(spark, rows):
    base = {"company": "Alpha", "account": "Debtors", "voucher_type": "Journal Entry", "debit": Decimal(0), "credit": Decimal(0)}
    names = [field.split()[0] for field in POSTING.replace("\n", " ").split(", ")]
    return spark.createDataFrame([tuple((base | row).get(name) for name in names) for row in rows], POSTING)


@pytest.fixture
def accounts(spark):
    return spark.createDataFrame(
        [("Alpha", "Debtors", "Receivable", "Debtors"), ("Alpha", "Creditors", "Payable", "Creditors"), ("Alpha", "Cash", "Cash", "Cash")],
        "company string, name string, account_type string, account_name string")


def _settled_one_by_one(rows):
    """Pay the first open item with each settlement in turn."""
    parties, out = defaultdict(list), []
    for row in rows:
        owed = row["debit"] - row["credit"]
        if owed and row["posting_date"] <= END:
            parties[row["party"]].append((owed, row))
    for party, entries in parties.items():
        items = [[r["name"], owed] for owed, r in sorted(entries, key=lambda e: (e[1]["due_date"] or e[1]["posting_date"], e[1]["name"])) if owed > 0]
        for owed, row in sorted(entries, key=lambda e: (e[1]["posting_date"], e[1]["name"])):
            left = -owed
            while left > 0 and items:
                paid = min(left, items[0][1])
                out.append((party, items[0][0], row["name"], paid))
                left, items[0][1] = left - paid, items[0][1] - paid
                if not items[0][1]:
                    items.pop(0)
            if left > 0:
                out.append((party, None, row["name"], left))
        out += [(party, name, None, left) for name, left in items]
    return set(out)


def test_settlement_equals_paying_one_item_after_another(spark, accounts):
    chance, rows = random.Random(5), []
    for n in range(3_000):
        party = chance.choice(["Largest"] * 8 + ["Other", "", None])
        day = dt.date(2024, 1, 1) + dt.timedelta(chance.randrange(380))
        amount = Decimal(chance.choice([0, 1, 1, 2, 5, 12.5])).quantize(Decimal("0.01"))
        rows.append({"name": f"P{n}", "party": party, "posting_date": day, "due_date": chance.choice([None, day + dt.timedelta(30)]),
                     "debit": Decimal(0), "credit": Decimal(0)} | {chance.choice(["debit", "credit"]): amount})
    found = open_item_settlement(_postings(spark, rows), accounts, END).collect()
    assert {(r.party, r.item, r.settlement, r.amount) for r in found} == _settled_one_by_one(rows)
    assert len(found) == len(_settled_one_by_one(rows))


def test_settlement_without_postings(spark, accounts):
    assert open_item_settlement(_postings(spark, []), accounts, END).count() == 0


def test_series_gaps_equal_a_plain_scan(spark):
    chance = random.Random(2)
    vouchers = [f"INV-{n}" for n in chance.sample(range(20_000), 9_000)]  # one series over all parts
    vouchers += ["B7", "B007", "B9", "no number", "42", "45", "X" + "9" * 20, "Y\n1", "Y\n3"]
    rows = [(c, "Sales Invoice", v) for v in vouchers for c in (["Alpha", "Beta"] if v.endswith("77") else ["Alpha"])] * 2
    found = voucher_series_gaps(spark.createDataFrame(rows, "company string, voucher_type string, voucher_no string")).collect()

    carried = defaultdict(set)
    for row in set(rows):
        digits = row[2][len(row[2].rstrip("0123456789")):][-18:]
        if digits:
            carried[row[2][:len(row[2]) - len(digits)], int(digits)].add(row)
    expected = [(s, "repeat", n, n, len(v)) for (s, n), v in carried.items() if len(v) > 1]
    numbers = sorted(carried)
    expected += [(s, "gap", a + 1, b - 1, b - a - 1) for (s, a), (t, b) in zip(numbers, numbers[1:]) if s == t and b > a + 1]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert ("B", "gap", 8, 8, 1) in expected and ("B", "repeat", 7, 7, 2) in expected


def test_every_level_of_the_sales_declaration_adds_up(spark):
    chance, rows = random.Random(3), []
    for n in range(200):
        common = {"voucher_type": "Sales Invoice", "voucher_no": f"S{n % 150}", "posting_date": dt.date(2023 + n % 2, 1 + n % 12, 5),
                  "branch": chance.choice(["North", "", None])}
        amount = Decimal(chance.randrange(1, 99))
        rows += [common | {"name": f"{n}a", "root_type": "Income", "account": "Sales", "credit": amount},
                 common | {"name": f"{n}b", "root_type": "Asset", "party": f"C{n % 150 % 7}", "debit": amount}]
    lines = gross_sales_declaration(_postings(spark, rows)).collect()
    sold = sum(r["credit"] for r in rows if r.get("root_type") == "Income")
    levels = defaultdict(Decimal)
    for line in lines:
        levels[line.all_branches, line.all_quarters, line.all_customers] += line.sales
    assert len(levels) == 8 and set(levels.values()) == {sold}
    missing = [line for line in lines if line.branch is None and not line.all_branches and line.all_quarters and line.all_customers]
    assert sum(line.sales for line in missing) == sum(r["credit"] for r in rows if r.get("root_type") == "Income" and r["branch"] is None)
    assert all(line.customer is None for line in lines if line.all_customers)
    assert {line.vouchers for line in lines if line.all_branches and line.all_quarters and line.all_customers} == {75}


def _book(spark, entries):
    return general_ledger_book(_postings(spark, [
        {"name": f"{n:04}", "account": account, "voucher_no": str(n), "posting_date": dt.date(2024, 1, 1 + n % 20), "debit": Decimal(n)}
        for account, count in entries.items() for n in range(count)]))


def test_a_paper_book_carries_balances_and_is_replaced_whole(spark, tmp_path):
    path = str(tmp_path / "book")
    paper_book.write_book(paper_book.book_pages(_book(spark, {"Cash": 81, "Bank": 40, "Änderung": 1})), path)
    pages = paper_book.read_book(spark, path).orderBy("page_no").collect()
    assert [(p.page_no, p.account, p.first_entry, p.last_entry) for p in pages] == [
        (1, "Bank", 1, 40), (2, "Cash", 1, 40), (3, "Cash", 41, 80), (4, "Cash", 81, 81), (5, "Änderung", 1, 1)]
    assert [p.brought_forward for p in pages[1:4]] == [0, pages[1].carried_forward, pages[2].carried_forward]
    assert all(p.carried_forward == p.brought_forward + p.debit - p.credit for p in pages)
    assert all([e.entry_no for e in p.entries] == list(range(p.first_entry, p.last_entry + 1)) for p in pages)

    broken = paper_book.book_pages(_book(spark, {"Cash": 200})).withColumn(
        "account", F.when(F.col("page_no") == 3, F.raise_error(F.lit("a page fails"))).otherwise(F.col("account")))
    with pytest.raises(Exception, match="a page fails"):
        paper_book.write_book(broken, path)
    assert len(glob.glob(f"{path}/generation=*/**/*.parquet", recursive=True)) == len(glob.glob(f"{path}/generation=0/*.parquet"))
    assert paper_book.read_book(spark, path).count() == 5

    paper_book.write_book(paper_book.book_pages(_book(spark, {"Cash": 200})), path)
    assert paper_book.read_book(spark, path).count() == 5 and paper_book.read_book(spark, path).where("account != 'Cash'").count() == 0


def test_the_entries_of_a_book_are_shuffled_once(spark):
    plan = paper_book.book_pages(_book(spark, {"Cash": 81}))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
