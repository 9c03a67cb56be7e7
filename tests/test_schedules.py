"""Schedule blocks, subtotals, level cuts and masks on a hand-traced statement.

The statement below is one company and one period, already assembled: three
sections with tagged groups, a sibling leaf after a tagged group, an untagged
subgroup inside a block, a tagged group with no leaves of its own, and the
derived rows at the end. Expected figures were traced by hand from the rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerframe.operators import chart as C
from ledgerframe.operators import presentation as P
from ledgerframe.operators import schedules as SC
from ledgerframe.operators import statement as S
from ledgerframe.sources.schemas import ACCOUNT

END = dt.date(2024, 12, 31)
CO = "Test Co"

# row_no, account_name, row_kind, root_type, indent, is_group, schedule, amount, parent
ROWS = [
    (1, "Assets", "account", "Asset", 0, True, None, 1000, None),
    (2, "Current Assets", "account", "Asset", 1, True, None, 1000, "Assets"),
    (3, "Cash", "account", "Asset", 2, True, "SCHED 1", 300, "Current Assets"),
    (4, "Till", "account", "Asset", 3, False, None, 100, "Cash"),
    (5, "Bank", "account", "Asset", 3, False, None, 200, "Cash"),
    (6, "Input Tax", "account", "Asset", 2, False, None, 50, "Current Assets"),
    (7, "Receivables", "account", "Asset", 2, True, "SCHED 2", 400, "Current Assets"),
    (8, "Trade", "account", "Asset", 3, False, None, 150, "Receivables"),
    (9, "Other Receivables", "account", "Asset", 3, True, None, 250, "Receivables"),
    (10, "Advances", "account", "Asset", 4, False, None, 250, "Other Receivables"),
    (11, "Inventories", "account", "Asset", 2, True, "SCHED 10", 250, "Current Assets"),
    (12, "Merchandise", "account", "Asset", 3, False, None, 250, "Inventories"),
    (13, "Total Asset (Debit)", "section_total", "Asset", None, False, None, 1000, None),
    (14, None, "spacer", None, None, None, None, None, None),
    (15, "Liabilities", "account", "Liability", 0, True, None, 400, None),
    (16, "Current Liabilities", "account", "Liability", 1, True, "SCHED 11", 400, "Liabilities"),
    (17, "Payables", "account", "Liability", 2, True, "SCHED 12", 400, "Current Liabilities"),
    (18, "Suppliers", "account", "Liability", 3, False, None, 400, "Payables"),
    (19, "Total Liability (Credit)", "section_total", "Liability", None, False, None, 400, None),
    (20, None, "spacer", None, None, None, None, None, None),
    (21, "Equity", "account", "Equity", 0, True, None, 500, None),
    (22, "Share Capital", "account", "Equity", 1, False, None, 500, "Equity"),
    (23, "Total Equity (Credit)", "section_total", "Equity", None, False, None, 500, None),
    (24, None, "spacer", None, None, None, None, None, None),
    (25, "Provisional Profit / Loss (Credit)", "provisional", None, None, False, None, 100, None),
    (26, "Total (Credit)", "total_credit", None, None, False, None, 1000, None),
]


@pytest.fixture(scope="module")
def account(spark):
    rows = [
        (name, name, None, parent, CO, rt, None, None, 1 if group else 0, "PHP", tag, 0, None, None)
        for _, name, kind, rt, _, group, tag, _, parent in ROWS
        if kind == "account"
    ]
    return spark.createDataFrame(rows, ACCOUNT)


@pytest.fixture(scope="module")
def lines(spark):
    data = [
        (CO, no, kind, rt, name if kind == "account" else None, name, parent, indent, group, END,
         None if amount is None else Decimal(amount))
        for no, name, kind, rt, indent, group, _, amount, parent in ROWS
    ]
    schema = (
        "company string, row_no int, row_kind string, root_type string, account string, account_name string, "
        "parent_account string, indent int, is_group boolean, period_end date, amount decimal(38,9)"
    )
    return spark.createDataFrame(data, schema)


def _subtotals(frame):
    rows = frame.where("row_kind = 'schedule_total'").orderBy("row_no").collect()
    return [None if r["amount"] is None else int(r["amount"]) for r in rows]


def test_sequential_blocks_follow_row_order(lines, account):
    out = SC.schedule_statement(lines, account)
    assert out.count() == 28
    assert _subtotals(out) == [350, 150, 1250, None, 2900]
    headers = [r["schedule"] for r in out.where("row_kind = 'schedule_header'").orderBy("row_no").collect()]
    assert headers == ["SCHED 1", "SCHED 2", "SCHED 10", "SCHED 11", "SCHED 12"]
    row_nos = sorted(r["row_no"] for r in out.collect())
    assert row_nos == list(range(1, 29))


def test_subtotals_count_members_and_keep_empty_blocks(lines, account):
    sub = SC.schedule_subtotals(SC.schedule_blocks(lines, account)).orderBy("block").collect()
    assert [r["members"] for r in sub] == [3, 1, 3, 0, 8]
    assert sub[3]["amount"] is None


def test_subtree_blocks_follow_the_tree(lines, account):
    hierarchy = C.account_hierarchy(account)
    out = SC.subtree_statement(lines, account, hierarchy)
    assert _subtotals(out) == [300, 400, 250, None, 400]
    # The untagged subgroup inside a block is omitted; its leaf is a member of the block.
    names = [r["account_name"] for r in out.orderBy("row_no").collect()]
    assert "Other Receivables" not in names
    assert names.index("Advances") < names.index("Inventories")


def test_root_groups_are_dropped(lines):
    kept = SC.root_group_drop(lines)
    assert sorted(r["row_no"] for r in kept.collect()) == [n for n in range(1, 27) if n not in (1, 15, 21)]


@pytest.mark.parametrize("level,count", [(1, 11), (2, 14), (3, 19), (4, 25), ("All", 26)])
def test_level_cut_keeps_totals_and_derived_rows(lines, level, count):
    assert P.level_filter(lines, level).count() == count


def test_mask_blanks_only_root_rows(lines):
    masked = {r["row_no"]: r["amount"] for r in P.root_amount_mask(lines).collect()}
    assert [n for n, a in masked.items() if a is None] == [1, 14, 15, 20, 21, 24]


def test_rename_changes_two_section_totals(lines):
    renamed = {r["row_no"]: r["new_name"] for r in P.renamed_rows(lines).collect()}
    assert renamed == {13: "Total Current Assets (Debit)", 19: "Total Current Liabilities (Credit)"}


def test_summary_cards(spark, lines):
    totals = lines.where("row_kind = 'section_total'").selectExpr(
        "company", "root_type", "0 as period_idx", "period_end", "amount as total"
    )
    provisional = lines.where("row_kind = 'provisional'").selectExpr("company", "0 as period_idx", "amount")
    company = spark.createDataFrame([(CO, "PHP")], "name string, default_currency string")
    row = P.report_summary(lines.select("company").distinct(), totals, provisional, company, last_idx=0).first()
    assert (row["total_asset"], row["total_liability"], row["total_equity"], row["provisional"]) == (1000, 400, 500, 100)
    assert row["indicator"] == "Green"
    assert row["primitive_summary"] == 1100


def test_unclosed_year_check_rounds_openings(spark):
    openings = spark.createDataFrame(
        [(CO, "Asset", Decimal("300.004")), (CO, "Liability", Decimal("100")), (CO, "Equity", Decimal("160")),
         ("Closed Co", "Asset", Decimal("10")), ("Closed Co", "Equity", Decimal("10"))],
        "company string, root_type string, opening decimal(38,9)",
    )
    out = {r["company"]: (r["unclosed"], r["message"]) for r in S.unclosed_year_check(openings).collect()}
    assert out[CO] == (Decimal("40.00"), "Previous Financial Year is not closed")
    assert out["Closed Co"] == (None, None)
