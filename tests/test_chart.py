"""Chart resolution on a small chart with every defect the resolver must report."""

from __future__ import annotations

import pytest

from ledgerframe.operators import chart as C
from ledgerframe.sources.schemas import ACCOUNT

# name, parent, company, root_type, is_group, schedule
CHART = [
    ("A", None, "X", "Asset", 1, ""),
    ("A1", "A", "X", None, 1, "SCHED 1"),
    ("a2", "A", "X", None, 0, "sched 2"),
    ("A11", "A1", "X", None, 0, "SCHED 3"),
    ("A12", "A1", "X", "Liability", 0, None),
    ("L", "", "X", None, 1, "SCHED 99"),
    ("L1", "L", "X", "Liability", 0, ""),
    ("O1", "Gone", "X", "Asset", 1, None),
    ("O2", "O1", "X", None, 0, None),
    ("C1", "C2", "X", "Asset", 1, None),
    ("C2", "C3", "X", "Asset", 1, None),
    ("C3", "C1", "X", "Asset", 1, None),
    ("T1", "C1", "X", "Asset", 0, None),
    ("B", None, "Y", "Equity", 1, None),
    ("A", None, "Z", "Asset", 1, None),
]


@pytest.fixture(scope="module")
def account(spark):
    rows = [(n, n, None, p, c, rt, None, None, g, "PHP", s, 0, None, None) for n, p, c, rt, g, s in CHART]
    # Names must be unique across charts; the second "A" lives in company Z under another name.
    rows[-1] = ("A@Z",) + rows[-1][1:]
    return spark.createDataFrame(rows, ACCOUNT)


def test_validation_reports_every_defect(account):
    out = {r["account"]: r for r in C.chart_load_validate(account).collect()}
    assert out["A11"]["depth"] == 2 and out["A11"]["root_account"] == "A" and out["A11"]["issue"] is None
    assert out["A11"]["root_type"] == "Asset"
    assert out["A12"]["issue"] == "root_type_conflict" and out["A12"]["root_type"] == "Liability"
    assert out["L1"]["issue"] == "no_root_type" and out["L1"]["depth"] == 1
    assert out["O2"]["issue"] == "missing_parent" and out["O2"]["depth"] is None
    assert {out[k]["issue"] for k in ("C1", "C2", "C3", "T1")} == {"cycle"}


def test_hierarchy_positions_are_preorder_by_name(account):
    rows = C.account_hierarchy(account).where("company = 'X'").orderBy("position").collect()
    assert [r["account"] for r in rows] == ["A", "A1", "A11", "A12", "a2", "L", "L1"]
    assert [r["depth"] for r in rows] == [0, 1, 2, 2, 1, 0, 1]


def test_cycle_report(account):
    out = {r["account"]: (r["on_cycle"], r["cycle_size"]) for r in C.account_cycles(account).collect()}
    assert out == {"C1": (True, 3), "C2": (True, 3), "C3": (True, 3), "T1": (False, 3)}


def test_tag_status(account):
    out = {r["account"]: (r["tag_status"], r["schedule"]) for r in C.schedule_tag_clean(account).collect()}
    assert out["A1"] == ("valid", "SCHED 1")
    assert out["a2"] == ("invalid", None)
    assert out["A11"] == ("on_leaf", None)
    assert out["L"] == ("invalid", None)
    assert out["A"] == ("none", None)


def test_company_closure(spark):
    company = spark.createDataFrame(
        [("G", None), ("H", "G"), ("S", "H"), ("L1", "L2"), ("L2", "L1"), ("N", "Nowhere")],
        "name string, parent_company string",
    )
    out = {(r["company"], r["ancestor"]): r["distance"] for r in C.group_company_closure(company).collect()}
    assert out[("S", "G")] == 2 and out[("S", "H")] == 1 and out[("S", "S")] == 0
    assert out[("L1", "L2")] == 1 and ("L1", "L1") in out and len([k for k in out if k[0] == "L1"]) == 2
    assert [k for k in out if k[0] == "N"] == [("N", "N")]
