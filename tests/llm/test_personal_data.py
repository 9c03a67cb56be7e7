"""Certain spans against plain patterns. All personal data here is made up for the test."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from llm.rows import documents, no_documents, texts
from ledgerframe.llm.personal_data import KINDS, as_text, find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SAMPLES = [
    "write to a.b%c@mail.example.com_x@y.org, a@b@c.d.e and @no.one or x@nodot", "1.2.3.4.5.6.7.8 and 256.1.1.1 999.1.2.3.4 007.0.0.255",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 5500000000000004 5500000000000004", "call +1 (555) 010-9999 or +49.30.1234567-, +12 34, tel 555-010-1234",
    "É 4111111111111111 größer +44 20 7946 0958 x@y.de 10.0.0.1 \U0001f600 a@b.co", "mail jane.doe [at] example [dot] com today", "+" * 50 + "1" * 20_000, "a@" * 5_000,
]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def plain(text: str | None) -> list[tuple[int, int, int]]:
    return sorted((m.start(), i, m.end()) for i, kind in enumerate(KINDS) for m in re.finditer(PATTERNS[kind], text or "") if valid(kind, m.group()))


def check(spark, values: list[str | None]) -> None:
    docs = spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(rows) == len(values)
    for i, text in enumerate(values):
        assert [tuple(s) for s in rows[i].certain] == plain(text)
        assert set(rows[i].certain) <= set(rows[i].spans) and rows[i].spans == sorted(rows[i].spans)


def test_certain_spans_equal_plain_patterns(spark):
    check(spark, [*SAMPLES, *texts()])


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet="ab.@+-_ ()0123456789é\n", max_size=60), min_size=150, max_size=250))
def test_certain_spans_of_random_texts(spark, values):
    check(spark, values)


def test_the_classifier_adds_spans_that_the_labelers_agree_on(spark):
    values = [f"please call phone 555-010-{i:04} or mail ann{i} [at] example.com now" for i in range(1000, 1200)] + [f"see version 555-010-{i} or order {i}" for i in range(1000, 1300)]
    docs = spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")
    found = find_personal_data(docs).select("doc_id", as_text(F.col("spans")).alias("spans")).collect()
    added = {r.doc_id: r.spans for r in found}
    assert sum("phone:18:30" in added[i] for i in range(200)) >= 180
    assert not any(added[i] for i in range(200, 500))


def test_matches_that_fail_their_rule_are_never_added(spark):
    wrong = [f"my card {n} on host 10.0.{300 + n % 600}.7" for n in range(4_000_000_000_000_000, 4_000_000_000_000_300) if not luhn(str(n))]
    right = [f"my card {n} on host 10.0.{n % 200}.7, mail ann [at] example.com" for n in range(4_000_000_000_000_000, 4_000_000_000_003_000) if luhn(str(n))]
    docs = spark.createDataFrame(list(enumerate(wrong + right)), "doc_id long, text string")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert not any(found[i].spans for i in range(len(wrong)))
    assert all(len(found[len(wrong) + i].certain) == 2 for i in range(len(right)))
    assert sum(len(found[len(wrong) + i].spans) == 3 for i in range(len(right))) >= 0.9 * len(right)


def test_odd_tables(spark):
    assert find_personal_data(no_documents(spark)).count() == 0
    docs = documents(spark)
    assert find_personal_data(docs.unionByName(docs).withColumn("doc_id", F.lit(None).cast("long"))).count() == 2 * docs.count()
