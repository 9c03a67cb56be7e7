"""Equal texts against a plain grouping in memory."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from llm.rows import documents, no_documents
from ledgerframe.llm.exact_dedup import drop_duplicates, mark_duplicates


def expected(rows) -> dict[int, tuple]:
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[ \t-\r]", "", r.text or "")].append((-len(r.text or ""), r.doc_id))
    return {doc_id: (min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
            for text, group in groups.items() for _, doc_id in group}


@pytest.mark.parametrize("filter_bytes", [1 << 20, 1])
def test_groups_equal_a_plain_grouping_whatever_the_size_of_the_filter(spark, filter_bytes):
    docs = documents(spark)
    found = mark_duplicates(docs, max_filter_bytes=filter_bytes).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected(docs.collect())
    assert len(found) == docs.count()


def test_one_row_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark)
    repeated = docs.unionByName(docs)
    kept = drop_duplicates(repeated)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({keep for keep, *_ in expected(docs.collect()).values()})


def test_an_empty_table_has_no_groups(spark):
    assert mark_duplicates(no_documents(spark)).count() == 0
