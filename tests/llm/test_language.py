"""Languages of made-up texts with known answers, some of them mislabelled."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from llm.rows import documents, no_documents
from ledgerframe.llm.language import TRIPLES, UNKNOWN, identify, keep_identified, page_evidence, text_scores, train

WORDS = {
    "de": "der die und nicht ein schreiben über große Straße Buchung werden durch zwischen heute",
    "en": "the and with from which ledger account their through between writing today would this",
    "fr": "le les des et dans avec être très comptes année écrire aujourd entre mais pour",
}


def text(lang: str, words: int, seed: int) -> str:
    chance = random.Random(f"{lang}{seed}")
    return " ".join(chance.choice(WORDS[lang].split()) for _ in range(words))


def model(spark):
    return train(spark.createDataFrame([(text(lang, 60, i), lang) for lang in WORDS for i in range(40)] + [(None, "en"), ("x y", None)], "text string, language string"))


def test_held_out_pages_get_their_language(spark):
    pages = [(i, f"https://www.site{i % 5}.{lang}/{i}", f"<html lang='{lang if i % 4 else 'xx'}'><script>the and with</script><p>{text(lang, 12, 1000 + i)}</p>")
             for i in range(40) for lang in WORDS]
    pages = [(n, url, html) for n, (_, url, html) in enumerate(pages)]
    found = identify(page_evidence(spark.createDataFrame(pages, "page_id long, url string, html string")), model(spark)).collect()
    right = sum(r.language == list(WORDS)[r.id % 3] for r in found)
    assert len(found) == 120 and right >= 118
    assert all(0 < r.probability <= 1 for r in found)


def test_other_evidence_decides_where_the_text_says_little(spark):
    rows = [(i, text(lang, 30, i), lang, lang, f"x.{lang}", f"h.x.{lang}") for i in range(60) for lang in WORDS]
    rows = [(n, *r[1:]) for n, r in enumerate(rows)] + [(999, "b", "de", "de", "x.de", "h.x.de"), (998, "b", "fr", "fr", "x.fr", "new.x.fr"), (997, None, "fr", None, None, None)]
    found = {r.id: r for r in identify(spark.createDataFrame(rows, "id long, text string, declared string, suffix string, domain string, host string"), model(spark)).collect()}
    assert (found[999].language, found[998].language, found[997].language) == ("de", "fr", UNKNOWN)


def test_only_documents_without_letters_or_of_one_repeated_letter_go(spark):
    docs = documents(spark)
    kept = keep_identified(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in docs.collect() if any(c.isalpha() for c in r.text or "") and set(r.text) != {"x"})
    assert kept.filter("lang is null").isEmpty()
    assert keep_identified(no_documents(spark)).count() == 0


def test_memory_of_scoring_does_not_grow_with_the_number_of_texts():
    table, peaks = np.ones((TRIPLES, 3)), []
    for count in (1, 100):
        tracemalloc.start()
        scores = text_scores(["abc " * 5000] * count, table)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert len(scores) == count
    assert peaks[1] < 1.5 * peaks[0]
