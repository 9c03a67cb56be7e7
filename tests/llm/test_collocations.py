"""Phrases compared with counting every one in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from ledgerframe.llm import collocations, jobs
from llm.rows import SCHEMA, documents, no_documents

ODD = ["Big  deal\tnow. big deal\x0bnow, BIG deal now;big deal" * 6, "ÄRA ära " * 12, "a a a a a a a a a a a a a a", "... ,\n", " \t "]


def _expected(texts, best):
    """All collocations of ``(lang, text)`` pairs by plain counting."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in texts:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        dropped = {inner for p, a in candidates.items() if len(p) == 3 for inner in (p[:2], p[1:]) if 100 * a >= 50 * f[inner]}
        scored = []
        for phrase, a in candidates.items():
            if phrase not in dropped:
                score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def test_collocations_equal_plain_counting(spark, tmp_path, monkeypatch):
    chance = random.Random(6)
    prose = [" ".join(chance.choices("the of New York net sales café a. b, x-y".split(), [9, 9, 3, 3, 2, 2, 1, 1, 1, 1], k=300)) for _ in range(40)]
    odd = [(10_000 + i, text, chance.choice(["de", None]), None, 0, None, 0, None) for i, text in enumerate([*ODD, *prose])]
    docs = documents(spark).unionByName(spark.createDataFrame(odd, SCHEMA)).repartition(5)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = [(r.lang, r.text) for r in docs.collect()]
    monkeypatch.setattr(jobs, "PHRASES", 20)
    assert sorted(map(tuple, jobs.find_collocations(spark, str(tmp_path)).collect())) == _expected(rows, 20)


def test_no_documents(spark):
    assert collocations.collocations(no_documents(spark)).count() == 0
