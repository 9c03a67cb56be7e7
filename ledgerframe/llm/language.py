"""Language identification from the text and from what is said about it.

Runs of three letters give each language a likelihood. Three more witnesses are
weighed by how well they agree with the texts of the whole table: the language
that the markup declares, the suffix of the address, and the host, whose
languages are smoothed towards those of its domain and these towards all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.sources.scratch import stage

UNKNOWN = "und"
TRIPLES = 1 << 16
TEXTS_PER_LANGUAGE, LONGEST_EXAMPLE = 500, 20_000
EVIDENCE = 100
STRENGTH = 10.0
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def triples(text: str | None) -> np.ndarray:
    """Numbers below ``TRIPLES`` for all runs of three letters or spaces, case and other signs aside."""
    letters = np.frombuffer(f" {text or ''} ".lower().encode().translate(LETTERS), np.uint8)
    letters = letters[np.r_[True, (letters[1:] != 32) | (letters[:-1] != 32)]].astype(np.uint32)
    return ((letters[:-2] * 961 + letters[1:-1]) * 961 + letters[2:]) * np.uint32(2654435761) >> np.uint32(16)


def text_scores(texts: Iterable[str | None], table: np.ndarray) -> list[np.ndarray | None]:
    """Each text's score in every language, from ``table`` with a row for each triple; None without letters.

    Texts are taken one by one, so that only one text's triples are in memory.
    """
    def score(found: np.ndarray) -> np.ndarray | None:
        return table[found].mean(axis=0) * min(len(found), EVIDENCE) if len(found) else None

    return [score(triples(text)) for text in texts]


def train(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and each triple's log-likelihood in them, from ``text`` and ``language``.

    About ``TEXTS_PER_LANGUAGE`` whole texts of each language are used, chosen
    by a hash; longer ones than ``LONGEST_EXAMPLE`` characters are passed over.
    The last language, ``UNKNOWN``, has all triples equally often.
    """
    fit = examples.filter(F.col("language").isNotNull() & F.length("text").between(1, LONGEST_EXAMPLE))
    share = {r.language: TEXTS_PER_LANGUAGE / r["count"] for r in fit.groupBy("language").count().collect()}
    languages = sorted(share)
    counts = np.full((len(languages) + 1, TRIPLES), 0.5)
    if share:
        wanted = F.element_at(F.create_map(*[F.lit(x) for item in share.items() for x in item]), F.col("language"))
        chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
        for row in fit.filter(chance < wanted).select("language", "text").collect():
            np.add.at(counts[languages.index(row.language)], triples(row.text), 1)
    return [*languages, UNKNOWN], np.log(counts / counts.sum(axis=1, keepdims=True))


def _tally(scored: DataFrame, languages: Sequence[str]) -> list[Column]:
    """How many rows' texts suggest each language, as an array ``n``; an aggregate for any grouping."""
    return [F.array(*(F.count(F.when(F.col("_guess") == x, 1)).cast("double") for x in languages)).alias("n")]


def _smoothed(parent: Column) -> Column:
    """Each language's share of the tally ``n``, to which ``STRENGTH`` rows with the shares ``parent`` are added."""
    total = F.aggregate("n", F.lit(STRENGTH), lambda a, n: a + n)
    return F.zip_with("n", parent, lambda n, p: (n + STRENGTH * p) / total)


def fuse(scored: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Multiply the likelihoods of the texts by those of the other witnesses; see ``identify``."""
    tally = lambda *keys: scored.dropna(subset=[keys[0]]).groupBy(keys[0]).agg(*_tally(scored, languages), *(F.max(k).alias(k) for k in keys[1:]))
    even = F.array(*[F.lit(1 / len(languages))] * len(languages))
    everywhere = F.array(*map(F.lit, scored.agg(*_tally(scored, languages)).select(_smoothed(even)).first()[0]))
    domains = tally("domain").select("domain", _smoothed(everywhere).alias("_domain"))
    hosts = tally("host", "domain").join(domains, "domain", "left").select("host", _smoothed(F.coalesce("_domain", everywhere)).alias("_host"))
    joined = scored.join(hosts, "host", "left")
    for witness in ("declared", "suffix"):
        joined = joined.join(tally(witness).select(witness, _smoothed(everywhere).alias(f"_{witness}")), witness, "left")

    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    log = lambda shares: F.transform(F.coalesce(shares, everywhere), lambda p: F.log(p))
    usual = F.transform(everywhere, lambda p: -F.log(p))
    odds = add(F.col("scores"), log(F.col("_host")))
    for witness in ("declared", "suffix"):
        odds = add(odds, add(log(F.col(f"_{witness}")), usual))
    total = F.aggregate("_odds", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("_odds")))
    best = F.element_at(F.array(*map(F.lit, languages)), F.array_position("_odds", F.array_max("_odds")).cast("int"))
    return joined.withColumn("_odds", odds).select(
        "id", F.coalesce(best, F.lit(UNKNOWN)).alias("language"), F.coalesce(1 / total, F.lit(1.0)).alias("probability"),
        F.col("_guess").alias("text_language"))


def identify(rows: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The most likely language of each row, from all evidence.

    ``rows`` has ``id``, ``text``, ``declared``, ``suffix``, ``domain`` and
    ``host``, each of which may be null and then says nothing. Returns ``id``,
    ``language``, ``probability`` and ``text_language``, what the text alone
    suggests. A text without letters has the language ``UNKNOWN``, as has one
    that looks more like evenly drawn letters than like any language known.
    """
    languages, _ = model
    table = rows.sparkSession.sparkContext.broadcast(np.ascontiguousarray(model[1].T))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.drop(columns="text").assign(scores=text_scores(frame["text"], table.value))

    fields = [f for f in rows.schema if f.name != "text"]
    ordered = rows.select(*[f.name for f in fields], "text")
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in fields), "scores array<double>"])
    best = F.element_at(F.array(*map(F.lit, languages)), F.array_position("scores", F.array_max("scores")).cast("int"))
    scored = stage(ordered.mapInPandas(score, schema).withColumn("_guess", F.coalesce(best, F.lit(UNKNOWN))))
    return fuse(scored, languages)


def page_evidence(pages: DataFrame) -> DataFrame:
    """The evidence in web pages (``page_id``, ``url``, ``html``): text without markup, declared language, address."""
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*+>", " ")
    some = lambda value: F.when(value != "", value)
    host = some(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)))
    return pages.select(
        F.col("page_id").alias("id"), text.alias("text"),
        some(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))).alias("declared"),
        some(F.regexp_extract(host, r"\.([a-z]+)$", 1)).alias("suffix"),
        some(F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1)).alias("domain"), host.alias("host"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be identified; a missing ``lang`` is filled in.

    ``docs`` needs ``text``, ``lang`` and ``source``. The given languages train
    the text model and count as declared ones; sources count as hosts. Rows
    whose text has no letters, or looks like evenly drawn ones, are dropped.
    """
    model = train(docs.select("text", F.col("lang").alias("language")))
    rows = stage(docs.withColumn("_id", F.monotonically_increasing_id()))
    none = F.lit(None).cast("string")
    found = identify(rows.select(
        F.col("_id").alias("id"), "text", F.col("lang").alias("declared"), none.alias("suffix"), none.alias("domain"), F.col("source").alias("host")), model)
    kept = found.filter(F.col("language") != UNKNOWN).select(F.col("id").alias("_id"), F.col("language").alias("_language"))
    return rows.join(kept, "_id").withColumn("lang", F.coalesce("lang", "_language")).select(*docs.columns)
