"""Finding personal data in texts by weak supervision, with Spark's own functions only.

Patterns propose spans. Those that meet their kind's rule are certain. For the
rest, three labelers vote: one looks at the shape, one at lists of known
values, one at the words before the span; each may abstain. Expectation-
maximisation estimates how reliable each labeler is for each kind, and with
that how likely each combination of votes is right. A logistic regression
trained on these likelihoods then judges the spans by their features.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.sources.scratch import stage

KINDS = ("email", "ip", "card", "phone")

# What is searched for, by kind. Possessive quantifiers and the condition on what comes before a match keep
# the time proportional to the text: within a run of characters only its start, or the end of a match, can begin one.
CERTAIN = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
POSSIBLE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}
# A character that every match has, to pass over texts without one.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}

# Lists of known values: top-level domains, card number prefixes, and calling codes.
DOMAINS = "com|org|net|edu|gov|info|io|de|fr|es|it|uk|us|ph|sg|eu|ch|at|nl|be|pt|mx|ar|br|ca|au|in|jp|cn"
ISSUERS = "4|5[1-5]|2[2-7]|3[47]|6011|65|35|36|38|30[0-5]"
CALLING_CODES = "1|7|20|27|3[0-69]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-69][0-9]|3[578][0-9]|42[013]|5[09][0-9]|6[789][0-9]|8[058][0-9]|9[679][0-9]"

# Words that often stand before a kind of personal data, in the languages of the corpus.
CUES = {
    "email": "e-?mail|mail|contact|contacto|correo|kontakt|courriel",
    "ip": "ip|address|host|server|client|dirección|adresse",
    "card": "card|visa|mastercard|amex|credit|tarjeta|karte|carte",
    "phone": "phone|tel|call|mobile|cell|fax|teléfono|telefon|téléphone|handy",
}
CONTEXT = 40
ROUNDS = 12
LEAST = 0.75
LABELERS = ("shape", "known", "cue")


def _matches(text: Column, kind: str, pattern: str, possible: bool) -> Column:
    """All matches in order: value, characters since the match before, and the last of these."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    spans = F.zip_with(found, between, lambda value, gap: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), F.lit(possible).alias("possible"), value.alias("value"),
        F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("before")))
    spans = F.filter(spans, lambda span: span["value"].isNotNull())  # the text after the last match has none
    return F.when(text.rlike("[(\\[]|[0-9]" if possible else NEEDS[kind]), spans)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _by_kind(**columns: Column) -> Column:
    return reduce(lambda chain, item: chain.when(F.col("kind") == KINDS.index(item[0]), item[1]), columns.items(), F.when(F.lit(False), None))


def _rule() -> Column:
    """Whether a match of a certain pattern is personal data for sure."""
    value, digits = F.col("value"), _digits(F.col("value"))
    part = "0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
    return ~F.col("possible") & _by_kind(
        email=F.lit(True), ip=value.rlike(rf"^{part}(?:\.{part}){{3}}$"),
        card=F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(False),
        phone=F.length(digits).between(10, 15))


def _votes() -> dict[str, Column]:
    """Each labeler's vote: 1 for, 0 against, -1 if it abstains."""
    value, digits, before = F.col("value"), _digits(F.col("value")), F.lower("before")
    yes = lambda test: F.when(test, 1).otherwise(0)
    shape = _by_kind(email=yes(value.rlike(r"[A-Za-z]{2,}$")), ip=yes(~value.rlike(r"(?:^|\.)[0-9]{4}")),
                     card=yes(F.length(digits).between(14, 19)), phone=yes(F.length(digits).between(10, 15)))
    known = _by_kind(email=yes(value.rlike(rf"(?i)(?:{DOMAINS})$")), ip=yes(~value.rlike(r"^(?:0|127|255)\.")),
                     card=yes(digits.rlike(f"^(?:{ISSUERS})")),
                     phone=F.when(value.startswith("+"), yes(digits.rlike(f"^(?:{CALLING_CODES})"))).otherwise(-1))
    cue = lambda words: before.rlike(rf"(?:^|[^\p{{L}}])(?:{words})[^\p{{L}}]*$")
    other = cue("|".join(CUES.values())) | before.rlike("(?:id|no|nr|isbn|version|token|order|invoice|total)[^a-z]*$")
    hint = _by_kind(**{kind: F.when(cue(words), 1) for kind, words in CUES.items()})
    return {"shape": shape, "known": known, "cue": F.coalesce(hint, F.when(other, 0), F.lit(-1))}


def _likelihoods(votes: DataFrame) -> DataFrame:
    """Add ``likely`` to the counts ``n`` of each kind's combinations of votes.

    The table has at most 27 rows for each kind. Every round first estimates,
    from the present likelihoods, how often each labeler votes for right and
    for wrong spans, and then the likelihoods from that.
    """
    kind = Window.partitionBy("kind")
    yes = sum((F.col(x) == 1).cast("double") for x in LABELERS)
    no = sum((F.col(x) == 0).cast("double") for x in LABELERS)
    votes = votes.coalesce(1).withColumn("likely", (yes + 0.5) / (yes + no + 1))
    for _ in range(ROUNDS):
        right, wrong = F.col("n") * F.col("likely"), F.col("n") * (1 - F.col("likely"))
        share = lambda weight, test, among: (F.sum(F.when(test, weight).otherwise(0.0)).over(kind) + 1) / (F.sum(F.when(among, weight).otherwise(0.0)).over(kind) + 2)
        rates = {"_right": F.sum(right).over(kind) + 1, "_wrong": F.sum(wrong).over(kind) + 1}
        for x in LABELERS:
            rates |= {f"_{x}_right": share(right, F.col(x) == 1, F.col(x) >= 0), f"_{x}_wrong": share(wrong, F.col(x) == 1, F.col(x) >= 0)}
        odds = F.log(F.col("_right") / F.col("_wrong"))
        for x in LABELERS:
            a, b = F.col(f"_{x}_right"), F.col(f"_{x}_wrong")
            odds += F.when(F.col(x) == 1, F.log(a / b)).when(F.col(x) == 0, F.log((1 - a) / (1 - b))).otherwise(0.0)
        votes = votes.withColumns(rates).withColumn("likely", 1 / (1 + F.exp(-odds))).drop(*rates)
    return votes


def _features() -> dict[str, Column]:
    """Small whole numbers that describe a span."""
    value, digits = F.col("value"), _digits(F.col("value"))
    flags = {f"is_{kind}": F.col("kind") == i for i, kind in enumerate(KINDS)}
    flags |= {f"cue_{kind}": F.lower("before").rlike(rf"(?:{words})[^\p{{L}}]*$") & (F.col("kind") == KINDS.index(kind)) for kind, words in CUES.items()}
    flags |= {
        "spaced": value.contains(" "), "bracket": value.rlike(r"[(\[]"), "dash": value.contains("-"), "possible": F.col("possible"),
        "card_length": F.length(digits).between(14, 19), "phone_length": F.length(digits).between(10, 15),
        "issuer": digits.rlike(f"^(?:{ISSUERS})"), "long_part": value.rlike("[0-9]{4}"),
    }
    return {name: flag.cast("double") for name, flag in flags.items()}


def _classifier(spans: DataFrame) -> Column:
    """Train the span classifier; returns each span's probability as a column over the features.

    Spans with equal votes and features are counted together, so that the
    regression sees a table whose size does not grow with the corpus.
    """
    names = list(_features())
    counts = stage(spans.groupBy("kind", *LABELERS, *names).agg(F.count(F.lit(1)).alias("n")))
    if counts.isEmpty():
        return F.lit(0.0)
    likely = _likelihoods(counts.groupBy("kind", *LABELERS).agg(F.sum("n").alias("n"))).select("kind", *LABELERS, "likely")
    labelled = counts.join(likely, ["kind", *LABELERS]).select(*names, F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("likely")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("likely"))).alias("weight")))).alias("case")).select(*names, "case.*")
    rows = stage(VectorAssembler(inputCols=names, outputCol="features").transform(labelled).filter("weight > 0").select("features", "label", "weight"))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(rows)
    odds = sum((F.col(name) * float(weight) for name, weight in zip(names, model.coefficients)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-odds))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each document: one row per row of ``docs``, with ``doc_id``.

    ``certain`` and ``spans`` are arrays of ``start``, ``kind`` (place in
    ``KINDS``) and ``end``, in characters from 0, end exclusive, sorted by start
    and kind. ``certain`` has the matches that meet their kind's rule; ``spans``
    also matches of a possible pattern that the classifier finds at least
    ``LEAST`` likely and that overlap no certain one. A match that fails its
    kind's rule is never added. Null and empty texts have none. Repeated rows are
    searched each on its own.
    """
    text = F.coalesce("text", F.lit(""))
    found = [_matches(text, kind, pattern, possible) for possible, group in ((False, CERTAIN), (True, POSSIBLE)) for kind, pattern in group.items()]
    none = F.array().cast("array<struct<kind:int,possible:boolean,value:string,gap:int,before:string>>")
    scanned = stage(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.array(*(F.coalesce(x, none) for x in found)).alias("found")))

    in_pattern = Window.partitionBy("row", "kind", "possible").orderBy("place")
    end = F.sum(F.col("gap") + F.length("value")).over(in_pattern)
    spans = (
        scanned.select("row", F.explode("found").alias("matches")).select("row", F.posexplode("matches").alias("place", "match"))
        .select("row", "place", "match.*").repartition("row")
        .withColumn("end", end.cast("int")).withColumn("start", F.col("end") - F.length("value"))
        .withColumn("certain", _rule()).withColumns(_votes()).withColumns(_features())
    )
    spans = stage(spans.drop("value", "before", "gap", "place"))
    sure_end, sure_start = F.when(F.col("certain"), F.col("end")), F.when(F.col("certain"), F.col("start"))
    by_start = Window.partitionBy("row").orderBy("start", F.desc("end"), "kind", "possible")
    covered = F.coalesce(F.max(sure_end).over(by_start.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start"), F.lit(False))
    reaches = F.coalesce(F.min(sure_start).over(by_start.rowsBetween(1, Window.unboundedFollowing)) < F.col("end"), F.lit(False))
    chosen = (
        spans.withColumn("added", (F.col("possible") == 1) & (_classifier(spans) >= LEAST) & ~covered & ~reaches)
        .filter("certain or added").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "certain"))).alias("all"))
    )
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    every = F.coalesce("all", F.array().cast("array<struct<start:int,kind:int,end:int,certain:boolean>>"))
    return scanned.select("doc_id", "row").join(chosen, "row", "left").select(
        "doc_id", plain(F.filter(every, lambda s: s["certain"])).alias("certain"), plain(every).alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
