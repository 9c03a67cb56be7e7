"""Conversations from messages that quote each other.

Lines that begin with ``>`` are quoted, the deeper the more of these signs
there are. Every passage, quoted or not, is hashed without regard to case,
white space and line breaks; a quoted one leads to the latest message before
the quotation that has it as its own words. Where there is none, the quotation
may be trimmed, and its lines and sentences are looked up instead. The links
form reply trees, which become conversations in reply order, free of quotes.
"""

from __future__ import annotations

import re
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.sources.scratch import stage

SPANS = 64
MARKS = re.compile(r"(?:[ \t]*>)*")
SENTENCE_END = r"(?<=[.!?…])\s+|(?<=[。！？])"
INTRODUCTION = re.compile(r"(?i)\b(?:wrote|schrieb|escribió|a écrit)\s*:\s*$")


def passages(text: str | None) -> list[tuple[int, str]]:
    """The passages of a text with their quote levels, 0 for its own words.

    A passage is a run of lines of one level without a blank line. A line that
    introduces a quotation ("... wrote:") belongs to none.
    """
    lines = []
    for line in (text or "").splitlines():
        marks = MARKS.match(line).group()
        lines.append((marks.count(">"), line[len(marks):].strip()))
    kept = [(level, line) for i, (level, line) in enumerate(lines)
            if not (INTRODUCTION.search(line) and any(later for later, _ in lines[i + 1:i + 3] if later > level))]
    return [(level, "\n".join(line for _, line in run)) for (level, filled), run in groupby(kept, lambda x: (x[0], bool(x[1]))) if filled]


def text_key(text: Column) -> Column:
    return F.xxhash64(F.lower(F.regexp_replace(text, r"\s+", "")))


def with_originals(parts: DataFrame) -> DataFrame:
    """The quoted rows of ``parts`` with ``original``, the latest earlier message that has their ``key`` at level 0, or null.

    ``parts`` has ``message`` (which sorts by time), ``level`` and ``key``. The
    messages are cut into spans of time, and each span starts from the latest
    message of the spans before, so that no task gets all rows of a common key.
    """
    own = F.max(F.when(F.col("level") == 0, F.col("message")))
    spans = stage(parts.repartitionByRange(SPANS, "message").withColumn("span", F.spark_partition_id()))  # written once, so that the spans hold
    before = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        spans.groupBy("key", "span").agg(own.alias("latest"))
        .select("key", "span", F.max("latest").over(before).alias("message"), F.lit(0).alias("level")).filter("message is not null")
    )
    # A message's quotations come before its own words, so that it does not answer itself.
    upto = Window.partitionBy("key", "span").orderBy("message", F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.unionByName(carried, allowMissingColumns=True).withColumn("original", own.over(upto))
        .filter("level > 0").drop("span")
    )


def pieces(parts: DataFrame) -> DataFrame:
    """The lines and the sentences of each ``passage``, whose key becomes ``whole``.

    Every character is in one line and in one sentence, so each counts half.
    """
    lines = F.split("passage", "\n")
    sentences = F.split(F.regexp_replace("passage", "\n", " "), SENTENCE_END)
    return (
        parts.select("message", "level", F.col("key").alias("whole"), F.col("weight").alias("size"), F.explode(F.concat(lines, sentences)).alias("piece"))
        .filter("piece != ''").select("message", "level", "whole", "size", text_key(F.col("piece")).alias("key"), (F.length("piece") / 2).alias("weight"))
    )


def trimmed(parts: DataFrame, missing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pieces of the ``missing`` quotations with their originals, and the pieces that messages have as their own words.

    A quotation counts as trimmed where its known lines or sentences make up
    half of it; a greeting alone does not tell where the rest is from.
    """
    quoted = stage(pieces(parts.join(missing.select("message", "level", "key").distinct(), ["message", "level", "key"], "left_semi")))
    own = stage(
        pieces(parts.filter("level = 0")).select("message", "level", "key").distinct()
        .join(quoted.select("key").distinct(), "key", "left_semi"))
    known = F.sum("weight").over(Window.partitionBy("message", "level", "whole"))
    found = (
        with_originals(quoted.unionByName(own, allowMissingColumns=True)).filter("original is not null")
        .withColumn("known", known).filter("known * 4 >= size")
    )
    return stage(found.select("message", "level", "key", "weight", "original")), own.select("message", "key")


def link_replies(messages: DataFrame) -> DataFrame:
    """Each message's own words and the message it answers.

    ``messages`` has ``message_id``, ``sent`` (anything that sorts) and
    ``text``. Returns ``message_id``, ``sent``, ``text`` without quotes and
    ``reply_to``. Each quoted passage leads to the latest earlier message that
    has it as its own words; where none has, each of its lines and sentences
    does. Of these messages, those at the lowest level
    count, then the one that has the most characters of what is quoted there,
    then the latest. ``reply_to`` is null where no original is found. Null
    texts are empty; messages without an id are neither linked nor quoted.
    Where an id repeats, what was sent first says what it answers.
    """

    @F.pandas_udf("array<struct<level:int,passage:string>>")
    def parse(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"level": level, "passage": passage} for level, passage in passages(text)] for text in texts], dtype=object)

    parsed = stage(messages.select("message_id", "sent", parse("text").alias("passages")))
    parts = parsed.filter("message_id is not null and sent is not null").select(
        F.struct("sent", "message_id").alias("message"), F.inline("passages")).withColumns({"key": text_key(F.col("passage")), "weight": F.length("passage")})
    quoted = stage(with_originals(parts.drop("passage")))
    found, own = quoted.filter("original is not null"), parts.filter("level = 0").select("message", "key")
    if not (missing := quoted.filter("original is null")).isEmpty():
        found, own = (whole.unionByName(part) for whole, part in zip((found, own), trimmed(parts, missing)))
    links = (
        answered(found, own)
        .select("message.*", F.col("original.message_id").alias("reply_to"))
        .join(parsed.groupBy("message_id").agg(F.min("sent").alias("sent")), ["message_id", "sent"]).drop("sent")
    )
    words = F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["passage"]), "\n\n")
    return parsed.select("message_id", "sent", words.alias("text")).join(links, "message_id", "left")


def answered(quoted: DataFrame, own: DataFrame) -> DataFrame:
    """The one ``original`` that each ``message`` of ``quoted`` answers.

    Where the passages of the lowest level lead to several messages, each of
    these counts with all passages it has, also those that a later one repeats.
    """
    found = (
        quoted.groupBy("message", "level").agg(F.collect_set("original").alias("originals"))
        .groupBy("message").agg(F.min(F.struct("level", "originals")).alias("lowest")).select("message", "lowest.*")
    )
    single = found.filter("size(originals) = 1").select("message", F.col("originals")[0].alias("original"))
    several = found.filter("size(originals) > 1").select("message", "level", F.explode("originals").alias("original"))
    chosen = (
        several.join(quoted.drop("original"), ["message", "level"])
        .join(own.select(F.col("message").alias("original"), "key").distinct(), ["original", "key"])
        .groupBy("message", "original").agg(F.sum("weight").alias("weight"))
        .groupBy("message").agg(F.max(F.struct("weight", "original")).alias("best")).select("message", "best.original")
    )
    return single.unionByName(chosen)


def conversations(messages: DataFrame) -> DataFrame:
    """The messages as conversations, sorted so that every reply follows what it answers.

    Adds to the result of ``link_replies`` the ``conversation_id``, which is the
    id of the message that began it, and ``depth``, the number of messages
    above. The way to the beginning doubles with every step, so that long
    threads take few steps, and only messages that have not reached it go on.
    """
    linked = stage(link_replies(messages))
    replies = linked.filter("reply_to is not null").select("message_id", F.col("reply_to").alias("top"), F.lit(1).alias("depth")).distinct()
    answers = replies.select(F.col("message_id").alias("top"), F.lit(False).alias("first"))
    step = stage(replies.join(answers, "top", "left").withColumn("first", F.col("first").isNull()))
    above = step.filter("first")
    while not (waiting := step.filter("not first")).isEmpty():
        known = above.unionByName(waiting).select(
            F.col("message_id").alias("top"), F.col("top").alias("_top"), F.col("depth").alias("_depth"), "first")
        step = stage(waiting.drop("first").join(known, "top").select(
            "message_id", F.col("_top").alias("top"), (F.col("depth") + F.col("_depth")).alias("depth"), "first"))
        above = above.unionByName(step.filter("first"))
    above = above.drop("first")
    return (
        linked.join(above, "message_id", "left")
        .select(F.coalesce("top", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "message_id", "sent", "reply_to", "text")
        .orderBy("conversation_id", "depth", "sent", "message_id")
    )
