"""Schedule-tag suggestions learned from the valid tags other charts carry.

Charts of different companies are built from shared templates, so a group's
display name and account number say which schedule it files under. The model
is a frequency table per normalised feature (name, then number): for each
feature value, the most common valid tag among labelled groups and its share.
Training and scoring are grouped aggregations and joins; the model is sized by
the number of distinct group names, not by the charts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.labels import SECTIONS
from ledgerframe.operators.chart import tag_status


def _name_key() -> Column:
    name = F.lower(F.trim(F.col("account_name")))
    # Drop a leading account number ("1110 - Cash") so numbered and plain charts agree.
    return F.regexp_replace(name, r"^[0-9]+\s*-\s*", "")


def _number_key() -> Column:
    return F.when(F.trim(F.col("account_number")) != "", F.trim(F.col("account_number")))


def labelled_groups(account: DataFrame) -> DataFrame:
    """Group accounts whose stored tag is valid: the training labels."""
    status = tag_status(F.col("schedule"), F.col("is_group") == 1)
    return account.where(status == "valid").select("company", F.col("name").alias("account"), "account_name",
                                                    "account_number", F.col("schedule").alias("label"))


def _table(labels: DataFrame, key: Column, feature: str) -> DataFrame:
    counts = labels.select(key.alias("key"), "label").where(F.col("key").isNotNull()).groupBy("key", "label").count()
    ranked = Window.partitionBy("key").orderBy(F.col("count").desc(), F.col("label").asc())
    totals = Window.partitionBy("key")
    return (
        counts.withColumn("_rank", F.row_number().over(ranked))
        .withColumn("_total", F.sum("count").over(totals))
        .where(F.col("_rank") == 1)
        .select(
            F.lit(feature).alias("feature"), "key", "label", (F.col("count") / F.col("_total")).alias("share"),
            F.col("count").alias("support"),
        )
    )


def consistent_labels(labels: DataFrame) -> DataFrame:
    """Drop labels that repeat a tag another group of the same chart also carries,
    keeping the group whose name carries that tag most often across all charts."""
    keyed = labels.withColumn("_key", _name_key())
    freq = keyed.groupBy("_key", "label").agg(F.count(F.lit(1)).alias("_freq"))
    ranked = Window.partitionBy("company", "label").orderBy(F.col("_freq").desc(), F.col("account").asc())
    return (
        keyed.join(freq, ["_key", "label"])
        .withColumn("_rank", F.row_number().over(ranked))
        .where(F.col("_rank") == 1)
        .drop("_key", "_freq", "_rank")
    )


def train(labels: DataFrame) -> DataFrame:
    """Frequency model: (feature, key, label, share) for names and numbers."""
    with_keys = consistent_labels(labels).select("label", "account_name", "account_number")
    return _table(with_keys, _name_key(), "name").unionByName(_table(with_keys, _number_key(), "number"))


def candidates(account: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Non-root balance-sheet groups whose stored tag is not valid."""
    status = tag_status(F.col("schedule"), F.col("is_group") == 1)
    info = account.select("company", F.col("name").alias("account"), "account_name", "account_number",
                          status.alias("tag_status"))
    return (
        hierarchy.where(F.col("is_group") & (F.col("depth") > 0) & F.col("root_type").isin(*SECTIONS))
        .select("company", "account")
        .join(info, ["company", "account"])
        .where(F.col("tag_status") != "valid")
    )


def _tag_number(col: Column) -> Column:
    return F.regexp_extract(col, r"^SCHED ([0-9]+)$", 1).cast("int")


def neighbour_tags(cands: DataFrame, labels: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Tags implied by chart order.

    Tags run in pre-order through a chart. When the ``c`` candidates between two
    labelled groups tagged ``p`` and ``n`` exactly fill the gap (``n - p - 1 ==
    c``), the ``i``-th of them is suggested ``p + i``.
    """
    positions = hierarchy.select("company", "account", "position")
    rows = (
        cands.select("company", "account", F.lit(None).cast("int").alias("_tag"))
        .unionByName(consistent_labels(labels).select("company", "account", _tag_number(F.col("label")).alias("_tag")))
        .join(positions, ["company", "account"])
    )
    chart_order = Window.partitionBy("company").orderBy("position")
    marked = rows.select(
        "*",
        F.count("_tag").over(chart_order.rowsBetween(Window.unboundedPreceding, 0)).alias("_gap"),
        F.last("_tag", ignorenulls=True).over(chart_order.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
        F.first("_tag", ignorenulls=True).over(chart_order.rowsBetween(1, Window.unboundedFollowing)).alias("_next"),
    ).where(F.col("_tag").isNull())
    in_gap = Window.partitionBy("company", "_gap")
    numbered = marked.select(
        "*",
        F.row_number().over(in_gap.orderBy("position")).alias("_i"),
        F.count(F.lit(1)).over(in_gap).alias("_c"),
    )
    return numbered.where(F.col("_next") - F.col("_prev") - 1 == F.col("_c")).select(
        "company", "account", F.concat(F.lit("SCHED "), (F.col("_prev") + F.col("_i")).cast("string")).alias("_i_label")
    )


def suggest(model: DataFrame, cands: DataFrame, labels: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Best tag per candidate.

    The name table decides when at least two charts support its tag and no other
    group of the candidate's chart carries it (tags are meant to be unique per
    chart); otherwise the chart-order neighbours decide, then the name table,
    then the account-number table.
    """
    by_name = model.where(F.col("feature") == "name").select(
        F.col("key").alias("_name"), F.col("label").alias("_n_label"), F.col("share").alias("_n_share"),
        F.col("support").alias("_n_support"),
    )
    by_number = model.where(F.col("feature") == "number").select(
        F.col("key").alias("_number"), F.col("label").alias("_m_label"), F.col("share").alias("_m_share")
    )
    taken = consistent_labels(labels).select("company", F.col("label").alias("_n_label"), F.lit(True).alias("_taken")).distinct()
    scored = (
        cands.select("company", "account", _name_key().alias("_name"), _number_key().alias("_number"))
        .join(by_name, "_name", "left")
        .join(by_number, "_number", "left")
        .join(taken, ["company", "_n_label"], "left")
        .join(neighbour_tags(cands, labels, hierarchy), ["company", "account"], "left")
    )
    free_name = F.col("_n_label").isNotNull() & F.col("_taken").isNull() & (F.col("_n_support") >= 2)
    suggested = (
        F.when(free_name, F.col("_n_label"))
        .when(F.col("_i_label").isNotNull(), F.col("_i_label"))
        .otherwise(F.coalesce("_n_label", "_m_label"))
    )
    confidence = (
        F.when(free_name, F.col("_n_share"))
        .when(F.col("_i_label").isNotNull(), F.lit(0.75))
        .when(F.col("_n_label").isNotNull(), F.col("_n_share") * 0.5)
        .when(F.col("_m_label").isNotNull(), F.col("_m_share") * 0.5)
        .otherwise(F.lit(0.0))
    )
    return scored.select("company", "account", suggested.alias("suggested"), confidence.cast("double").alias("confidence"))


def schedule_tag_suggest(account: DataFrame, hierarchy: DataFrame) -> DataFrame:
    labels = labelled_groups(account)
    return suggest(train(labels), candidates(account, hierarchy), labels, hierarchy)
