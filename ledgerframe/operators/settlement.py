"""Statements of account: which payment settled which invoice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.money import money, sub, zero
from ledgerframe.operators.books import in_order, party_postings
from ledgerframe.operators.ordered import in_parts, look_back

PARTY = ["company", "account", "_party"]


def open_item_settlement(postings: DataFrame, account: DataFrame, until: dt.date) -> DataFrame:
    """Settle each party's items, by due date, with its settlements, by posting date.

    Laid end to end in that order, items and settlements each cover a stretch of
    the party's running total. The ends of both cut it into pieces that belong to
    one item and one settlement at most, and each piece is a row: ``item`` and
    ``settlement`` are posting names, one of them null where the other side has
    run out. There are never more pieces than items and settlements together.
    Read from the far end, a piece belongs to the item and the settlement whose
    ends were passed last.
    """
    item = F.col("_owed") > 0
    day = F.when(item, F.coalesce("due_date", "posting_date")).otherwise(F.col("posting_date"))
    party = F.coalesce(F.concat(F.lit("="), "party"), F.lit(""))  # a missing party is a key of its own
    rows = party_postings(postings, account, until).where(F.col("_owed") != 0).select(
        "company", "account", "party", party.alias("_party"), item.alias("_item"), day.alias("posting_date"), "name", F.abs("_owed").alias("_size"))
    laid = in_order(rows, [*PARTY, "_item"], ["name"], F.col("_size"))
    own_end = F.struct(F.col("balance").alias("end"), F.when(F.col("_item"), F.col("name")).alias("item"), F.when(~F.col("_item"), F.col("name")).alias("settlement"))
    start = F.struct(zero().alias("end"), F.lit(None).cast("string").alias("item"), F.lit(None).cast("string").alias("settlement"))
    ends = laid.select(*PARTY, "party", F.inline(F.when(F.col("entry_no") == 1, F.array(own_end, start)).otherwise(F.array(own_end))))
    ends = ends.withColumn("_from_far", money(-F.col("end")))
    pieces = look_back(in_parts(ends, *PARTY, "_from_far"), PARTY, ["_from_far"], ["end", "item", "settlement"])
    return pieces.where(F.col("before_end") > F.col("end")).select(
        "company", "account", "party", F.col("before_item").alias("item"), F.col("before_settlement").alias("settlement"),
        sub(F.col("before_end"), F.col("end")).alias("amount"))
