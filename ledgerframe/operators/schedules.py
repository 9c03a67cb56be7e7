"""Schedule statements: statement lines regrouped under schedule tags.

A schedule block is opened by a tagged, non-root group account and collects
the rows that follow it. Membership follows row order (``sequential``, as the
statutory schedule report computes it) or the account tree (``subtree``).
Blocks are computed once per company on the period-free line skeleton with
running counts over a company window, then joined to the per-period amounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions import labels as L
from ledgerframe.functions.money import blank, money, zero
from ledgerframe.functions.labels import SCHEDULE_TAGS
from ledgerframe.operators.balances import period_grid
from ledgerframe.operators.chart import balance_sheet_accounts, stored_tags
from ledgerframe.operators.periods import Period
from ledgerframe.sources.scratch import stage

SKELETON = ["company", "row_no", "row_kind", "account", "account_name", "parent_account", "indent", "is_group"]
OUTPUT = ["schedule", "company", "row_no", "row_kind", "account", "account_name", "indent", "is_group", "period_end", "amount"]


def schedule_lookup(lines: DataFrame, account: DataFrame) -> DataFrame:
    """Stored tag of each account row's account, unvalidated; null when none is stored."""
    skeleton = lines.where(F.col("row_kind") == "account").select("company", "row_no", "account").distinct()
    return skeleton.join(stored_tags(account), "account", "left").select("company", "row_no", "account", "schedule")


def root_group_drop(lines: DataFrame) -> DataFrame:
    """Drop group rows without a parent (tagged or not); every other row stays."""
    return lines.where(~(F.coalesce(F.col("is_group"), F.lit(False)) & blank("parent_account")))


def _skeleton(lines: DataFrame) -> DataFrame:
    return lines.select(*SKELETON).distinct()


def _with_tags(skeleton: DataFrame, account: DataFrame) -> DataFrame:
    return skeleton.join(stored_tags(account).withColumnRenamed("schedule", "tag"), "account", "left")


def sequential_blocks(lines: DataFrame, account: DataFrame) -> DataFrame:
    """Role and block of every row of the root-dropped statement, by row order.

    A tagged group row opens a block ('header'); any other group row closes it
    ('pass'); a non-group row is a 'member' of the open block, else 'pass'.
    Returned on the period-free skeleton: company, row_no, role, block, tag.
    """
    rows = _with_tags(_skeleton(lines), account)
    ordered = Window.partitionBy("company").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    group = F.coalesce(F.col("is_group"), F.lit(False))
    opens = group & F.col("tag").isNotNull()
    marked = rows.select(
        "*",
        F.sum(F.when(group, 1).otherwise(0)).over(ordered).alias("_groups"),
        F.sum(F.when(opens, 1).otherwise(0)).over(ordered).alias("_headers"),
        opens.alias("_opens"),
    )
    # Whether the most recent group row (the one that set the current state) opened a block.
    last_group = Window.partitionBy("company", "_groups")
    marked = marked.withColumn("_open", F.max(F.when(group, F.col("_opens"))).over(last_group))
    role = (
        F.when(F.col("_opens"), F.lit("header"))
        .when(group, F.lit("pass"))
        .when(F.coalesce(F.col("_open"), F.lit(False)), F.lit("member"))
        .otherwise(F.lit("pass"))
    )
    return marked.select(
        "company",
        "row_no",
        role.alias("role"),
        F.when(role != "pass", F.col("_headers")).cast("int").alias("block"),
        "tag",
    )


def schedule_blocks(lines: DataFrame, account: DataFrame) -> DataFrame:
    """Statement rows annotated with schedule role, block and tag, per period."""
    dropped = root_group_drop(lines)
    roles = sequential_blocks(dropped, account)
    joined = dropped.join(roles, ["company", "row_no"])
    header = F.col("role") == "header"
    return joined.select(
        "company",
        "row_no",
        "period_end",
        "role",
        "block",
        F.when(header, F.col("tag")).when(F.col("role") == "member", F.lit("")).alias("schedule"),
        F.when(header, F.lit(None)).otherwise(F.col("account")).alias("account"),
        "account_name",
        F.when(header, F.lit(0)).otherwise(F.col("indent")).cast("int").alias("indent"),
        F.when(header, F.lit(True)).otherwise(F.col("is_group")).alias("is_group"),
        F.when(header, F.lit(None)).otherwise(F.col("amount")).cast("decimal(38,9)").alias("amount"),
        "row_kind",
    )


def schedule_subtotals(blocks: DataFrame) -> DataFrame:
    """Per block and period: the header's tag, member count and the sum of member amounts."""
    in_block = blocks.where(F.col("block").isNotNull())
    return in_block.groupBy("company", "block", "period_end").agg(
        F.max(F.when(F.col("role") == "header", F.col("schedule"))).alias("schedule"),
        F.count(F.when(F.col("role") == "member", F.lit(1))).alias("members"),
        money(F.sum(F.when(F.col("role") == "member", F.col("amount")))).alias("amount"),
    )


def _subtotal_rows(subtotals: DataFrame, anchor: DataFrame) -> DataFrame:
    return subtotals.join(anchor, ["company", "block"]).select(
        F.lit("").alias("schedule"),
        "company",
        "_order",
        F.lit("schedule_total").alias("row_kind"),
        F.lit(None).cast("string").alias("account"),
        F.lit(L.SCHEDULE_TOTAL_LABEL).alias("account_name"),
        F.lit(1).alias("indent"),
        F.lit(True).alias("is_group"),
        "period_end",
        "amount",
    )


def _renumber(rows: DataFrame) -> DataFrame:
    """Number lines from 1 per company in ``_order``; every period of a line shares its number."""
    line_no = F.dense_rank().over(Window.partitionBy("company").orderBy("_order")).cast("int")
    return rows.withColumn("row_no", line_no).select(*OUTPUT)


def schedule_statement(lines: DataFrame, account: DataFrame) -> DataFrame:
    """Sequential schedule statement: blocks in row order, a subtotal after each block."""
    blocks = stage(schedule_blocks(lines, account))
    subtotals = schedule_subtotals(blocks)
    body = blocks.select(
        "schedule",
        "company",
        F.struct(F.col("row_no").alias("r"), F.lit(0).alias("k")).alias("_order"),
        F.when(F.col("role") == "header", F.lit("schedule_header")).otherwise(F.col("row_kind")).alias("row_kind"),
        "account",
        "account_name",
        "indent",
        "is_group",
        "period_end",
        "amount",
    )
    last_row = (
        blocks.where(F.col("block").isNotNull())
        .groupBy("company", "block")
        .agg(F.max("row_no").alias("_last"))
        .select("company", "block", F.struct(F.col("_last").alias("r"), F.lit(1).alias("k")).alias("_order"))
    )
    return _renumber(body.unionByName(_subtotal_rows(subtotals, last_row)))


def subtree_statement(lines: DataFrame, account: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Schedule statement with membership by the account tree.

    A leaf account row belongs to the block of its nearest ancestor group that
    has a tag and a parent. Each block is emitted at its header's place:
    header, member leaves in row order, subtotal. Untagged groups under a
    block-opening ancestor are omitted; other rows pass through.
    """
    dropped = root_group_drop(lines)
    skeleton = _with_tags(_skeleton(dropped), account)
    group = F.coalesce(F.col("is_group"), F.lit(False))
    openers = (
        skeleton.where(group & F.col("tag").isNotNull() & ~blank("parent_account"))
        .select("company", F.col("account").alias("ancestor"), F.col("row_no").alias("_header_row"), "tag")
    )
    ancestors = hierarchy.select(
        "company", "account", F.posexplode(F.slice("path", 1, F.size("path") - 1)).alias("_up_depth", "ancestor")
    )
    nearest = (
        ancestors.join(openers, ["company", "ancestor"])
        .groupBy("company", "account")
        .agg(F.max_by(F.struct("_header_row", "tag"), "_up_depth").alias("_opener"))
    )
    marked = skeleton.join(nearest, ["company", "account"], "left")
    is_account = F.col("row_kind") == "account"
    header = group & F.col("tag").isNotNull() & ~blank("parent_account") & is_account
    member = is_account & ~group & F.col("_opener").isNotNull()
    omitted = is_account & group & ~header & F.col("_opener").isNotNull()
    roles = marked.where(~omitted).select(
        "company",
        "row_no",
        F.when(header, F.lit("header")).when(member, F.lit("member")).otherwise(F.lit("pass")).alias("role"),
        F.when(header, F.col("row_no")).when(member, F.col("_opener._header_row")).alias("block"),
        "tag",
    )
    rows = stage(dropped.join(roles, ["company", "row_no"]))
    is_header = F.col("role") == "header"
    order_row = F.when(F.col("role") == "member", F.col("block")).otherwise(F.col("row_no"))
    body = rows.select(
        F.when(is_header, F.col("tag")).when(F.col("role") == "member", F.lit("")).alias("schedule"),
        "company",
        F.struct(
            order_row.alias("r"),
            F.when(F.col("role") == "member", F.lit(1)).otherwise(F.lit(0)).alias("k"),
            F.col("row_no").alias("m"),
        ).alias("_order"),
        F.when(is_header, F.lit("schedule_header")).otherwise(F.col("row_kind")).alias("row_kind"),
        F.when(is_header, F.lit(None)).otherwise(F.col("account")).alias("account"),
        "account_name",
        F.when(is_header, F.lit(0)).otherwise(F.col("indent")).cast("int").alias("indent"),
        F.when(is_header, F.lit(True)).otherwise(F.col("is_group")).alias("is_group"),
        "period_end",
        F.when(is_header, F.lit(None)).otherwise(F.col("amount")).cast("decimal(38,9)").alias("amount"),
        "role",
        "block",
    )
    subtotals = (
        body.where(F.col("block").isNotNull())
        .groupBy("company", "block", "period_end")
        .agg(money(F.sum(F.when(F.col("role") == "member", F.col("amount")))).alias("amount"))
    )
    anchor = body.where(F.col("role") == "header").select(
        "company", "block", F.struct(F.col("block").alias("r"), F.lit(2).alias("k"), F.lit(0).alias("m")).alias("_order")
    ).distinct()
    return _renumber(body.drop("role", "block").unionByName(_subtotal_rows(subtotals, anchor)))


def schedule_tag_totals(own: DataFrame, account: DataFrame, hierarchy: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Total per valid tag and company at each period end, each posting counted once.

    ``own`` holds each account's own balance per period end. It counts toward
    the tag of the account's nearest ancestor-or-self group carrying a valid
    tag (balance-sheet sections only).
    """
    bs = balance_sheet_accounts(hierarchy)
    tags = (
        bs.where(F.col("is_group"))
        .join(account.select("company", F.col("name").alias("account"), "schedule"), ["company", "account"])
        .where(F.col("schedule").isin(*SCHEDULE_TAGS))
        .select("company", F.col("account").alias("ancestor"), "schedule")
    )
    chains = bs.select("company", "account", F.posexplode("path").alias("_depth", "ancestor"))
    owner = (
        chains.join(tags, ["company", "ancestor"])
        .groupBy("company", "account")
        .agg(F.max_by("schedule", "_depth").alias("schedule"))
    )
    totals = own.join(owner, ["company", "account"]).groupBy("company", "schedule", "period_end").agg(money(F.sum("amount")).alias("amount"))
    groups = tags.groupBy("company", "schedule").agg(F.count(F.lit(1)).alias("groups"))
    return (
        period_grid(groups, periods)
        .join(totals, ["company", "schedule", "period_end"], "left")
        .select("company", "schedule", "period_end", F.coalesce("amount", zero()).alias("amount"), "groups")
    )
