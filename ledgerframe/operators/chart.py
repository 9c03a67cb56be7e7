"""Chart of accounts: tree resolution, validation, cycles and schedule tags.

A chart is an adjacency list (``parent_account`` names another account of the
same company). Every operator here is chart-sized, never ledger-sized. Trees are
resolved top-down, one level per join, from two kinds of seeds: roots (blank
parent) and accounts whose parent is missing from the chart, so the number of
joins is the chart's depth. Accounts reached from neither lie on, or hang
below, a parent cycle; only those are walked upward to find their loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.labels import SCHEDULE_TAGS, SECTIONS
from ledgerframe.functions.money import blank
from ledgerframe.sources.scratch import stage


def _nodes(account: DataFrame) -> DataFrame:
    return account.select(
        "company",
        F.col("name").alias("account"),
        "parent_account",
        F.col("root_type").alias("own_root_type"),
        (F.col("is_group") == 1).alias("is_group"),
    )


def resolve_tree(account: DataFrame) -> DataFrame:
    """Resolve every account of every chart.

    Returns one row per account row with ``status`` 'root_chain' (its parents
    lead to a root), 'missing_parent' (they lead to a parent name absent from
    the company's chart) or 'cycle' (they loop). For root chains: ``depth``,
    ``path`` (names from the root down), ``root_account``, the root's own
    ``root_root_type`` and the resolved ``root_type`` (own non-null value, else
    the nearest ancestor's).
    """
    nodes = _nodes(account)
    names = nodes.select("company", F.col("account").alias("parent_account"), F.lit(True).alias("_known"))
    seeds = (
        nodes.join(names, ["company", "parent_account"], "left")
        .where(blank("parent_account") | F.col("_known").isNull())
        .select(
            "company",
            "account",
            F.when(blank("parent_account"), F.lit("root_chain")).otherwise(F.lit("missing_parent")).alias("status"),
            F.lit(0).alias("depth"),
            F.array("account").alias("path"),
            F.col("own_root_type").alias("root_type"),
            F.col("own_root_type").alias("root_root_type"),
        )
    )
    # Each level is written once, so that no level repeats the joins of those above it.
    frontier = stage(seeds)
    reached = frontier
    while not frontier.isEmpty():
        frontier = stage(
            nodes.alias("c")
            .join(
                frontier.alias("p"),
                (F.col("c.company") == F.col("p.company")) & (F.col("c.parent_account") == F.col("p.account")),
            )
            .select(
                F.col("c.company").alias("company"),
                F.col("c.account").alias("account"),
                F.col("p.status").alias("status"),
                (F.col("p.depth") + 1).alias("depth"),
                F.concat(F.col("p.path"), F.array(F.col("c.account"))).alias("path"),
                F.coalesce(F.col("c.own_root_type"), F.col("p.root_type")).alias("root_type"),
                F.col("p.root_root_type").alias("root_root_type"),
            )
        )
        reached = reached.unionByName(frontier)
    return (
        nodes.join(reached, ["company", "account"], "left")
        .select(
            "company",
            "account",
            "parent_account",
            "is_group",
            "own_root_type",
            F.coalesce("status", F.lit("cycle")).alias("status"),
            "depth",
            "path",
            "root_type",
            "root_root_type",
        )
    )


HIERARCHY_COLUMNS = ["company", "account", "depth", "path", "position", "root_type", "is_group"]


def with_positions(tree: DataFrame) -> DataFrame:
    """Add ``position``: the 1-based pre-order rank among the company's accounts reached from a root.

    Siblings come in ascending name order; ordering the root-to-account name
    paths as arrays gives exactly that order (a parent's path is a prefix of its
    children's). Accounts not reached from a root get no position.
    """
    reached_first = Window.partitionBy("company", F.col("status") == "root_chain").orderBy("path")
    return tree.withColumn(
        "position",
        F.when(F.col("status") == "root_chain", F.row_number().over(reached_first)).cast("int"),
    )


def reached(tree: DataFrame) -> DataFrame:
    """The hierarchy rows of a positioned tree: accounts whose parents lead to a root."""
    return tree.where(F.col("status") == "root_chain").select(*HIERARCHY_COLUMNS)


def account_hierarchy(account: DataFrame, tree: DataFrame | None = None) -> DataFrame:
    """Accounts reachable from a root, with depth, path and pre-order position."""
    tree = resolve_tree(account) if tree is None else tree
    if "position" not in tree.columns:
        tree = with_positions(tree)
    return reached(tree)


def chart_load_validate(account: DataFrame, tree: DataFrame | None = None) -> DataFrame:
    """One row per account row with depth, root and resolved root type, or its defect."""
    tree = resolve_tree(account) if tree is None else tree
    reached = F.col("status") == "root_chain"
    issue = (
        F.when(F.col("status") == "missing_parent", F.lit("missing_parent"))
        .when(F.col("status") == "cycle", F.lit("cycle"))
        .when(F.col("root_root_type").isNull(), F.lit("no_root_type"))
        .when(
            F.col("own_root_type").isNotNull() & (F.col("own_root_type") != F.col("root_root_type")),
            F.lit("root_type_conflict"),
        )
    )
    return tree.select(
        "company",
        "account",
        "parent_account",
        F.when(reached, F.col("depth")).cast("int").alias("depth"),
        F.when(reached, F.col("path")[0]).alias("root_account"),
        F.when(reached, F.col("root_type")).alias("root_type"),
        issue.alias("issue"),
    )


def closure(hierarchy: DataFrame) -> DataFrame:
    """Ancestor-or-self pairs ``(company, account, ancestor)`` from the resolved paths."""
    return hierarchy.select("company", "account", F.explode("path").alias("ancestor"))


def account_cycles(account: DataFrame, tree: DataFrame | None = None) -> DataFrame:
    """Accounts whose parent chain loops, whether they are on the loop, and its size.

    Only accounts whose chain reaches neither a root nor a missing parent are
    walked. Each walk climbs one parent per join, remembering the accounts it
    passed, and stops at the first account it meets again: that account is on
    the loop, the loop is the part of the walk from its first visit, and the
    walked account is on the loop exactly when it is the one met again.
    """
    tree = resolve_tree(account) if tree is None else tree
    looping = tree.where(F.col("status") == "cycle").select("company", "account", "parent_account")
    parents = looping.select("company", F.col("account").alias("cur"), F.col("parent_account").alias("up"))
    walking = looping.select("company", "account", F.col("account").alias("cur"), F.array("account").alias("seen"))
    finished = []
    while not walking.isEmpty():
        # Each step is materialised so the walk's plan stays flat however long it runs.
        step = stage(walking.join(parents, ["company", "cur"]).select("company", "account", F.col("up").alias("cur"), "seen"))
        again = F.array_contains("seen", F.col("cur"))
        finished.append(step.where(again))
        walking = step.where(~again).select("company", "account", "cur", F.concat("seen", F.array("cur")).alias("seen"))
    if not finished:
        return walking.select(
            "company", "account", F.lit(True).alias("on_cycle"), F.lit(0).cast("int").alias("cycle_size")
        )
    done = finished[0]
    for f in finished[1:]:
        done = done.unionByName(f)
    first_visit = F.array_position("seen", F.col("cur"))
    return done.select(
        "company",
        "account",
        (F.col("cur") == F.col("account")).alias("on_cycle"),
        (F.size("seen") - first_visit + 1).cast("int").alias("cycle_size"),
    )


def tag_status(schedule: Column, is_group: Column) -> Column:
    valid = schedule.isin(*SCHEDULE_TAGS)
    return (
        F.when(blank(schedule), F.lit("none"))
        .when(valid & is_group, F.lit("valid"))
        .when(valid, F.lit("on_leaf"))
        .otherwise(F.lit("invalid"))
    )


def schedule_tag_clean(account: DataFrame) -> DataFrame:
    """Classify every stored schedule tag and keep it only when valid on a group."""
    is_group = F.col("is_group") == 1
    status = tag_status(F.col("schedule"), is_group)
    return account.select(
        "company",
        F.col("name").alias("account"),
        is_group.alias("is_group"),
        F.col("schedule").alias("schedule_raw"),
        F.when(status == "valid", F.col("schedule")).alias("schedule"),
        status.alias("tag_status"),
    )


def stored_tags(account: DataFrame) -> DataFrame:
    """Stored non-empty tags by account name, unvalidated, over all charts."""
    return account.where(~blank("schedule")).select(F.col("name").alias("account"), "schedule")


def balance_sheet_accounts(hierarchy: DataFrame) -> DataFrame:
    return hierarchy.where(F.col("root_type").isin(*SECTIONS))


def group_company_closure(company: DataFrame) -> DataFrame:
    """Ancestor closure of the company tree, walking ``parent_company`` upward.

    A walk stops at a blank parent, at a name that is not a company, or before
    revisiting a company of its own walk.
    """
    parents = company.select(F.col("name").alias("ancestor"), F.col("parent_company").alias("up"))
    known = company.select(F.col("name").alias("up"))
    frontier = stage(company.select(
        F.col("name").alias("company"),
        F.col("name").alias("ancestor"),
        F.lit(0).alias("distance"),
        F.array("name").alias("seen"),
    ))
    out = frontier
    while not frontier.isEmpty():
        frontier = stage(
            frontier.join(parents, "ancestor")
            .where(~blank("up"))
            .join(known, "up")
            .where(~F.array_contains("seen", F.col("up")))
            .select(
                "company",
                F.col("up").alias("ancestor"),
                (F.col("distance") + 1).alias("distance"),
                F.concat("seen", F.array("up")).alias("seen"),
            )
        )
        out = out.unionByName(frontier)
    return out.select("company", "ancestor", F.col("distance").cast("int").alias("distance"))
