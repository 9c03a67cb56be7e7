"""Laws the statements obey on the shipped tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerframe.operators import presentation as P
from ledgerframe.plans import jobs
from ledgerframe.plans import statements as ST
from ledgerframe.sources.tables import Tables


def test_total_credit_equals_assets(spark, odd):
    lines = jobs.balance_sheet(spark, odd)
    credit = lines.where("row_kind = 'total_credit'").select("company", "period_end", F.col("amount").alias("c"))
    assets = lines.where("row_kind = 'section_total' and root_type = 'Asset'").select(
        "company", "period_end", F.col("amount").alias("a")
    )
    joined = credit.join(assets, ["company", "period_end"], "full")
    assert joined.where("c is null or a is null or c != a").count() == 0


def test_groups_equal_own_postings_plus_children(spark, odd):
    t = Tables.read(spark, odd)
    prep = ST.prepare(t, jobs.STANDARD)
    st = ST.core_statement(prep)
    lines = st.lines.where("row_kind = 'account'")
    children = lines.groupBy("company", F.col("parent_account").alias("account"), "period_end").agg(
        F.sum("amount").alias("children")
    )
    own = (
        prep.sums.where(F.col("root_type").isin("Asset", "Liability", "Equity"))
        .select("company", "account", "root_type", F.posexplode("amounts").alias("period_idx", "dc"))
        .withColumn("own", F.when(F.col("root_type") == "Asset", F.col("dc")).otherwise(-F.col("dc")))
    )
    ends = lines.select("period_idx", "period_end").distinct()
    own = own.join(ends, "period_idx").select("company", "account", "period_end", "own")
    check = (
        lines.join(children, ["company", "account", "period_end"], "left")
        .join(own, ["company", "account", "period_end"], "left")
        .where(F.col("amount") != F.coalesce("children", F.lit(0)) + F.coalesce("own", F.lit(0)))
    )
    assert check.count() == 0


def test_level_cut_changes_no_amount(spark, odd):
    lines = jobs.balance_sheet(spark, odd)
    cut = P.level_filter(lines, 2)
    changed = cut.join(lines.select("company", "row_no", "period_end", F.col("amount").alias("full")),
                       ["company", "row_no", "period_end"])
    assert changed.where(~F.col("amount").eqNullSafe(F.col("full"))).count() == 0


def test_input_order_and_partitioning_do_not_matter(spark, odd, tmp_path):
    gl = Tables.read(spark, odd).gl_entry
    shuffled = tmp_path / "shuffled"
    for name in ("account", "company", "cost_center", "fiscal_year", "currency_exchange", "prepared_report"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(str(shuffled / f"{name}.parquet"))
    gl.repartition(13, F.rand(7)).write.parquet(str(shuffled / "gl_entry.parquet"))
    a = sorted(tuple(r) for r in jobs.balance_sheet(spark, odd).collect())
    b = sorted(tuple(r) for r in jobs.balance_sheet(spark, str(shuffled)).collect())
    assert a == b
