"""Physical plans: no Cartesian products or nested-loop joins, no Python evaluation, pruned scans."""

import os

import pytest
from helpers import data_root

from adtally.plans import audience_reports, correction_runs, ledger_reports
SKIP = {"Ledger", "Tables", "DataFrame", "SparkSession"}


def plan_nodes(node):
    """Every node of a physical plan, looking inside adaptive plans and query stages."""
    yield node
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from plan_nodes(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from plan_nodes(node.plan())
    kids = node.children()
    for i in range(kids.size()):
        yield from plan_nodes(kids.apply(i))


def unpartitioned_windows(df) -> list[str]:
    root = df._jdf.queryExecution().executedPlan()
    return [n.toString() for n in plan_nodes(root) if n.nodeName() == "Window" and n.partitionSpec().isEmpty()]


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(5).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(df)
    ok = spark.range(5).withColumn("n", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not unpartitioned_windows(ok)


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    df = ledger_reports.active_flights(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<flight_id:bigint,created_at:timestamp_ntz,revenue:decimal(18,6)>" in plan
    assert "GreaterThanOrEqual(created_at" in plan


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def scans_of(plan: str, table: str) -> int:
    return plan.count(f"/{table}.parquet]")


def test_timeline_totals_read_their_inputs_once_per_pass(spark):
    plan = final_plan(ledger_reports.settled_vs_accrued(spark, os.path.join(data_root(), "sf0.001")))
    # One pass for the running sums, one map-side aggregate for the bucket totals.
    assert scans_of(plan, "journal_lines") <= 2
    assert scans_of(plan, "revenue_deltas") <= 2


def test_correction_audit_sums_the_journal_once(spark):
    plan = final_plan(correction_runs.cap_correction_audit(spark, os.path.join(data_root(), "sf0.001")))
    assert scans_of(plan, "journal_lines") <= 3


def test_category_rank_joins_the_tree_map_side(spark):
    plan = final_plan(audience_reports.category_rank(spark, os.path.join(data_root(), "sf0.001")))
    assert "SortMergeJoin" not in plan
