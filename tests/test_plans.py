"""Table plans: no Cartesian products, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import re

import pytest

from pyspark.sql import functions as F
from matchlens.operators import scan
from matchlens.plans import batch
from tests.conftest import data_folder
from tests.feeds import topic

JOBS = [
    "snapshots",
    "health_gains",
    "team_total_level",
    "team_territory_area",
    "damage_sliding_window",
    "damage_tumbling_window",
    "damage_gain_interval_join",
    "attack_efficiency_rows",
    "combat_context",
    "hero_kda",
    "match_timeline",
    "match_hero_summary",
    "late_combat_rows",
    "latency_summary",
    "throughput_summary",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_product_or_row_python(spark, name):
    plan = _plan(getattr(batch, name)(spark, data_folder("sf0.001")))
    for operator in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]:
        assert operator not in plan


def test_decode_reads_only_record_columns_it_needs(spark):
    plan = _plan(batch.damage_events(spark, data_folder("sf0.001")))
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in plan


def test_interval_join_is_an_equi_join_on_time_buckets(spark):
    plan = _plan(batch.damage_gain_interval_join(spark, data_folder("sf0.001")))
    joins = [line for line in plan.splitlines() if "Join" in line and "_reach" in line]
    assert joins, plan


def test_larger_tables_are_scanned_by_more_tasks(spark, monkeypatch):
    """However few shuffle partitions the session has, no task of a scan gets many rows."""
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100, raising=False)
    rows = spark.range(4000).select((F.col("id") % 400).alias("key"), F.col("id").alias("at"))
    totals = scan.running(rows, ["key"], ["at"], [scan.Running("total", "sum", F.lit(1))])
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # these few rows would be broadcast themselves
    try:
        per_task = totals.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.max("total").alias("most")).collect()
    finally:
        spark.conf.set(threshold, usual)
    assert sum(task["rows"] for task in per_task) == 4000
    assert max(task["rows"] for task in per_task) <= 300
    assert max(task["most"] for task in per_task) == 10


def test_groupings_get_more_tasks_for_larger_topics(spark, monkeypatch, tmp_path):
    """However few shuffle partitions the session has, a large topic's shuffles start with enough."""
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 5)
    records = topic(spark, "combatlog", [(f"1/damage/npc_dota_hero_{i}/x/{i}", i) for i in range(200)])
    records.write.parquet(str(tmp_path / "combat_feed.parquet"))
    try:
        plan = _plan(batch.damage_tumbling_window(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    assert re.findall(r"hashpartitioning\(.*, (\d+)\)", plan) == ["40"]
