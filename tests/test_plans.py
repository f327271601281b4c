"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from flowsift.operators.dedup import deduplicate_flows
from flowsift.operators.joins import lookup_join
from flowsift.operators.partitioning import spread
from flowsift.plans import drift, exploration, messages
from flowsift.sources.tables import read_table


def _get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir, capsys):
    assert "ReadSchema: struct<split:string,label:string>" in _get_query_plan(
        exploration.class_balance(spark, small_dir), capsys
    )
    assert "EqualTo(split,train)" in _get_query_plan(
        exploration.numeric_summary(spark, small_dir), capsys
    )


def test_duplicate_flows_are_dropped_before_shuffle(spark, small_dir, capsys):
    plan = _get_query_plan(
        deduplicate_flows(read_table(spark, small_dir, "live_flows")), capsys
    )
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


def test_drift_and_message_checks_run_in_jvm_with_single_scan(spark, small_dir, capsys):
    for job in (drift.feature_drift_smoothed, messages.record_contract_check):
        plan = _get_query_plan(job(spark, small_dir), capsys)
        assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
        assert plan.count("ReadSchema") == 1


def test_spread_repartitions_only_with_fewer_partitions_than_cores(spark):
    n_cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == n_cores
    partitioned_df = spark.range(100, numPartitions=n_cores + 1)
    assert spread(partitioned_df) is partitioned_df


def test_small_lookup_table_is_broadcast(spark, capsys):
    df = spark.range(100).withColumn("key", col("id") % 5)
    assert "BroadcastHashJoin" in _get_query_plan(
        lookup_join(df, spark.range(5).toDF("key"), ["key"], "inner", ["id"]), capsys
    )


def test_large_lookup_join_distributes_hot_key_and_preserves_all_rows(
    spark, without_broadcasts, capsys
):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    df = spark.range(600_000).withColumn("key", join_key)
    lookup_df = spark.range(0, 600_000, 7).selectExpr("int(id) AS key", "-id AS value")
    joined_df = lookup_join(df, lookup_df, ["key"], "left", ["id"]).withColumn(
        "task", spark_partition_id()
    )
    assert "Broadcast" not in _get_query_plan(joined_df, capsys)

    is_correct = col("value").eqNullSafe(when(col("key") % 7 == 0, -col("key")))
    partition_stats = (
        joined_df.groupBy("task")
        .agg(count_if(is_correct), count_if(col("key") == 7), F.max("id"))
        .collect()
    )
    assert sum(stats[1] for stats in partition_stats) == 600_000
    assert max(stats[2] for stats in partition_stats) < 200_000 / 2
