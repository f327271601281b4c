"""Data quality jobs for labelled and live flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnan,
    isnull,
    lit,
    to_date,
    when,
)

from flowsift.functions.labels import clean_label
from flowsift.functions.values import has_usable_features
from flowsift.operators.dedup import count_deliveries, deduplicate_flows
from flowsift.operators.long_form import feature_slots, explode_features
from flowsift.operators.partitioning import union_all
from flowsift.plans.inputs import read_ground_truth
from flowsift.schemas import FEATURES
from flowsift.sources.tables import read_table, write_table
from flowsift.storage import job_dir

__all__ = [
    "nonfinite_feature_check",
    "daily_quality_profile",
    "dedup_flows",
    "split_leakage",
    "distinct_flows_approx",
]

FLOW_SUMMARY_COLUMNS = (
    "flow_id",
    "record_id",
    "host_id",
    "event_time",
    "ingest_time",
    "service",
    "src_bytes",
    "dst_bytes",
)
# 2^14 registers give the distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14


def nonfinite_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, NaN and infinite values of every numeric feature in both flow tables."""
    count_exprs = {
        "n_rows": count("*"),
        "n_null": count_if(isnull("value")),
        "n_nan": count_if(isnan("value")),
        "n_infinite": count_if(F.abs("value") == float("inf")),
    }

    def count_nonfinite_values(table: str) -> DataFrame:
        values = explode_features(read_table(spark, data_dir, table))
        slot_counts = values.groupBy("slot").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        feature_counts = (
            feature_slots(spark).join(slot_counts, "slot", "left").fillna(0)
        )
        return feature_counts.select(
            lit(table).alias("source_table"), "feature", *count_exprs
        )

    counts = union_all(
        count_nonfinite_values(table) for table in ("labelled_flows", "live_flows")
    )
    return counts.withColumn("passed", F.expr("n_null + n_nan + n_infinite = 0"))


def daily_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile live flows by ingest day: volume, duplicates, nulls, unusable rows and label distribution."""
    error_conditions = {
        "n_null_host": isnull("host_id"),
        "n_null_event_time": isnull("event_time"),
        "n_error_rows": ~has_usable_features(),
    }
    live_flows = read_table(spark, data_dir, "live_flows")
    flow_counts = live_flows.groupBy(
        to_date("ingest_time").alias("ingest_day"), "flow_id"
    ).agg(
        count("*").alias("n_rows"),
        *(
            count_if(condition).alias(name)
            for name, condition in error_conditions.items()
        ),
    )
    ground_truth = read_ground_truth(spark, data_dir)
    return (
        flow_counts.join(ground_truth, "flow_id", "left")
        .groupBy("ingest_day")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_flows"),
            ((F.sum("n_rows") - count("*")) / F.sum("n_rows")).alias("duplicate_share"),
            *(F.sum(name).alias(name) for name in error_conditions),
            count_if(col("y") == 0).alias("n_normal"),
            count_if(col("y") == 1).alias("n_attack"),
            count_if(isnull("y")).alias("n_unlabelled"),
        )
    )


def dedup_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate live flows and write each earliest arrival with the flow's row and distinct record counts."""
    live_flows = read_table(spark, data_dir, "live_flows")
    deduplicated = deduplicate_flows(live_flows).join(
        count_deliveries(live_flows), "flow_id"
    )
    stored = write_table(deduplicated, f"{job_dir(spark, out_dir)}/flows")
    return stored.select(*FLOW_SUMMARY_COLUMNS, "n_copies", "n_sendings")


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical records, including the label, that occur in both the training and test splits."""
    splits = ("train", "test")
    flows = read_table(spark, data_dir, "labelled_flows").filter(
        col("split").isin(*splits)
    )
    row_id_by_split = {
        split: when(col("split") == split, col("row_id")) for split in splits
    }
    records = flows.groupBy(*FEATURES, "difficulty", clean_label().alias("label")).agg(
        *(
            F.min(row_id).alias(f"first_{split}_row")
            for split, row_id in row_id_by_split.items()
        ),
        *(
            count(row_id).alias(f"n_{split}")
            for split, row_id in row_id_by_split.items()
        ),
    )
    leaked = records.filter("n_train > 0 AND n_test > 0")
    return leaked.select(
        "first_train_row", "first_test_row", "n_train", "n_test", "label"
    )


def distinct_flows_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct flow and host counts in one scan using HyperLogLog sketches."""

    def estimate_cardinality(sketch: Column) -> Column:
        # Union the sketch with itself, because an unmerged sketch's estimate depends on input order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    live_flows = read_table(spark, data_dir, "live_flows")
    daily_sketches = live_flows.groupBy(to_date("ingest_time").alias("ingest_day")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("flow_id", _SKETCH_BITS).alias("flows"),
        hll_sketch_agg("host_id", _SKETCH_BITS).alias("hosts"),
    )
    cumulative_window = Window.orderBy("ingest_day")
    daily_sketches = daily_sketches.withColumns(
        {
            f"all_{name}": hll_union_agg(name).over(cumulative_window)
            for name in ("flows", "hosts")
        }
    )
    return daily_sketches.select(
        "ingest_day",
        "n_rows",
        estimate_cardinality(col("flows")).alias("n_flows"),
        estimate_cardinality(col("hosts")).alias("n_hosts"),
        estimate_cardinality(col("all_flows")).alias("flows_to_date"),
        estimate_cardinality(col("all_hosts")).alias("hosts_to_date"),
    )
