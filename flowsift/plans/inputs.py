"""Input table readers shared by several jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, to_date

from flowsift.functions.values import has_usable_features
from flowsift.operators.dedup import deduplicate_flows
from flowsift.operators.labels import get_latest_verdicts, learnable, with_ground_truth
from flowsift.sources.tables import read_table


def read_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attack_families")


def read_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the labelled flows for one split, such as 'train' or 'test'."""
    return read_table(spark, data_dir, "labelled_flows").filter(col("split") == split)


def read_usable_flows(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read a split's flows that have a label and usable features, adding the target column ``y``."""
    return learnable(read_split(spark, data_dir, split))


def read_live_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate live flows, keeping the earliest arrival of each."""
    return deduplicate_flows(read_table(spark, data_dir, "live_flows"))


def read_host_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live flows that have a host, an event time and usable features, as host timelines require."""
    return (
        read_live_flows(spark, data_dir)
        .dropna(subset=["host_id", "event_time"])
        .filter(has_usable_features())
    )


def read_daily_flows(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Read deduplicated live flows and add ``event_day``, dropping flows with a null event time.

    If ``day`` is given, other days' rows are read only to find the ID of each flow's earliest arrival.
    """
    flows = read_live_flows(spark, data_dir)
    if day:
        day_flows = read_table(spark, data_dir, "live_flows").filter(
            to_date("event_time") == day
        )
        join_keys = ["flow_id", "record_id"]
        flows = deduplicate_flows(day_flows).join(
            flows.select(*join_keys), join_keys, "left_semi"
        )
    return flows.filter(isnotnull("event_time")).withColumn(
        "event_day", to_date("event_time")
    )


def read_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the target ``y`` from the latest analyst verdict for each reviewed ``flow_id``."""
    return get_latest_verdicts(read_table(spark, data_dir, "verdicts")).select(
        "flow_id", "y"
    )


def read_predictions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated predictions with ``prediction_id`` and the given columns."""
    return (
        read_table(spark, data_dir, "prediction_log")
        .select("prediction_id", *columns)
        .distinct()
    )


def read_labelled_predictions(
    spark: SparkSession, data_dir: str, *columns: str, how: str = "inner"
) -> DataFrame:
    """Read deduplicated predictions with the given columns, joined to each flow's ground truth ``y``."""
    return with_ground_truth(
        read_predictions(spark, data_dir, "flow_id", *columns),
        read_ground_truth(spark, data_dir),
        how,
    )
