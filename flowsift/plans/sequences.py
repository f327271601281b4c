"""Flow sequences as input for sequence models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from flowsift.functions.values import columns_to_array
from flowsift.operators.labels import learnable
from flowsift.operators.sequences import (
    WINDOW_LENGTH,
    validate_window_length,
    full_windows,
)
from flowsift.plans.inputs import read_host_flows, read_ground_truth
from flowsift.schemas import NUMERIC
from flowsift.sources.tables import read_table, stage, write_json
from flowsift.storage import job_dir

__all__ = ["sequence_windows", "host_sequence_windows"]


def sequence_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    length: int = WINDOW_LENGTH,
) -> DataFrame:
    """Group each split's usable flows, in file order, into tumbling windows with their first and last labels.

    An incomplete trailing window is dropped. Used and dropped row counts are reported per split.
    """
    validate_window_length(length)
    flows = learnable(read_table(spark, data_dir, "labelled_flows"))
    flows = stage(
        flows.select("split", "row_id", "y", columns_to_array(NUMERIC).alias("numbers"))
    )
    windows = full_windows(flows, ["split"], ["row_id"], length)

    n_dropped = count("*") % length
    counts = flows.groupBy("split").agg(
        (count("*") - n_dropped).alias("rows_used"), n_dropped.alias("rows_dropped")
    )
    write_json(counts, f"{job_dir(spark, out_dir)}/window_report")

    first_step = col("steps")[0]
    last_step = col("steps")[length - 1]
    return windows.select(
        "split",
        "window_no",
        first_step["row_id"].alias("first_row_id"),
        last_step["row_id"].alias("last_row_id"),
        first_step["y"].alias("y_first"),
        last_step["y"].alias("y_last"),
        col("steps.numbers").alias("flow_values"),
    )


def host_sequence_windows(
    spark: SparkSession, data_dir: str, *, length: int = WINDOW_LENGTH
) -> DataFrame:
    """Group each host's live flows, in event-time order, into tumbling windows labelled by the last flow's verdict."""
    flows = read_host_flows(spark, data_dir)
    flows = flows.select(
        "host_id", "event_time", "flow_id", columns_to_array(NUMERIC).alias("numbers")
    )
    ground_truth = read_ground_truth(spark, data_dir)
    labelled = stage(flows.join(ground_truth, "flow_id", "left"))

    first_step = col("steps")[0]
    last_step = col("steps")[length - 1]
    return full_windows(
        labelled, ["host_id"], ["event_time", "flow_id"], length
    ).select(
        "host_id",
        "window_no",
        first_step["event_time"].alias("start_time"),
        last_step["event_time"].alias("end_time"),
        col("steps.flow_id").alias("flow_ids"),
        col("steps.numbers").alias("flow_values"),
        last_step["y"].alias("y_last"),
    )
