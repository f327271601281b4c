"""Streaming jobs on metric points, predictions and verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from flowsift.functions.metrics import confusion_cell
from flowsift.operators.alarms import observed_periods
from flowsift.operators.joins import lookup_join_materialized
from flowsift.operators.labels import get_latest_verdicts
from flowsift.schemas import TABLES
from flowsift.sources.keyed_table import KeyedTable
from flowsift.storage import job_dir, materialize
from flowsift.streaming.batches import on_each_batch
from flowsift.streaming.replay import DELIVERIES, run_stream

__all__ = ["stream_psi_alarm", "stream_late_labels"]


def stream_psi_alarm(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DELIVERIES,
    follow: bool = False,
) -> DataFrame:
    """Upsert the drift alarm state for each five-minute period. A late point updates the period it belongs to."""
    out = f"{job_dir(spark, out_dir)}/stream_psi_alarm"
    alarm_table = KeyedTable(
        spark,
        f"{out}/periods",
        ["dataset_id", "period_start"],
        "dataset_id string, period_start timestamp_ntz, n_points bigint, max_psi double, "
        "last_point_at timestamp_ntz, alarm_state string",
    )

    def build_writer(points: DataFrame) -> DataStreamWriter:
        return on_each_batch(
            observed_periods(points),
            lambda df, batch_id: alarm_table.upsert(df, str(batch_id)),
        )

    run_stream(
        spark, data_dir, out, ["metric_points"], build_writer, deliveries, follow
    )
    return alarm_table.read()


def stream_late_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DELIVERIES,
    follow: bool = False,
) -> DataFrame:
    """Join each prediction to the latest verdict for its flow, regardless of which arrives first.

    A stream-stream join cannot retract a match when a verdict is corrected, so both sides are
    persisted in tables and each micro-batch recomputes the join for only the affected flows.
    """
    out = f"{job_dir(spark, out_dir)}/stream_late_labels"
    pred_cols = ["prediction_id", "flow_id", "model", "prediction", "scored_at"]
    label_table = KeyedTable(
        spark,
        f"{out}/truths",
        ["flow_id"],
        f"{TABLES['verdicts']}, y int",
        clustered_by="flow_id",
    )
    match_table = KeyedTable(
        spark,
        f"{out}/matches",
        ["prediction_id"],
        "prediction_id bigint, flow_id bigint, model string, prediction int, scored_at timestamp_ntz, "
        "verdict_id bigint, y int, delay_seconds double, outcome string",
        clustered_by="flow_id",
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        new_verdicts = events.filter(isnotnull("verdict_id")).select(
            "verdict_id", "flow_id", "labelled_at", "label"
        )
        existing_verdicts = label_table.read(events.select("flow_id")).drop("y")
        latest = materialize(
            get_latest_verdicts(new_verdicts.unionByName(existing_verdicts))
        )
        labelled_flow_ids = new_verdicts.select("flow_id").distinct()
        label_table.upsert(
            latest.join(labelled_flow_ids, "flow_id", "left_semi"), str(batch_id)
        )

        new_predictions = events.filter(isnotnull("prediction_id")).select(*pred_cols)
        affected = new_predictions.unionByName(
            match_table.read(labelled_flow_ids).select(*pred_cols)
        ).distinct()
        delay = (
            (col("labelled_at") - col("scored_at"))
            .cast("decimal(20, 6)")
            .cast("double")
        )
        matched = lookup_join_materialized(
            affected, latest.drop("label"), ["flow_id"], "left", ["prediction_id"]
        ).select(
            *pred_cols,
            "verdict_id",
            "y",
            delay.alias("delay_seconds"),
            confusion_cell("y", "prediction").alias("outcome"),
        )
        match_table.upsert(matched, str(batch_id))

    def build_writer(predictions: DataFrame, verdicts: DataFrame) -> DataStreamWriter:
        return on_each_batch(
            predictions.select(*pred_cols).unionByName(
                verdicts, allowMissingColumns=True
            ),
            process_batch,
        )

    run_stream(
        spark,
        data_dir,
        out,
        ["prediction_log", "verdicts"],
        build_writer,
        deliveries,
        follow,
    )
    return match_table.read().drop("scored_at")
