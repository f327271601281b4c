"""Streaming jobs on live flows. Each job deduplicates flows, no matter how late retries arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from flowsift.functions.decisions import access_decision, risk_score
from flowsift.functions.values import (
    columns_to_array,
    has_usable_features,
    timestamp_ntz_literal,
    utc_now,
)
from flowsift.operators import psi
from flowsift.operators.dedup import ARRIVAL_ORDER
from flowsift.operators.joins import lookup_join_materialized
from flowsift.operators.sequences import WINDOW_LENGTH, build_tumbling_windows
from flowsift.plans.detection import saved_forest
from flowsift.plans.inputs import read_split
from flowsift.plans.quality import FLOW_SUMMARY_COLUMNS
from flowsift.schemas import NUMERIC, TABLES
from flowsift.sources.keyed_table import KeyedTable
from flowsift.sources.reports import publish_max_psi
from flowsift.sources.tables import read_if_exists, write_table
from flowsift.storage import cached, exists, job_dir, materialize
from flowsift.streaming.batches import BatchHandler, append_batch, on_new_flows
from flowsift.streaming.replay import DELIVERIES, run_stream

__all__ = [
    "stream_dedup_flows",
    "stream_score_flows",
    "stream_feature_drift",
    "stream_host_sequences",
]

_DAILY_PSI_SCHEMA = "ingest_day date, slot int, feature string, n_values bigint, counts array<bigint>, psi double, status string"
_HOST_SCHEMA = (
    "host_id bigint, next_window bigint, waiting array<struct<"
    "ingest_time: timestamp_ntz, record_id: bigint, flow_id: bigint, numbers: array<double>, batch: bigint>>"
)
_SEQUENCE_SCHEMA = (
    "host_id bigint, window_no bigint, opened_at timestamp_ntz, closed_at timestamp_ntz, "
    "flow_ids array<bigint>, flow_values array<array<double>>"
)


def _run_on_new_flows(
    spark: SparkSession,
    data_dir: str,
    out: str,
    handle: BatchHandler,
    deliveries: int,
    follow: bool,
) -> None:
    run_stream(
        spark,
        data_dir,
        out,
        ["live_flows"],
        partial(on_new_flows, handle=handle),
        deliveries,
        follow,
    )


def stream_dedup_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DELIVERIES,
    follow: bool = False,
) -> DataFrame:
    """Deduplicate flows, appending the first record of each to a table exactly once."""
    out = f"{job_dir(spark, out_dir)}/stream_dedup_flows"

    def process_batch(flows: DataFrame, batch_id: int) -> None:
        append_batch(flows, f"{out}/flows", batch_id)

    _run_on_new_flows(spark, data_dir, out, process_batch, deliveries, follow)
    return read_if_exists(spark, f"{out}/flows", TABLES["live_flows"]).select(
        *FLOW_SUMMARY_COLUMNS
    )


def stream_score_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    deliveries: int = DELIVERIES,
    follow: bool = False,
) -> DataFrame:
    """Score incoming flows with a saved detector and assign alert decisions. Invalid flows are quarantined.

    If ``model_dir`` is not given, the job uses its own forest model, training it first if necessary.
    """
    out_dir = job_dir(spark, out_dir)
    out = f"{out_dir}/stream_score_flows"
    detector = saved_forest(spark, data_dir, out_dir, model_dir)

    def score(flows: DataFrame) -> DataFrame:
        """Score rows before the shuffle, so only rejected rows are sorted, shuffled and cached with all columns."""
        passthrough_cols = ("flow_id", *ARRIVAL_ORDER)
        is_valid = has_usable_features()
        scores = detector.score(flows.filter(is_valid), *passthrough_cols).select(
            *passthrough_cols, "p_attack", "prediction"
        )
        invalid_flows = flows.filter(~is_valid).select(
            *passthrough_cols, struct("*").alias("rejected")
        )
        return scores.unionByName(invalid_flows, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            batch_df.filter(isnotnull("rejected")).select("rejected.*"),
            f"{out}/quarantine",
            batch_id,
        )
        predictions = batch_df.filter(isnull("rejected")).select(
            "flow_id",
            "record_id",
            "p_attack",
            "prediction",
            access_decision(risk_score(col("p_attack"))).alias("decision"),
            lit(detector.version).alias("model_version"),
            timestamp_ntz_literal(utc_now()).alias("scored_at"),
        )
        append_batch(predictions, f"{out}/predictions", batch_id)

    run_stream(
        spark,
        data_dir,
        out,
        ["live_flows"],
        lambda df: on_new_flows(df, process_batch, score),
        deliveries,
        follow,
    )
    id_schema = "flow_id bigint, record_id bigint"
    scored = read_if_exists(
        spark,
        f"{out}/predictions",
        f"{id_schema}, p_attack double, prediction int, decision string",
    )
    rejected = read_if_exists(spark, f"{out}/quarantine", id_schema).withColumn(
        "accepted", lit(False)
    )
    results = scored.withColumn("accepted", lit(True)).unionByName(
        rejected, allowMissingColumns=True
    )
    return results.select(
        "flow_id", "record_id", "accepted", "p_attack", "prediction", "decision"
    )


def stream_feature_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DELIVERIES,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update PSI per ingest day and feature, and publish MaxPSI for the updated days.

    The baseline is fitted once and persisted. Daily state holds only bin counts, not the flows themselves.
    """
    out = f"{job_dir(spark, out_dir)}/stream_feature_drift"
    if not exists(spark, f"{out}/baseline/_SUCCESS"):
        write_table(
            psi.fit_baseline(read_split(spark, data_dir, "train")), f"{out}/baseline"
        )
    baseline = spark.read.parquet(f"{out}/baseline")
    key_cols = ["ingest_day", "slot"]
    drift_table = KeyedTable(spark, f"{out}/daily_psi", key_cols, _DAILY_PSI_SCHEMA)

    def recompute_psi(df: DataFrame) -> DataFrame:
        counts = array(
            *(F.sum(col("counts")[bin_index]) for bin_index in range(psi.N_BINS))
        )
        totals = df.groupBy(*key_cols).agg(
            F.sum("n_values").alias("n_values"), counts.alias("counts")
        )
        return psi.closed_psi(totals, baseline).select(
            *key_cols, "feature", "n_values", "counts", "psi", "status"
        )

    def process_batch(flows: DataFrame, batch_id: int) -> None:
        flows = flows.withColumn("ingest_day", to_date("ingest_time"))
        with cached(
            psi.count_bins(flows, baseline, ["ingest_day"]).select(
                *key_cols, "n_values", "counts"
            )
        ) as counts:
            drift_table.merge(counts, recompute_psi, str(batch_id))
            max_psi = (
                drift_table.read(counts.select("ingest_day"))
                .groupBy("ingest_day")
                .agg(F.max("psi").alias("max_psi"))
            )
            publish_max_psi(
                max_psi, out, col("ingest_day"), col("ingest_day"), utc_now()
            )

    _run_on_new_flows(spark, data_dir, out, process_batch, deliveries, follow)
    return drift_table.read().select(
        "ingest_day", "feature", "n_values", "psi", "status"
    )


def stream_host_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DELIVERIES,
    follow: bool = False,
) -> DataFrame:
    """Append a sequence for a host as soon as it has accumulated 20 new valid flows.

    A state table stores each host's next window number and up to 19 buffered flows. Unlike per-key
    streaming state, this lets the flows of a skewed host be spread across many tasks.
    """
    out = f"{job_dir(spark, out_dir)}/stream_host_sequences"
    state_table = KeyedTable(spark, f"{out}/hosts", ["host_id"], _HOST_SCHEMA)

    def process_batch(flows: DataFrame, batch_id: int) -> None:
        if state_table.has_increment(str(batch_id)):
            return
        new_flows = (
            flows.filter("usable")
            .drop("usable")
            .withColumn("batch", lit(batch_id).cast("bigint"))
        )
        state = materialize(state_table.read(new_flows.select("host_id")))
        pending_flows = new_flows.unionByName(
            state.select("host_id", inline("waiting"))
        )
        windows = build_tumbling_windows(
            pending_flows, ["host_id"], ["batch", *ARRIVAL_ORDER], WINDOW_LENGTH
        )
        windows = lookup_join_materialized(
            windows, state.drop("waiting"), ["host_id"], "left", spread_by=["window_no"]
        )
        windows = windows.withColumn(
            "window_no", col("window_no") + coalesce("next_window", lit(0))
        )
        with cached(windows):
            is_full = size("steps") == WINDOW_LENGTH
            sequences = windows.filter(is_full).select(
                "host_id",
                "window_no",
                element_at("steps.ingest_time", 1).alias("opened_at"),
                element_at("steps.ingest_time", -1).alias("closed_at"),
                col("steps.flow_id").alias("flow_ids"),
                col("steps.numbers").alias("flow_values"),
            )
            append_batch(sequences, f"{out}/sequences", batch_id)
            updated_state = windows.groupBy("host_id").agg(
                F.max(col("window_no") + is_full.cast("int")).alias("next_window"),
                first(when(~is_full, col("steps")), ignorenulls=True).alias("waiting"),
            )
            state_table.upsert(updated_state, str(batch_id))

    def build_writer(flows: DataFrame) -> DataStreamWriter:
        is_valid = (isnotnull("host_id") & has_usable_features()).alias("usable")
        steps = flows.select(
            "host_id",
            *ARRIVAL_ORDER,
            "flow_id",
            columns_to_array(NUMERIC).alias("numbers"),
            is_valid,
        )
        return on_new_flows(steps, process_batch)

    run_stream(spark, data_dir, out, ["live_flows"], build_writer, deliveries, follow)
    return read_if_exists(spark, f"{out}/sequences", _SEQUENCE_SCHEMA).drop("batch")
