"""Training run history jobs: run ledger, best runs and model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from flowsift.functions.decisions import PENDING
from flowsift.functions.values import finite_or_null
from flowsift.operators.dedup import first_row_per_key
from flowsift.sources import registry
from flowsift.sources.keyed_table import KeyedTable
from flowsift.sources.tables import read_table
from flowsift.storage import job_dir

__all__ = [
    "merge_run_ledger",
    "best_and_latest_runs",
    "register_model_versions",
    "approve_model_versions",
]

_LEDGER_SCHEMA = (
    "run_id bigint, entry_id bigint, model string, status string, "
    "params array<struct<name: string, setting: string>>, train_rows bigint, f1 double, "
    "training_seconds double, artifact_uri string, started_at timestamp_ntz, updated_at timestamp_ntz, "
    "n_entries bigint"
)
_STATE_COLUMNS = (
    "entry_id",
    "model",
    "status",
    "params",
    "train_rows",
    "f1",
    "training_seconds",
    "artifact_uri",
    "updated_at",
)


def _read_run_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    run_log = read_table(spark, data_dir, "run_log").withColumnRenamed(
        "logged_at", "updated_at"
    )
    return run_log.select("*", "metrics.f1", "metrics.training_seconds").select(
        "run_id", *_STATE_COLUMNS
    )


def _read_latest_run_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_row_per_key(
        _read_run_entries(spark, data_dir),
        ["run_id"],
        [desc("updated_at"), desc("entry_id")],
    )


def _merge_run_entries(entries: DataFrame) -> DataFrame:
    runs = entries.groupBy("run_id").agg(
        max_by(struct(*_STATE_COLUMNS), struct("updated_at", "entry_id")).alias(
            "state"
        ),
        F.min("started_at").alias("started_at"),
        F.sum("n_entries").alias("n_entries"),
    )
    return runs.select("run_id", "state.*", "started_at", "n_entries")


def merge_run_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    increments: int = 3,
) -> DataFrame:
    """Incrementally upsert the run log, in ``entry_id`` order, into a ledger of each run's latest state.

    Each increment is identified by its ``entry_id`` high-water mark, from which a rerun resumes. A late-arriving
    entry that is older than the stored state is counted but does not overwrite it.
    """
    if increments < 1:
        raise ValueError("The log must be merged in at least one increment")
    ledger = KeyedTable(
        spark, f"{job_dir(spark, out_dir)}/run_ledger", ["run_id"], _LEDGER_SCHEMA
    )
    pending = _read_run_entries(spark, data_dir)
    if high_water_mark := ledger.last_increment():
        pending = pending.filter(col("entry_id") > int(high_water_mark))

    min_id, max_id = pending.agg(F.min("entry_id"), F.max("entry_id")).first()
    if min_id is not None:
        for end_id in sorted(
            {
                min_id + (max_id - min_id) * i // increments
                for i in range(1, increments + 1)
            }
        ):
            entries = first_row_per_key(
                pending.filter(col("entry_id") <= end_id), ["entry_id"], ["updated_at"]
            )
            entries = entries.withColumns(
                {"started_at": col("updated_at"), "n_entries": lit(1)}
            )
            ledger.merge(entries, _merge_run_entries, str(end_id))
            pending = pending.filter(col("entry_id") > end_id)
    return ledger.read()


def best_and_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's run counts, its latest finished run and its finished run with the highest F1."""
    runs = _read_latest_run_states(spark, data_dir).withColumn(
        "f1", finite_or_null("f1")
    )
    is_finished = col("status") == "FINISHED"
    f1_sort_key = struct(-col("f1"), "updated_at", "run_id", "f1", "artifact_uri")
    model_summary = runs.groupBy("model").agg(
        count("*").alias("n_runs"),
        count_if(is_finished).alias("n_finished"),
        count_if(col("status") == "FAILED").alias("n_failed"),
        F.max(when(is_finished, struct("updated_at", "run_id", "f1"))).alias("latest"),
        F.min(when(is_finished & isnotnull("f1"), f1_sort_key)).alias("best"),
    )
    nested_fields = (
        "latest.run_id",
        "latest.f1",
        "best.run_id",
        "best.f1",
        "best.artifact_uri",
    )
    return model_summary.withColumns(
        {name.replace(".", "_"): col(name) for name in nested_fields}
    ).drop("latest", "best")


def register_model_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register each distinct artifact from finished runs that pass the release gate as pending approval."""
    finished_runs = _read_latest_run_states(spark, data_dir).filter(
        col("status") == "FINISHED"
    )
    candidates = finished_runs.select(
        "model",
        "artifact_uri",
        "run_id",
        "f1",
        col("updated_at").alias("registered_at"),
    )
    return registry.register(
        candidates, f"{job_dir(spark, out_dir)}/registry"
    ).withColumn("approval", lit(PENDING))


def approve_model_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record analysts' approval decisions in the registry, and resolve each model's serving and rollback versions.

    A version's latest decision takes precedence, so rejecting the serving version promotes the rollback version.
    """
    output_dir = job_dir(spark, out_dir)
    register_model_versions(spark, data_dir, output_dir)
    registry.record_decisions(
        read_table(spark, data_dir, "approvals"), f"{output_dir}/registry"
    )
    return registry.with_serving_versions(
        registry.read_registry(spark, f"{output_dir}/registry")
    ).drop("run_id", "f1")
