"""Read and write drift report files, and publish metric points for the drift alarm."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    to_json,
    transform,
    try_variant_get,
    xxhash64,
)

from flowsift.functions.decisions import MAX_PSI
from flowsift.functions.documents import parse_json_object
from flowsift.functions.values import timestamp_ntz_literal
from flowsift.operators.drift_reports import build_nested_report
from flowsift.operators.partitioning import with_columns_evaluated_once
from flowsift.schemas import NSL
from flowsift.sources.tables import replace_partitions, table_path
from flowsift.storage import write_json_document, write_text

_FEATURES_SCHEMA = "array<struct<feature: string, psi: double, status: string>>"
_RATES_SCHEMA = "struct<normal_rate: double, attack_rate: double>"
_PERFORMANCE_SCHEMA = "struct<accuracy: double, f1: double>"
REPORT_SCHEMA = f"""struct<
    timestamp: string, window: string, n_features: int, n_reference_samples: bigint, n_current_samples: bigint,
    feature_drift: struct<n_drifted: int, drift_share: double, overall_status: string,
        top_drifted: {_FEATURES_SCHEMA}, all_features: {_FEATURES_SCHEMA}>,
    prediction_drift: struct<reference: {_RATES_SCHEMA}, current: {_RATES_SCHEMA},
        delta_attack_rate: double, alert: boolean, message: string>,
    performance_drift: struct<reference: {_PERFORMANCE_SCHEMA}, current: {_PERFORMANCE_SCHEMA},
        accuracy_delta: double, f1_delta: double>>"""


def write_drift_reports(
    windows: DataFrame, folder: Column, name: Column, report: Column
) -> None:
    """Write ``drift_report_<name>.json`` and ``feature_drift_<name>.csv`` for each window.

    Each report is only a few kilobytes regardless of window size. Reports are fetched to the driver one
    partition at a time.
    """
    csv_lines = transform(
        report["feature_drift"]["all_features"],
        lambda f: concat_ws(",", f["feature"], f["psi"], f["status"]),
    )
    files = windows.select(folder, name, to_json(report), array_join(csv_lines, "\n"))
    spark = windows.sparkSession
    for path, stem, report_json, csv_body in files.toLocalIterator():
        write_text(
            spark,
            f"{path}/feature_drift_{stem}.csv",
            f"feature,psi,status\n{csv_body}\n",
        )
        write_json_document(
            spark, f"{path}/drift_report_{stem}.json", json.loads(report_json)
        )


def publish_max_psi(
    windows: DataFrame,
    out: str,
    window: Column,
    measured_at: Column,
    run_time: datetime,
) -> None:
    """Write each window's ``max_psi`` as a metric point, overwriting any existing point for that window.

    Points are written to the ``metric_points`` table under ``out`` for the alarm jobs to read.
    """
    points = windows.select(
        window.cast("string").alias("window"),
        lit(NSL.dataset_id).alias("dataset_id"),
        lit(MAX_PSI).alias("metric"),
        measured_at.cast("timestamp_ntz").alias("measured_at"),
        timestamp_ntz_literal(run_time).alias("received_at"),
        col("max_psi").alias("metric_value"),
    )
    replace_partitions(points, table_path(out, "metric_points"), ["window"])


def write_daily_reports(
    days: DataFrame, out: str, run_time: datetime, **sections: Column
) -> None:
    """Write the report for each ``event_day`` summary to its own directory, and publish its MaxPSI metric."""
    day = col("event_day").cast("string")
    folder = concat(lit(f"{out}/daily_drift/day="), day)
    write_drift_reports(
        days, folder, day, build_nested_report(day, run_time, **sections)
    )
    publish_max_psi(days, out, day, col("event_day"), run_time)


def read_report_folders(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under ``path`` into the ``report_files`` schema, one row per file."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        xxhash64("_metadata.file_path").alias("report_id"),
        regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder"),
        "_metadata.file_name",
        col("value").alias("body"),
    )


def parse_reports(files: DataFrame) -> DataFrame:
    """Select the ``drift_report_*.json`` files and parse each into ``report``, which is null if parsing fails."""
    file_name = col("file_name")
    report_files = files.filter(
        file_name.startswith("drift_report_") & file_name.endswith(".json")
    )
    report = try_variant_get(
        parse_json_object(files.sparkSession, col("body")), "$", REPORT_SCHEMA
    )
    return with_columns_evaluated_once(report_files, report=report).drop("body")
