"""Drift dashboard datasets, built from an archive of JSON reports with one folder per monitor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    posexplode,
    struct,
)

from flowsift.operators.ordering import with_row_numbers
from flowsift.sources.reports import parse_reports, read_report_folders
from flowsift.sources.tables import read_table, write_json
from flowsift.storage import job_dir, materialize

__all__ = ["drift_dashboard_cards", "drift_report_history", "drift_latest_top_features"]

TOP_FEATURES = 15
_REPORT_ORDER = ("file_name", "report_id")


def _read_reports(
    spark: SparkSession, data_dir: str, reports_dir: str | None
) -> DataFrame:
    if reports_dir:
        return parse_reports(read_report_folders(spark, reports_dir))
    return parse_reports(read_table(spark, data_dir, "report_files"))


def _report_field(path: str, default: str | float | None = None) -> Column:
    return coalesce(col(f"report.{path}"), lit(default))


def _latest_report_agg(*columns: Column | str) -> Column:
    return max_by(struct("report_id", *columns), struct(*_REPORT_ORDER)).alias("latest")


def drift_dashboard_cards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reports_dir: str | None = None,
) -> DataFrame:
    """Return each monitor's current status from its latest report, and write a list of unreadable reports.

    If ``reports_dir`` is set, reports are read from that directory instead of the archive table.
    """
    card_fields = {
        "window_name": _report_field("window"),
        "overall_status": _report_field("feature_drift.overall_status", "UNKNOWN"),
        "n_drifted": _report_field("feature_drift.n_drifted", 0),
        "n_features": _report_field("n_features", 25),
        "drift_share": _report_field("feature_drift.drift_share", 0.0),
        "attack_rate": _report_field("prediction_drift.current.attack_rate"),
        "delta_attack_rate": _report_field("prediction_drift.delta_attack_rate"),
        "alert": _report_field("prediction_drift.alert"),
        "accuracy": _report_field("performance_drift.current.accuracy"),
        "accuracy_delta": _report_field("performance_drift.accuracy_delta"),
    }
    reports_df = _read_reports(spark, data_dir, reports_dir)
    flat_df = materialize(
        reports_df.withColumns({"readable": isnotnull("report"), **card_fields}).drop(
            "report"
        )
    )
    unreadable_df = flat_df.filter(~col("readable")).select(
        "report_id", "folder", "file_name"
    )
    write_json(unreadable_df, f"{job_dir(spark, out_dir)}/unreadable_reports")
    latest_df = (
        flat_df.filter("readable")
        .groupBy("folder")
        .agg(count("*").alias("n_reports"), _latest_report_agg(*card_fields))
    )
    return latest_df.select("folder", "n_reports", "latest.*")


def drift_report_history(
    spark: SparkSession, data_dir: str, *, reports_dir: str | None = None
) -> DataFrame:
    """Flatten the reports and number them sequentially for each monitor."""
    reports_df = _read_reports(spark, data_dir, reports_dir).filter(isnotnull("report"))
    fields = {
        "window_name": _report_field("window", "?"),
        "n_current": _report_field("n_current_samples"),
        "n_drifted": _report_field("feature_drift.n_drifted", 0),
        "drift_share": _report_field("feature_drift.drift_share", 0.0),
        "overall_status": _report_field("feature_drift.overall_status", "STABLE"),
    }
    flat_df = materialize(reports_df.withColumns(fields).drop("report"))
    numbered_df = with_row_numbers(
        flat_df, ["folder"], _REPORT_ORDER, "report_no", start=1
    )
    return numbered_df.select("report_id", "folder", "report_no", *fields)


def drift_latest_top_features(
    spark: SparkSession, data_dir: str, *, reports_dir: str | None = None
) -> DataFrame:
    """List the 15 most drifted features in each monitor's latest report."""
    reports_df = _read_reports(spark, data_dir, reports_dir).filter(isnotnull("report"))
    top_features = F.slice("report.feature_drift.all_features", 1, TOP_FEATURES).alias(
        "top"
    )
    latest_df = reports_df.groupBy("folder").agg(_latest_report_agg(top_features))
    features_df = latest_df.select(
        "folder",
        "latest.report_id",
        posexplode("latest.top").alias("position", "entry"),
    )
    return features_df.select(
        "folder", (col("position") + 1).alias("place"), "report_id", "entry.*"
    )
