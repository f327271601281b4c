"""Tests for PSI edge cases and for the reports and metric points that the drift jobs write."""

from __future__ import annotations

import json
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flowsift.functions import decisions
from flowsift.operators import psi
from flowsift.operators.drift_reports import rate_alert
from flowsift.plans import dashboard, drift
from flowsift.plans.inputs import read_split
from tests.building import labelled_flow


def test_thresholds_are_exclusive_for_drift_and_inclusive_for_risk_and_release(spark):
    result_df = spark.range(1).select(
        *(decisions.feature_status(lit(value)) for value in (0.10, 0.25, 0.2501)),
        *(decisions.window_status(lit(value)) for value in (0.3, 0.5, 0.51)),
        rate_alert(lit(0.3), lit(0.4)),
        decisions.access_decision(decisions.risk_score(lit(0.75))),
        decisions.passes_gate(lit(0.7)),
    )
    assert result_df.first() == (
        *("STABLE", "WARNING", "CRITICAL") * 2,
        False,
        "alert",
        True,
    )


def test_psi_is_zero_for_identical_data(spark, awkward_dir):
    flows_df = read_split(spark, awkward_dir, "train")
    drift_df = psi.feature_drift(flows_df, psi.fit_baseline(flows_df))
    smoothed_drift_df = psi.smoothed_drift(
        flows_df, psi.fit_baseline(flows_df, smoothed=True)
    )
    assert [row.psi for row in drift_df.collect() + smoothed_drift_df.collect()] == [
        0.0
    ] * 76


def _smoothed_psi(reference: np.ndarray, current: np.ndarray) -> float:
    if len(set(reference)) <= 10:
        bin_edges = np.union1d(reference, current)[1:]
    else:
        bin_edges = np.unique(np.percentile(reference, range(0, 101, 10)).round(9))[
            1:-1
        ]
    counts = (
        np.bincount(np.digitize(values, bin_edges), minlength=len(bin_edges) + 1)
        for values in (reference, current)
    )
    r, c = ((count + 1e-6) / (count + 1e-6).sum() for count in counts)
    return ((c - r) * np.log(c / r)).sum()


def test_drift_report_is_complete_for_empty_test_set(spark, tables, tmp_path):
    data_dir = tables(
        labelled_flows=[labelled_flow(n, duration=float(n)) for n in range(30)]
    )
    rows = drift.drift_report_test_set(spark, data_dir, str(tmp_path)).collect()
    assert len(rows) == 38
    assert rows[0].feature == "duration" and (
        rows[0].n_reference,
        rows[0].n_current,
        rows[0].n_drifted,
    ) == (30, 0, 1)

    (json_path,), (csv_path,) = tmp_path.glob(
        "*/drift_report_test_*.json"
    ), tmp_path.glob("*/feature_drift_test_*.csv")
    section = json.loads(json_path.read_text())["feature_drift"]
    assert section["top_drifted"] == section["all_features"][:5]
    assert csv_path.read_text().splitlines()[:2] == [
        "feature,psi,status",
        f"duration,{rows[0].psi},CRITICAL",
    ]


def test_daily_rerun_overwrites_only_its_partition_and_dashboard_reads_reports(
    spark, small_dir, tmp_path
):
    out_dir = str(tmp_path)
    drift.drift_reference_bins(spark, small_dir, out_dir)
    options = {"baseline_dir": f"{out_dir}/drift_baseline"}
    reports_by_day = {
        row.event_day: row
        for row in drift.drift_daily_reports(
            spark, small_dir, out_dir, **options
        ).collect()
    }
    mtimes_before = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("daily_drift/*/drift_report_*.json")
    }

    day = date(2025, 3, 2)
    assert drift.drift_daily_reports(
        spark, small_dir, out_dir, day=day, **options
    ).collect() == [reports_by_day[day]]
    assert [
        path.parent.name
        for path, mtime in mtimes_before.items()
        if path.stat().st_mtime_ns != mtime
    ] == [f"day={day}"]
    assert (
        spark.read.json(f"{out_dir}/drift_summary").count()
        == len(reports_by_day)
        == len(mtimes_before)
    )
    points = spark.read.parquet(f"{out_dir}/metric_points.parquet").collect()
    published = sorted(
        (point.measured_at.date(), point.metric_value) for point in points
    )
    assert published == sorted(
        (row.event_day, row.max_psi) for row in reports_by_day.values()
    )

    history = dashboard.drift_report_history(
        spark, small_dir, reports_dir=f"{out_dir}/daily_drift"
    ).collect()
    assert {row.window_name: row.n_current for row in history} == {
        str(d): row.n_flows for d, row in reports_by_day.items()
    }


def test_alarm_drill_fires_on_shifted_data_but_not_stable_data(
    spark, medium_dir, tmp_path
):
    alarms = {
        row.window_name: row.alarm
        for row in drift.drift_alarm_drill(spark, medium_dir, str(tmp_path)).collect()
    }
    assert not alarms["stable"] and alarms["synthetic_shift"]
    report = spark.read.json(f"{tmp_path}/drill").filter("synthetic").first()
    assert len(report.features) == 38 and report.features[0].feature == "duration"
