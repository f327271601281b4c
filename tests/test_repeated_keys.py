"""Tests that duplicate keys in a JSON object resolve to the last value. All payloads are synthetic."""

from __future__ import annotations

import pytest

from flowsift.cli import JOBS
from flowsift.detectors.detector import Detector
from flowsift.plans.inputs import read_usable_flows
from tests.building import body, message

MESSAGE = (
    '{"trace": 1, "flow_id": "stale", "trace": 2, '
    + body("f-1", src_bytes=9e9)[1:-2]
    + ', "src_bytes": 7}}'
)
OLD_REPORT = '{"window": "old", "feature_drift": {"overall_status": "STABLE"}}'
NEW_REPORT = """{"window": "draft", "window": "new", "feature_drift":
    {"overall_status": "CRITICAL", "all_features": [{"feature": "hot", "psi": 0.1, "psi": 0.5}]}}"""


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("stream_replay_ingest", ["destination", "error_type"], [("raw", None)]),
        ("stream_quarantine_rates", ["outcome", "n_messages"], [("ok", 1)]),
        ("merge_replay_flows", ["flow_id", "src_bytes"], [("f-1", 7.0)]),
        ("drift_dashboard_cards", ["overall_status"], [("CRITICAL",)]),
        ("drift_report_history", ["overall_status"], [("CRITICAL",), ("STABLE",)]),
        ("drift_latest_top_features", ["feature", "psi"], [("hot", 0.5)]),
    ],
)
def test_duplicate_json_keys_resolve_to_last_value(
    spark, tables, name, columns, expected
):
    reports = [
        {
            "report_id": n,
            "folder": "site",
            "file_name": f"drift_report_{n}.json",
            "body": text,
        }
        for n, text in enumerate([OLD_REPORT, NEW_REPORT])
    ]
    result_df = JOBS[name](
        spark.newSession(),
        tables(replay_messages=[message(1, MESSAGE)], report_files=reports),
    )
    assert sorted(result_df.select(columns).collect()) == expected


def test_record_with_duplicate_keys_scores_same_as_deduplicated_record(
    spark, small_dir, tables, tmp_path
):
    Detector.fit(
        "boosted_trees", read_usable_flows(spark, small_dir, "train"), rounds=5
    ).save(spark, str(tmp_path))
    data_dir = tables(
        replay_messages=[message(1, MESSAGE), message(2, body(src_bytes=7))]
    )
    duplicate_keys_row, unique_keys_row = (
        JOBS["score_raw_records"](spark, data_dir, model_dir=str(tmp_path))
        .drop("message_id")
        .collect()
    )
    assert duplicate_keys_row.accepted and duplicate_keys_row == unique_keys_row
