"""Tests for the side outputs (reports and rejected records) that jobs write alongside their main output."""

from __future__ import annotations

import json

import pytest

from flowsift.cli import JOBS
from tests import building as make


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return make.write_tables(
        tmp_path_factory.mktemp("tables"),
        labelled_flows=[
            make.labelled_flow(n, "normal" if n else "novel") for n in range(45)
        ],
        live_flows=[
            make.live_flow(1, 10, make.at()),
            make.live_flow(2, 20, make.at(), hot=make.NAN),
        ],
        replay_messages=[make.message(1, make.body()), make.message(2, make.body(""))],
        report_files=[
            {
                "report_id": 3,
                "folder": "site",
                "file_name": "drift_report_1.json",
                "body": "",
            }
        ],
        holdout_scores=[
            {"case_id": 1, "model": "svm", "true_class": 1, "predicted_class": 1}
        ],
        **make.landed_file(
            4, "nsl-kdd", [make.nsl_line(), make.nsl_line(hot="n/a"), "too short"], 3
        ),
    )


@pytest.mark.parametrize(
    ("name", "folder", "form", "expected"),
    [
        (
            "apply_preprocessor",
            "dropped_flows",
            "json",
            {"flow_id": 20, "record_id": 2},
        ),
        (
            "cast_nsl_features",
            "rejected_lines",
            "json",
            {"file_id": 4, "n_kept": 1, "n_rejected": 2},
        ),
        (
            "drift_dashboard_cards",
            "unreadable_reports",
            "json",
            {"report_id": 3, "folder": "site"},
        ),
        (
            "sequence_windows",
            "window_report",
            "json",
            {"split": "train", "rows_used": 40, "rows_dropped": 5},
        ),
        (
            "merge_replay_flows",
            "replay_quarantine",
            "parquet",
            {"message_id": 2, "reason": "no_flow_id"},
        ),
    ],
)
def test_side_output_contains_expected_row(
    spark, data_dir, tmp_path, name, folder, form, expected
):
    JOBS[name](spark, data_dir, str(tmp_path))
    output_df = spark.read.load(str(tmp_path / folder), form).select(*expected)
    assert [row.asDict() for row in output_df.collect()] == [expected]


def test_label_report_counts_unknown_labels(spark, data_dir, tmp_path):
    JOBS["encode_labels"](spark, data_dir, str(tmp_path))
    assert json.loads((tmp_path / "label_report.json").read_text()) == {
        "n_rows": 45,
        "n_unknown": 1,
    }


def test_written_drift_samples_match_job_result(spark, data_dir, tmp_path):
    sampled_df = JOBS["drift_reference_sample"](spark, data_dir, str(tmp_path)).filter(
        "side != 'unused'"
    )
    output_df = spark.read.parquet(str(tmp_path / "drift_samples"))
    assert output_df.count() == 44
    assert sorted(output_df.select("row_id", "side").collect()) == sorted(
        sampled_df.select("row_id", "side").collect()
    )
