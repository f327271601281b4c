from __future__ import annotations

from datetime import date

import pytest

from flowsift.cli import JOBS, build_parser, main


def test_help_lists_every_job():
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)


def test_options_match_job_parameters():
    options = build_parser().parse_args(
        ["drift_daily_reports", "--data-dir", "in", "--day", "2025-03-02"]
    )
    assert (options.data_dir, options.out_dir, options.day) == (
        "in",
        None,
        date(2025, 3, 2),
    )


def test_job_writes_to_result_dir(spark, small_dir, tmp_path):
    main(
        [
            "class_balance",
            "--data-dir",
            small_dir,
            "--result-dir",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


def test_strict_mode_rejects_unknown_label(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="outside the taxonomy"):
        main(
            [
                "encode_labels",
                "--data-dir",
                awkward_dir,
                "--out-dir",
                str(tmp_path),
                "--strict",
            ]
        )
