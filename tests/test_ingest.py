"""Tests for the files and catalog tables written by the ingest jobs."""

from __future__ import annotations

import hashlib
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from flowsift.plans import (
    ingest,
    lake,
    lake_sql,
    messages,
    messages_sql,
    runs,
    runs_sql,
)
from flowsift.schemas import NSL, UNSW
from flowsift.sources import raw_zone
from flowsift.sources.flow_files import number_lines, scan_strict
from flowsift.sources.tables import write_table
from tests.building import (
    at,
    body,
    landed_file,
    message,
    nsl_line,
    read_rows,
    concat_tables,
    unsw_line,
)
from tests.comparing import assert_same_rows, collect_rows, query_duckdb


def test_landed_files_match_checksums_and_rerun_is_append_only(spark, tables, tmp_path):
    lines = [nsl_line(duration=str(n), service="télé") for n in range(25_000)]
    first_batch = [
        landed_file(1, "nsl-kdd", [*lines, "", " "], 25_001),
        landed_file(2, "nsl-kdd", lines[:2], 3),
    ]
    ingest.land_raw_files(spark, tables(**concat_tables(*first_batch)), str(tmp_path))
    (landed_path,) = (tmp_path / "raw/files").rglob("part-*")
    original_mtime = landed_path.stat().st_mtime_ns

    second_batch = concat_tables(
        landed_file(1, "nsl-kdd", lines[:1], 1),
        landed_file(3, "unsw-nb15", [UNSW.header, unsw_line()], 1),
    )
    ingest.land_raw_files(spark, tables(**second_batch), str(tmp_path))
    assert landed_path.stat().st_mtime_ns == original_mtime
    assert landed_path.read_text() == "\n".join([*lines, "", " ", ""])
    checksums = {
        hashlib.sha256(path.read_bytes()).hexdigest()
        for path in (tmp_path / "raw/files").rglob("part-*")
    }
    manifest = raw_zone.read_manifest(spark, f"{tmp_path}/raw").collect()
    assert sorted(entry.file_id for entry in manifest) == [1, 3]
    assert {entry.sha256 for entry in manifest} == checksums


def test_large_file_round_trips_with_per_part_checksums(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_zone, "BLOCK_LINES", 3)
    monkeypatch.setattr(raw_zone, "PART_BLOCKS", 2)
    lines = [f"line {n}" for n in range(24)]
    data_dir = tables(**landed_file(1, "nsl-kdd", lines, 24))
    assert (
        ingest.land_raw_files(spark, data_dir, str(tmp_path), part_checksums_only=True)
        .first()
        .sha256
        is None
    )
    digests = [
        hashlib.sha256(f"{lines[n]}\n{lines[n + 1]}\n".encode()).hexdigest()
        for n in range(0, 24, 2)
    ]
    assert raw_zone.read_manifest(spark, f"{tmp_path}/raw").first().parts == list(
        enumerate(digests)
    )
    lines_df = raw_zone.read_raw_zone(spark, f"{tmp_path}/raw").lines
    assert sorted(lines_df.collect()) == [
        (1, n, text) for n, text in enumerate(lines, start=1)
    ]


def test_multipart_file_with_header_is_verified_converted_and_curated(
    spark, tables, tmp_path
):
    lines = ["", UNSW.header, unsw_line(id="1"), unsw_line(id="2", label="1")]
    file_tables = landed_file(1, "unsw-nb15", lines, 2)
    raw_dir = f"{tmp_path}/raw"
    for part_index, line in zip((0, 1, 1, 2), file_tables["raw_lines"]):
        line["line_no"] += part_index * raw_zone.BLOCK_LINES * raw_zone.PART_BLOCKS
    data_dir = tables(**file_tables)
    manifest_entry = ingest.land_raw_files(spark, data_dir, str(tmp_path)).first()
    part_paths = sorted((tmp_path / "raw/files").rglob("part-*"))
    content = b"".join(path.read_bytes() for path in part_paths)
    assert len(part_paths) == 3 and content.decode() == "\n".join([*lines, ""])
    assert manifest_entry.sha256 == hashlib.sha256(content).hexdigest()

    assert ingest.verify_raw_zone(spark, raw_dir).first().intact
    assert ingest.convert_raw_zone(spark, raw_dir).collect() == [("unsw-nb15", 1, 2, 1)]
    assert ingest.curate_unsw_flows(spark, data_dir, raw_dir=raw_dir).count() == 2
    (part_paths[-1].parent / "part-stray.txt").write_text("added later\n")
    assert not ingest.verify_raw_zone(spark, raw_dir).first().intact


def test_curation_writes_all_fields_registers_catalog_columns_and_reports_rejected_files(
    spark, tables, tmp_path
):
    files = concat_tables(
        landed_file(1, "nsl-kdd", [nsl_line()], 1),
        landed_file(2, "nsl-kdd", [nsl_line(label="?")], 1),
    )
    ingest.curate_nsl_flows(spark, tables(**files), str(tmp_path))
    assert set(NSL.fields) < set(
        spark.read.parquet(f"{tmp_path}/curated/nsl-kdd").columns
    )
    assert tuple(spark.table("flows_nsl_kdd").columns) == NSL.catalog_columns
    assert spark.read.json(f"{tmp_path}/refused/nsl-kdd").select(
        "file_id", "n_bad_label"
    ).collect() == [(2, 1)]


def test_lake_is_typed_partitioned_by_day_and_idempotent_on_redelivery(
    spark, tables, tmp_path
):
    original = landed_file(1, "nsl-kdd", [nsl_line(src_bytes="1e3")], 1)
    initial_rows = collect_rows(
        lake.curate_lake_by_day(spark, tables(**original), str(tmp_path))
    )
    redelivered = concat_tables(
        original,
        landed_file(
            0, "nsl-kdd", [nsl_line(src_bytes="1e3", label="NORMAL")], 1, days=3
        ),
    )
    assert (
        collect_rows(
            lake.curate_lake_by_day(spark, tables(**redelivered), str(tmp_path))
        )
        == initial_rows
    )
    assert [
        path.name for path in tmp_path.glob("lake/dataset=nsl-kdd/year=2025/month=3/*")
    ] == ["day=1"]
    assert spark.sql("SELECT src_bytes FROM lake_nsl_kdd WHERE day = 1").collect() == [
        (1000.0,)
    ]


def test_incremental_lake_load_matches_full_load(spark, tables, awkward_dir, tmp_path):
    since = date(2025, 3, 1)
    initial_files = [
        row
        for row in read_rows(awkward_dir, "landing_files")
        if row["landed_at"].date() <= since
    ]
    initial_dir = tables(
        landing_files=initial_files, raw_lines=read_rows(awkward_dir, "raw_lines")
    )
    columns = lake.curate_lake_by_day(spark, initial_dir, str(tmp_path)).columns
    lake.curate_lake_by_day(spark, awkward_dir, str(tmp_path), since=since)
    lake_df = (
        spark.table("lake_nsl_kdd")
        .select(columns)
        .union(spark.table("lake_unsw_nb15").select(columns))
    )
    assert_same_rows(
        collect_rows(lake_df), query_duckdb(awkward_dir, lake_sql.CURATE_LAKE_BY_DAY)
    )


def test_reconciliation_fails_when_lake_is_missing_a_row(spark, tables, monkeypatch):
    monkeypatch.setattr(
        lake, "write_table", lambda df, *args: write_table(df.limit(1), *args)
    )
    data_dir = tables(**landed_file(1, "nsl-kdd", [nsl_line(), nsl_line(hot="1")], 2))
    with pytest.raises(RuntimeError, match="do not add up"):
        lake.reconcile_landed_rows(spark, data_dir)


def test_line_numbers_are_stable_when_max_partition_bytes_changes(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, 3001)))
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        numbered_df = number_lines(spark.read.text(str(tmp_path)))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3100")
        lines = numbered_df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 6000
    assert all(line.line_no == int(line.line_text) for line in lines)


def test_csv_import_produces_training_rows_in_file_order(spark, tmp_path):
    source_path = tmp_path / "my flows+.txt"
    source_path.write_bytes(
        "".join(f"{nsl_line(duration=str(n))}\r\n" for n in range(30)).encode()
    )
    data_dir = str(tmp_path / "data")
    for _ in range(2):
        files_df = ingest.import_flow_files(spark, data_dir, files=str(source_path))
        assert [row.file_name for row in files_df.collect()] == [source_path.name]
    assert ingest.validate_raw_files(spark, data_dir).first().passed
    flows_df = ingest.build_labelled_flows(spark, data_dir, data_dir)
    assert sorted(flows_df.select("row_id", "duration", "difficulty").collect()) == [
        (n, n, 0) for n in range(30)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        ingest.build_labelled_flows(spark, data_dir, data_dir)


# Synthetic files that are intentionally malformed.
@pytest.mark.parametrize(
    "lines",
    [
        [UNSW.header, unsw_line() + ",0"],
        [UNSW.header, unsw_line(dur="n/a")],
        ["x" + UNSW.header, unsw_line()],
    ],
    ids=["extra field", "no number", "wrong header"],
)
def test_strict_scan_fails_on_malformed_file(spark, tmp_path, lines):
    (tmp_path / "flows.csv").write_text("\n".join(lines))
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        scan_strict(spark, str(tmp_path), UNSW).collect()


def test_landed_files_of_both_schemas_are_converted_to_typed_tables(
    spark, tables, tmp_path
):
    files = concat_tables(
        landed_file(
            1, "nsl-kdd", [nsl_line(src_bytes="1e3"), "", nsl_line(label=" Smurf")], 2
        ),
        landed_file(2, "unsw-nb15", [UNSW.header, unsw_line(label="1")], 1),
    )
    ingest.land_raw_files(spark, tables(**files), str(tmp_path))
    counts_df = ingest.convert_raw_zone(spark, f"{tmp_path}/raw", str(tmp_path))
    assert sorted(counts_df.collect()) == [("nsl-kdd", 1, 2, 1), ("unsw-nb15", 2, 1, 1)]
    assert sorted(
        row.src_bytes
        for row in spark.read.parquet(f"{tmp_path}/typed/nsl-kdd").collect()
    ) == [0.0, 1000.0]


def test_message_merge_resumes_after_last_merged_day(
    spark, tables, awkward_dir, tmp_path
):
    start_date = date(2025, 3, 1)
    end_date = date(2025, 3, 3)
    rows = [
        row
        for row in read_rows(awkward_dir, "replay_messages")
        if start_date <= row["arrived_at"].date() <= end_date
    ]
    data_dir = tables(replay_messages=rows)
    messages.merge_replay_flows(spark, data_dir, str(tmp_path), through=start_date)
    for _ in range(2):
        merged_df = messages.merge_replay_flows(spark, data_dir, str(tmp_path))
        assert_same_rows(
            collect_rows(merged_df),
            query_duckdb(data_dir, messages_sql.MERGE_REPLAY_FLOWS),
        )


def test_message_merge_includes_late_arrivals_for_merged_days(spark, tables, tmp_path):
    initial_messages = [
        message(5, body("a"), at(hours=9)),
        message(6, body("b"), at(days=1)),
    ]
    messages.merge_replay_flows(
        spark, tables(replay_messages=initial_messages), str(tmp_path)
    )
    same_timestamp = message(7, body("c"), at(days=1))
    same_day = message(8, body("b"), at(days=1, hours=2))
    updated_dir = tables(
        replay_messages=[
            *initial_messages,
            *initial_messages,
            same_timestamp,
            same_day,
            message(9, body("a", urgent=1), at()),
        ]
    )
    merged_rows = collect_rows(
        messages.merge_replay_flows(spark, updated_dir, str(tmp_path))
    )
    assert sorted(
        (row["flow_id"], row["message_id"], row["n_messages"]) for row in merged_rows
    ) == [
        ("a", 9, 2),
        ("b", 6, 2),
        ("c", 7, 1),
    ]
    assert_same_rows(
        merged_rows, query_duckdb(updated_dir, messages_sql.MERGE_REPLAY_FLOWS)
    )


def test_ledger_merge_resumes_after_last_merged_entry(
    spark, tables, awkward_dir, tmp_path
):
    run_log = sorted(
        read_rows(awkward_dir, "run_log"), key=lambda entry: entry["entry_id"]
    )
    runs.merge_run_ledger(
        spark, tables(run_log=run_log[:-10]), str(tmp_path), increments=1
    )
    for _ in range(2):
        ledger_df = runs.merge_run_ledger(
            spark, awkward_dir, str(tmp_path), increments=2
        )
        assert_same_rows(
            collect_rows(ledger_df),
            query_duckdb(awkward_dir, runs_sql.MERGE_RUN_LEDGER),
        )


def test_model_registration_is_idempotent(spark, small_dir, tmp_path):
    initial_rows = collect_rows(
        runs.register_model_versions(spark, small_dir, str(tmp_path))
    )
    assert_same_rows(
        collect_rows(runs.register_model_versions(spark, small_dir, str(tmp_path))),
        initial_rows,
    )
