"""Streaming results do not depend on micro-batch boundaries or on where a query is restarted."""

from __future__ import annotations

import gzip
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from flowsift.cli import JOBS
from flowsift.schemas import TABLES
from flowsift.sources.keyed_table import KeyedTable
from flowsift.storage import commit_staged_path
from flowsift.streaming import batches, messages, monitoring, replay
from tests.building import at, body, live_flow, message
from tests.comparing import assert_same_rows, collect_rows, query_duckdb
from tests.test_against_sql import STATEMENTS


@pytest.mark.parametrize(
    "name",
    [
        "stream_dedup_flows",
        "stream_feature_drift",
        "stream_host_sequences",
        "stream_late_labels",
        "stream_psi_alarm",
        "stream_quarantine_rates",
    ],
)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    on_each_batch = batches.on_each_batch

    def fail_after_second_batch(stream, handler, *args):
        def failing_handler(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped on purpose")

        return on_each_batch(stream, failing_handler, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        for module in (batches, monitoring):
            patch.setattr(module, "on_each_batch", fail_after_second_batch)
        JOBS[name](spark, awkward_dir, str(tmp_path), deliveries=3)
    resumed_df = JOBS[name](spark, awkward_dir, str(tmp_path), deliveries=1)
    assert_same_rows(
        collect_rows(resumed_df), query_duckdb(awkward_dir, STATEMENTS[name])
    )


def test_late_labels_match_sql_with_compaction_and_salted_joins(
    spark, awkward_dir, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(monitoring, "KeyedTable", partial(KeyedTable, compact_every=2))
    matched_df = monitoring.stream_late_labels(spark, awkward_dir, deliveries=5)
    assert_same_rows(
        collect_rows(matched_df),
        query_duckdb(awkward_dir, STATEMENTS["stream_late_labels"]),
    )


def test_ingest_resumes_and_writes_gzip_partitioned_by_error_type(
    spark, tables, tmp_path
):
    initial_messages = [message(1, body()), message(2, None)]
    messages.stream_replay_ingest(
        spark, tables(replay_messages=initial_messages), str(tmp_path)
    )
    updated_dir = tables(
        replay_messages=[*initial_messages, message(3, body(""), at(days=1))]
    )
    ingested_df = messages.stream_replay_ingest(
        spark, updated_dir, str(tmp_path)
    ).select("message_id", "error_type")
    assert sorted(ingested_df.collect()) == [
        (1, None),
        (2, "bad_json"),
        (3, "no_flow_id"),
    ]
    (quarantine_file,) = tmp_path.glob(
        "*/messages/destination=quarantine/error_type=no_flow_id/part-*.gz"
    )
    assert b'"message_id":3' in gzip.decompress(quarantine_file.read_bytes())


@pytest.mark.parametrize(
    "name", ["stream_replay_ingest", "stream_quarantine_rates", "stream_dedup_flows"]
)
def test_rerun_processes_new_rows_at_or_before_last_delivered_timestamp(
    spark, tables, tmp_path, name
):
    initial = [(1, at(hours=1)), (2, at(hours=5))]
    for arrivals in (
        initial,
        [*initial, initial[0], (3, at(hours=5)), (4, at(hours=3)), (5, at(days=-2))],
    ):
        data_dir = tables(
            replay_messages=[
                message(n, body(), timestamp) for n, timestamp in arrivals
            ],
            live_flows=[live_flow(n, n, timestamp) for n, timestamp in arrivals],
        )
        result_df = JOBS[name](spark, data_dir, str(tmp_path), deliveries=1)
        assert_same_rows(
            collect_rows(result_df), query_duckdb(data_dir, STATEMENTS[name])
        )


def test_batch_size_is_bounded_as_table_grows_and_state_uses_rocksdb(
    spark, tables, tmp_path
):
    session, max_batch_sizes = spark.newSession(), []
    session.conf.set(replay.DELIVERY_BYTES_SETTING, "40000")
    for n_flows in (150, 450):
        data_dir = tables(live_flows=[live_flow(n, n, at()) for n in range(n_flows)])
        out = tmp_path / str(n_flows)
        assert (
            JOBS["stream_dedup_flows"](
                session, data_dir, str(out), deliveries=1
            ).count()
            == n_flows
        )
        batch_counts_df = (
            session.read.parquet(f"{out}/stream_dedup_flows/flows")
            .groupBy("batch")
            .count()
        )
        max_batch_sizes.append(max(size for _, size in batch_counts_df.collect()))
    assert max_batch_sizes[0] < 150 and max_batch_sizes[1] <= max_batch_sizes[0] + 1
    assert (
        "RocksDBStateStoreProvider"
        in (out / "stream_dedup_flows/checkpoint/offsets/0").read_text()
    )


def test_follow_mode_ingests_new_files(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "TRIGGER_INTERVAL", "1 second")
    out = tmp_path / "stream_replay_ingest"
    spark.createDataFrame([(1, at(), body())], TABLES["replay_messages"]).write.parquet(
        str(tmp_path / "sent")
    )

    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition() and not job.done() and time.monotonic() < deadline:
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            messages.stream_replay_ingest, spark, tables(), str(tmp_path), follow=True
        )
        try:
            wait_for(lambda: spark.streams.active)
            commit_staged_path(
                spark,
                str(tmp_path / "sent"),
                f"{replay.inbox_path(str(out), 'replay_messages')}/sent",
            )
            wait_for((out / "checkpoint/commits/0").exists)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert job.result().select("message_id", "destination").collect() == [
            (1, "raw")
        ]
