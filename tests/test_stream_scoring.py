"""Tests for the data that the streaming scoring job sorts, shuffles and writes. All flows are synthetic."""

from __future__ import annotations

from itertools import accumulate

import pytest
from pyspark.errors import StreamingQueryException

from flowsift.detectors.detector import Detector
from flowsift.operators.joins import estimate_row_bytes
from flowsift.plans.inputs import read_usable_flows
from flowsift.schemas import FEATURES
from flowsift.sources.tables import read_table
from flowsift.streaming import batches, replay
from flowsift.streaming.flows import stream_score_flows
from tests.building import INF, at, labelled_flow, live_flow
from tests.comparing import collect_rows


def test_only_rejected_flows_retain_features_and_restart_loses_no_data(
    spark, tables, tmp_path, monkeypatch
):
    valid_flows = [live_flow(n, n, at(hours=n), hot=n % 2) for n in range(1, 7)]
    rejected_flows = [
        live_flow(7, 7, at(), hot=INF),
        live_flow(8, 8, at(hours=8), service=None),
    ]
    duplicate_flows = [
        live_flow(9, 7, at()),
        live_flow(10, 1, at(hours=1), hot=None),
        live_flow(11, 2, at(hours=9), hot=1),
        valid_flows[2],
    ]
    data_dir = tables(
        labelled_flows=[
            labelled_flow(n, "smurf" if n % 2 else "normal", hot=n % 2)
            for n in range(40)
        ],
        live_flows=duplicate_flows + valid_flows + rejected_flows,
    )
    detector = Detector.fit(
        "random_forest", read_usable_flows(spark, data_dir, "train"), trees=30
    )
    detector.save(spark, model_dir := str(tmp_path / "model"))
    original_on_each_batch = batches.on_each_batch
    stream_columns = set()

    def fail_after_first_batch(stream, handle, prepare):
        def handle_and_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        stream_columns.update(stream.columns)
        return original_on_each_batch(stream, handle_and_fail, prepare)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(batches, "on_each_batch", fail_after_first_batch)
        stream_score_flows(spark, data_dir, str(tmp_path), model_dir=model_dir)
    assert "flow_id" in stream_columns and stream_columns.isdisjoint(FEATURES)

    results = sorted(
        stream_score_flows(
            spark, data_dir, str(tmp_path), model_dir=model_dir
        ).collect()
    )
    valid_df = read_table(spark, data_dir, "live_flows").filter("record_id < 7")
    expected_scores = {
        row.record_id: row.p_attack
        for row in detector.score(valid_df, "record_id").collect()
    }
    assert expected_scores[1] > expected_scores[2]
    assert [row[:4] for row in results] == [
        (n, n, n < 7, expected_scores.get(n)) for n in range(1, 9)
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/stream_score_flows/quarantine")
    assert (
        collect_rows(quarantine_df.drop("batch").orderBy("record_id")) == rejected_flows
    )


@pytest.mark.parametrize("limit", [20_000, 77_777])
def test_replay_batches_split_when_cumulative_size_exceeds_limit(
    spark, tables, tmp_path, limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(replay.DELIVERY_BYTES_SETTING, str(limit))
    rows = [
        live_flow(500 - n, n, at(microseconds=n // 3), service="x" * (n % 50))
        for n in range(400)
    ]
    flows_df = read_table(
        session, tables(live_flows=rows + [rows[100]] * 120), "live_flows"
    )
    sizes_df = (
        flows_df.withColumn("size", estimate_row_bytes(flows_df))
        .groupBy("ingest_time", "record_id")
        .sum("size")
    )
    _, record_ids, sizes = zip(*sorted(sizes_df.collect()))
    expected_batches = {}
    for record_id, cumulative_bytes in zip(record_ids, accumulate(sizes)):
        expected_batches.setdefault((cumulative_bytes - 1) // limit, set()).add(
            record_id
        )

    list(replay._deliver(flows_df, "live_flows", str(tmp_path), 1))
    actual_batches = [
        session.read.parquet(str(batch_dir)).collect()
        for batch_dir in sorted(tmp_path.glob("inbox/live_flows/*"))
    ]
    assert [{row.record_id for row in batch} for batch in actual_batches] == list(
        expected_batches.values()
    )
    assert sum(map(len, actual_batches)) == flows_df.count()
