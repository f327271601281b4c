"""Tests for how many times jobs scan, cache or shuffle a wide flow table."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import udf
from flowsift.detectors.detector import Detector
from flowsift.operators.preprocessing import Preprocessor
from flowsift.operators.splits import with_ordered_subset
from flowsift.plans.inputs import read_usable_flows, read_split
from flowsift.sources.tables import read_table
from flowsift.streaming import replay
from tests import building as make

N_TRAIN, N_TEST = 200, 40


@pytest.fixture
def data_dir(tables) -> str:
    return tables(
        labelled_flows=[
            make.labelled_flow(
                n,
                "smurf" if n % 3 else "normal",
                "train" if n < N_TRAIN else "test",
                hot=n % 3,
                count=n,
            )
            for n in range(N_TRAIN + N_TEST)
        ]
    )


def _with_read_counter(flows_df):
    """Return the flows along with an accumulator that counts the rows read from them."""
    rows_read = flows_df.sparkSession.sparkContext.accumulator(0)
    count_read = udf(lambda _: rows_read.add(1) or True, "boolean").asNondeterministic()
    return flows_df.filter(count_read("row_id")), rows_read


def test_preprocessor_fits_in_one_pass(spark, tables):
    values = [(make.NAN, "b"), (-make.INF, None), (None, "é"), (-2.0, "B"), (5.0, "b")]
    rows = [
        make.labelled_flow(n, hot=hot, service=service, land=make.INF)
        for n, (hot, service) in enumerate(values)
    ]
    flows_df, rows_read = _with_read_counter(
        read_split(spark, tables(labelled_flows=rows), "train")
    )
    preprocessor = Preprocessor.fit(flows_df)
    assert rows_read.value == len(rows)
    assert (preprocessor.bounds["hot"], preprocessor.bounds["land"]) == (
        (-2, 5),
        (None, None),
    )
    assert preprocessor.categories["service"] == ["B", "b", "é"]


def test_replay_delivers_flows_in_order_without_shuffle(
    spark, tables, tmp_path, monkeypatch, capsys
):
    rows = [
        make.live_flow(100 - n, n, make.at(microseconds=n)) for n in reversed(range(30))
    ]
    flows_df = read_table(spark, tables(live_flows=rows * 2), "live_flows")
    write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or write(writer, path),
    )
    list(replay._deliver(flows_df, "live_flows", str(tmp_path), 3))
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan
    delivery_dfs = (
        spark.read.parquet(str(path))
        for path in sorted(tmp_path.glob("inbox/live_flows/*"))
    )
    delivered_ids = [
        sorted(row.flow_id for row in delivery_df.collect())
        for delivery_df in delivery_dfs
    ]
    assert delivered_ids == [
        sorted([*range(start, start + 10)] * 2) for start in (0, 10, 20)
    ]


def test_sequence_detector_split_and_fit_take_four_passes(spark, data_dir):
    flows_df, rows_read = _with_read_counter(
        read_usable_flows(spark, data_dir, "train")
    )
    (epoch,) = Detector.fit_sequence(
        with_ordered_subset(flows_df), epochs=1
    ).model.history
    assert rows_read.value == 4 * N_TRAIN
    assert (epoch.n_train_windows, epoch.n_validation_windows) == (8, 2)
