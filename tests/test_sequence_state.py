from __future__ import annotations

from functools import reduce

import numpy as np

from flowsift.detectors import sequence
from flowsift.operators.joins import estimate_row_bytes
from flowsift.operators.sequences import full_windows


def test_window_encoding_uses_compact_rows_and_matches_reference_ema(
    spark, monkeypatch
):
    rng, row_sizes = np.random.default_rng(1), []
    points = rng.random((13, 100)) * (rng.random((13, 100)) < 0.1)
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "row_id bigint, features array<double>"
    )

    def full_windows_spy(flows_df, *args):
        row_sizes.extend(
            size for size, in flows_df.select(estimate_row_bytes(flows_df)).collect()
        )
        return full_windows(flows_df, *args)

    def compute_ema(window, retention):
        return reduce(
            lambda acc, x: retention * acc + (1 - retention) * x, window, window[0]
        )

    monkeypatch.setattr(sequence, "full_windows", full_windows_spy)
    actual = dict(
        sequence._encode_windows(df, [], ["row_id"], 5)
        .select("row_id", "features")
        .collect()
    )
    assert max(row_sizes) < 200
    assert actual == {
        last_row_id: np.hstack(
            [
                compute_ema(points[last_row_id - 4 : last_row_id + 1], retention)
                for retention in sequence.RETENTIONS
            ]
        ).tolist()
        for last_row_id in (4, 9)
    }
