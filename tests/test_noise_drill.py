from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql.functions import col

from flowsift.operators.noise import with_noise
from flowsift.plans import scoring
from flowsift.sources.tables import stage
from tests.building import labelled_flow


def test_window_generation_is_parallelised_for_single_input_file(
    spark, tables, monkeypatch
):
    flows = [
        labelled_flow(n, split="test" if n % 10 else "train", duration=float(n))
        for n in range(200)
    ]
    rows_per_file = []
    stub_detector = SimpleNamespace(
        score=lambda df, *keep_cols: df.select(*keep_cols, col("y").alias("prediction"))
    )

    def stage_spy(df):
        staged_df = stage(df)
        rows_per_file.extend(
            count
            for _, count in staged_df.groupBy("_metadata.file_name").count().collect()
        )
        return staged_df

    monkeypatch.setattr(scoring, "saved_forest", lambda *_: stub_detector)
    monkeypatch.setattr(scoring, "stage", stage_spy)
    assert (
        scoring.drift_noise_drill(
            spark, tables(labelled_flows=flows), windows=1
        ).count()
        == 2
    )
    assert sum(rows_per_file) == 2 * 180 and max(rows_per_file) < sum(rows_per_file) / 3


def test_only_flows_with_nonzero_noise_level_are_perturbed(spark):
    flows_df = spark.range(4).selectExpr("id AS row_id", "0.5D AS duration")
    noisy_df = with_noise(
        flows_df, {"duration": (0.0, 1.0)}, col("row_id") % 2 * 0.1, ["row_id"]
    )
    assert [duration == 0.5 for _, duration in sorted(noisy_df.collect())] == [
        True,
        False,
        True,
        False,
    ]
