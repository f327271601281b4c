"""Tests for StoredForest, which never collects its trees to the driver. All rows are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import transform, when

from flowsift.detectors import forest
from flowsift.functions.vectors import entry, sparse_vector
from flowsift.plans.inputs import read_usable_flows
from tests.building import labelled_flow


@pytest.mark.parametrize("sparse", [False, True])
def test_stored_forest_matches_in_memory_trees_and_scores(
    spark, tmp_path, monkeypatch, sparse
):
    session = spark.newSession()
    rng = np.random.default_rng(3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(forest, "_ROWS_PER_COPY", 100)
    rows = [(n, int(rng.integers(3)), rng.normal(size=4).tolist()) for n in range(250)]
    df = session.createDataFrame(
        rows + rows[:20], "row_id bigint, y int, features array<double>"
    )
    if sparse:
        entries = transform(
            "features", lambda value, index: entry(when(value > 0, index), value)
        )
        df = df.withColumn("features", sparse_vector(4, entries))

    in_memory_model, stored_model = (
        model_cls.fit(df, trees=10, depth=4, n_classes=3)
        for model_cls in (forest.Forest, forest.StoredForest)
    )
    stored_model.save(session, str(tmp_path))
    loaded_model = forest.StoredForest.load(session, str(tmp_path))
    assert (
        forest.Forest.load(session, str(tmp_path)).trees == in_memory_model.trees
        and loaded_model.importances == in_memory_model.importances
    )
    assert sorted(loaded_model.score(df).collect()) == sorted(
        in_memory_model.score(df).collect()
    )
    assert loaded_model.score(df.filter("row_id < 0")).collect() == []
