"""Check random forest splits against a brute-force search, along with model size and reproducibility."""

from __future__ import annotations

import io
import pickle

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, lit, transform, when

from flowsift.detectors import forest
from flowsift.detectors.bins import N_BINS
from flowsift.detectors.forest import Forest
from flowsift.functions.vectors import entry, sparse_vector


def _create_features_df(spark, features: np.ndarray, y: np.ndarray):
    rows = [(n, int(y[n]), vector.tolist()) for n, vector in enumerate(features)]
    return spark.createDataFrame(rows, "row_id bigint, y int, features array<double>")


def _probabilities(model: Forest, df) -> list[list[float]]:
    return [
        row.probabilities
        for row in sorted(model.score(df).select("row_id", "probabilities").collect())
    ]


@pytest.fixture(scope="module")
def noisy(spark):
    rng = np.random.default_rng(3)
    return _create_features_df(
        spark,
        rng.normal(size=(1500, 6)) * (rng.random((1500, 6)) < 0.7),
        rng.integers(0, 2, 1500),
    )


def test_deep_forest_serializes_compactly_and_round_trips(spark, noisy, tmp_path):
    model = Forest.fit(noisy, trees=20)
    n_nodes = sum(len(np.load(io.BytesIO(tree))["slots"]) for tree in model.trees)
    assert n_nodes > 20 * 300 and len(pickle.dumps(model)) < 10 * n_nodes
    model.save(spark, str(tmp_path))
    loaded = Forest.load(spark, str(tmp_path))
    assert loaded.importances == model.importances and _probabilities(
        loaded, noisy
    ) == _probabilities(model, noisy)


def test_forest_is_independent_of_core_count_and_vector_format(noisy, monkeypatch):
    entries = transform(
        "features", lambda value, index: entry(when(value != 0, index), value)
    )
    sparse_df = noisy.withColumn("features", sparse_vector(6, entries))
    sample_columns = {"draw": col("row_id"), "weight": lit(1.0)}
    monkeypatch.setattr(
        forest,
        "bounded_sample",
        lambda df, _: (df.withColumns(sample_columns), 1500, 6),
    )
    dense_model = Forest.fit(noisy, trees=4)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    sparse_model = Forest.fit(sparse_df, trees=4)
    assert dense_model.importances == sparse_model.importances and _probabilities(
        dense_model, noisy
    ) == _probabilities(sparse_model, sparse_df)


def test_splits_minimize_weighted_gini_and_leaves_store_class_proportions(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    features = rng.integers(-5, 6, (600, 2)).astype(float)
    y = rng.integers(0, 3, 600)
    sample_columns = {"draw": col("row_id"), "weight": 1 + 0.7 * col("y")}
    monkeypatch.setattr(
        forest, "bounded_sample", lambda df, _: (df.withColumns(sample_columns), 600, 2)
    )
    monkeypatch.setattr(forest, "_MAX_COUNTS", 300)
    model = Forest.fit(
        _create_features_df(spark, features, y), trees=1, n_classes=3, seed=7
    )
    tree = dict(np.load(io.BytesIO(model.trees[0])))

    def sum_class_weights(rows):
        return np.bincount(y[rows], 1 + 0.7 * y[rows], 3)

    def impurity(*subsets):
        return sum(
            weights.sum() - np.square(weights).sum() / weights.sum()
            for weights in map(sum_class_weights, subsets)
            if weights.any()
        )

    def split(rows, feature, threshold):
        return (
            rows[features[rows, feature] <= threshold],
            rows[features[rows, feature] > threshold],
        )

    node_queue = [(0, np.random.default_rng([7, 0]).integers(600, size=600))]
    for node, rows in node_queue:
        min_impurity = min(
            impurity(*split(rows, feature, threshold))
            for feature in (0, 1)
            for threshold in range(-5, 6)
        )
        feature, split_bin, subsets = tree["slots"][node], tree["limits"][node], [rows]
        if split_bin < N_BINS:
            subsets = split(rows, feature, model.cuts.points[feature][split_bin])
            node_queue += enumerate(subsets, tree["lefts"][node])
        else:
            assert tree["shares"][node] == pytest.approx(
                sum_class_weights(rows) / sum_class_weights(rows).sum()
            )
        assert impurity(*subsets) == pytest.approx(min_impurity, abs=1e-9)
    assert len(node_queue) == len(tree["slots"]) > 100
