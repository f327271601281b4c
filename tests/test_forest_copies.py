"""Tests for how much forest model data passes through the driver. All rows are synthetic random data."""

from __future__ import annotations

import io
import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.serializers import CloudPickleSerializer

from flowsift.detectors.forest import Forest, _Tree
from flowsift.plans.inputs import read_usable_flows
from tests.building import labelled_flow


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    records = [
        (n, int(rng.integers(2)), rng.normal(size=6).tolist()) for n in range(3000)
    ]
    return spark.createDataFrame(
        records, "row_id bigint, y int, features array<double>"
    )


@pytest.fixture(scope="module")
def model(rows) -> Forest:
    return Forest.fit(rows, trees=40)


def test_scoring_plans_reuse_broadcast_trees(spark, rows, model, monkeypatch):
    pickle_sizes = []
    original_dumps = CloudPickleSerializer.dumps

    def dumps_spy(serializer, function):
        pickle_sizes.append(len(pickled := original_dumps(serializer, function)))
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_spy)
    scores = model.score(rows).collect()
    assert max(pickle_sizes) < sum(map(len, model.trees)) / 2 and model._broadcast(
        spark
    ) is model._broadcast(spark)
    assert pickle.loads(pickle.dumps(model)).score(rows).collect() == scores
    assert replace(model, trees=model.trees[:1]).score(rows).collect() != scores


def test_save_reuses_broadcast_trees(spark, rows, model, tmp_path, monkeypatch):
    model.score(rows)
    for method_name in ("parallelize", "broadcast"):
        monkeypatch.setattr(SparkContext, method_name, None)
    model.save(spark, str(tmp_path))
    assert Forest.load(spark, str(tmp_path)).trees == model.trees


def test_saved_forest_loads_without_collect(spark, rows, model, tmp_path, monkeypatch):
    model.save(spark, str(tmp_path))
    monkeypatch.setattr(type(rows), "collect", None)
    assert Forest.load(spark, str(tmp_path)).trees == model.trees


@pytest.mark.parametrize(("n_nodes", "n_bytes"), [(256, 1), (257, 2), (65_537, 4)])
def test_compressed_tree_uses_smallest_lossless_integer_dtype(n_nodes, n_bytes):
    indices = np.arange(n_nodes, dtype=np.int32)
    tree = _Tree(indices, np.zeros(n_nodes, np.int8), indices, np.ones((n_nodes, 1)))
    loaded = _Tree(**np.load(io.BytesIO(tree.compress())))
    assert loaded.slots.itemsize == loaded.lefts.itemsize == n_bytes and all(
        map(np.array_equal, loaded, tree)
    )
