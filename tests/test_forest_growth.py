"""Tests for per-task memory usage and histogram counts when growing trees."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from flowsift.detectors.bins import BinEdges, HistogramBuilder
from flowsift.detectors.forest import _TreeGrower
from flowsift.operators.matrices import from_matrix


def test_tree_growth_uses_bounded_memory_per_value():
    rng, n_rows = np.random.default_rng(1), 100_000
    bins = rng.integers(0, 4, (n_rows, 40)).astype(np.int8)
    sample = pa.table(
        {
            "bins": from_matrix(bins),
            "y": (bins[:, 0] > 1).astype(np.int32),
            "weight": np.ones(n_rows),
        }
    )

    tracemalloc.start()
    _TreeGrower(
        sample, BinEdges([np.arange(3) + 0.5] * 40), n_classes=2, depth=4, seed=1
    ).grow(0)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak < 5 * bins.size


@pytest.mark.parametrize("usual", range(4))
def test_split_counts_are_exact_for_any_most_frequent_bin(usual):
    rng, n_rows = np.random.default_rng(2), 5000
    bins = np.where(
        rng.random((n_rows, 2)) < 0.6, usual, rng.integers(0, 4, (n_rows, 2))
    ).astype(np.int8)
    y = rng.integers(0, 2, n_rows)
    bootstrap_counts = rng.integers(1, 4, n_rows).astype(np.int32)
    builder = HistogramBuilder(BinEdges([np.arange(3) + 0.5] * 2), from_matrix(bins))

    sums = builder.count(np.arange(n_rows), bootstrap_counts, y, 2)
    actual = builder.beyond(sums[None], np.zeros(6, int), np.arange(6))

    opposite_side_masks = [
        (bins[:, feature] > threshold) != (usual > threshold)
        for feature in range(2)
        for threshold in range(3)
    ]
    assert actual.tolist() == [
        [bootstrap_counts[mask & (y == label)].sum() for mask in opposite_side_masks]
        for label in range(2)
    ]
