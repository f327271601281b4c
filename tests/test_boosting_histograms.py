"""Tests for the gradient histograms that boosting uses to select splits."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from flowsift.detectors.boosting import _GradientHistogramBuilder


@pytest.mark.parametrize("share", [1.0, 0.5, 0.0])
def test_histogram_sums_are_exact_with_bounded_memory(share):
    rng, n_rows = np.random.default_rng(1), 100_000
    bins = (rng.integers(0, 4, (n_rows, 20)) * (rng.random((n_rows, 1)) < 0.9)).astype(
        np.int8
    )
    grad_hess = rng.integers(-9, 9, n_rows) + 1j * rng.integers(0, 9, n_rows)
    builder = _GradientHistogramBuilder(bins, [3] * 20)
    row_indices = np.flatnonzero(rng.random(n_rows) < share)

    tracemalloc.start()
    sums = builder.right_of_cuts(row_indices, grad_hess)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    splits = zip(builder.slots, builder.limits)
    assert sums.tolist() == [
        grad_hess[row_indices[bins[row_indices, feature] > threshold]].sum()
        for feature, threshold in splits
    ]
    assert peak < 4 << 20
