from __future__ import annotations

import numpy as np
import pytest

from flowsift.detectors import kernel_svm
from flowsift.detectors.kernel_svm import KernelSvm, fourier_features


def _solve_dual_objective(
    mapped_features: np.ndarray, signed_labels: np.ndarray, c: float
) -> float:
    """Return the maximum of the SVM dual objective, using SMO with maximal violating pair selection."""
    kernel = mapped_features @ mapped_features.T
    dual_coefs = np.zeros(len(signed_labels))
    lower = np.minimum(c * signed_labels, 0)
    upper = np.maximum(c * signed_labels, 0)
    gradient = signed_labels.copy()
    while True:
        i = np.where(dual_coefs < upper, gradient, -np.inf).argmax()
        j = np.where(dual_coefs > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-7:
            return dual_coefs @ signed_labels - dual_coefs @ kernel @ dual_coefs / 2
        curvature = kernel[i, i] + kernel[j, j] - 2 * kernel[i, j]
        step = min(
            upper[i] - dual_coefs[i],
            dual_coefs[j] - lower[j],
            (gradient[i] - gradient[j]) / curvature,
        )
        dual_coefs[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])


def test_fit_converges_to_hinge_loss_optimum_in_few_passes(spark):
    rng = np.random.default_rng(0)
    points = rng.random((400, 5))
    y = np.square(points - 0.4).sum(axis=1) + rng.normal(0, 0.1, 400) > 0.45
    rows = [(n, int(y[n]), point.tolist()) for n, point in enumerate(points)]
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    model = KernelSvm.fit(
        spark.createDataFrame(rows, "row_id bigint, y int, features array<double>"),
        gamma=0.5,
    )
    assert scheduler.numTotalJobs() - jobs_before < 120

    mapped_features = fourier_features(points, 0.5, 256, model.seed)
    signed_labels = 2.0 * y - 1
    weights = np.array(model.weights)
    objective = (
        weights @ weights / 2
        + 10
        * np.maximum(
            1 - signed_labels * (mapped_features @ weights + model.intercept), 0
        ).sum()
    )
    assert objective / 4000 == pytest.approx(
        _solve_dual_objective(mapped_features, signed_labels, 10) / 4000, abs=3e-6
    )


def test_line_search_and_subsequent_steps_share_one_data_pass(spark, monkeypatch):
    rng = np.random.default_rng(0)
    passes = []
    original_minimise = kernel_svm._minimise
    points = rng.random((2000, 5))
    y = points.sum(axis=1) + rng.normal(0, 0.5, 2000) > 2.5
    rows = [(n, int(y[n]), point.tolist()) for n, point in enumerate(points)]

    def minimise_spy(run_pass, *args):
        return original_minimise(
            lambda *pass_args: passes.append(pass_args) or run_pass(*pass_args), *args
        )

    monkeypatch.setattr(kernel_svm, "_minimise", minimise_spy)
    KernelSvm.fit(
        spark.createDataFrame(rows, "row_id bigint, y int, features array<double>")
    )
    assert 0 < len(passes) <= 6
