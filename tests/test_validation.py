"""Tests for cross-validating multiple candidate models in one run."""

from __future__ import annotations

from flowsift.detectors.detector import Detector
from flowsift.detectors.validation import Candidate, cross_validate
from flowsift.plans.inputs import read_usable_flows
from tests.building import labelled_flow


def test_forest_candidates_reuse_trees_and_match_standalone_metrics(
    spark, tables, monkeypatch
):
    rows = [
        labelled_flow(
            n, "smurf" if n * n % 7 < 2 else "normal", src_bytes=n, dst_bytes=n % 7
        )
        for n in range(120)
    ]
    flows_df = read_usable_flows(spark, tables(labelled_flows=rows), "train")
    forest_params = (1, 5), (9, 5), (3, 1)
    candidates = [
        Candidate("random_forest", {"trees": trees, "depth": depth})
        for trees, depth in forest_params
    ]
    standalone_metrics = [
        sorted(cross_validate(flows_df, [candidate], 2).collect())
        for candidate in candidates
    ]
    assert [row.accuracy for row in standalone_metrics[0]] != [
        row.accuracy for row in standalone_metrics[1]
    ]

    fitted_tree_counts = []
    original_fit = Detector.fit_vectors

    def spy_fit(*args, **kwargs):
        fitted_tree_counts.append(kwargs["trees"])
        return original_fit(*args, **kwargs)

    monkeypatch.setattr(Detector, "fit_vectors", spy_fit)
    assert sorted(cross_validate(flows_df, candidates, 2).collect()) == sorted(
        sum(standalone_metrics, [])
    )
    assert sorted(fitted_tree_counts) == [3, 3, 9, 9]
