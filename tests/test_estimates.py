"""Check that approximate jobs match exact results within their documented error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from flowsift.operators.evaluation import estimate_auc
from flowsift.plans import drift, quality, serving
from flowsift.plans.shared_sql import FIRST_ARRIVALS, PREDICTIONS, GROUND_TRUTH
from tests.comparing import roc_auc, query_duckdb


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tables, medium_dir
):
    source_rows = query_duckdb(
        medium_dir, "SELECT flow_id, host_id, ingest_time FROM live_flows"
    )
    flows = [
        row | {"flow_id": row["flow_id"] * 5 + offset}
        for row in source_rows
        for offset in range(5)
    ]
    daily_counts = sorted(
        quality.distinct_flows_approx(spark, tables(live_flows=flows)).collect()
    )
    seen_ids = {"flow": set(), "host": set()}
    for day in daily_counts:
        rows = [row for row in flows if row["ingest_time"].date() == day.ingest_day]
        assert day.n_rows == len(rows)
        for entity, cumulative_ids in seen_ids.items():
            daily_ids = {row[f"{entity}_id"] for row in rows} - {None}
            cumulative_ids |= daily_ids
            assert day[f"n_{entity}s"] == pytest.approx(len(daily_ids), rel=0.05, abs=2)
            assert day[f"{entity}s_to_date"] == pytest.approx(
                len(cumulative_ids), rel=0.05, abs=2
            )
    counts_with_duplicates = sorted(
        quality.distinct_flows_approx(
            spark, tables(live_flows=flows[::-1] + flows)
        ).collect()
    )
    assert [day[2:] for day in counts_with_duplicates] == [
        day[2:] for day in daily_counts
    ]


def test_approx_auc_of_served_predictions_is_within_tolerance(spark, awkward_dir):
    statement = f"WITH {PREDICTIONS}, {GROUND_TRUTH} FROM predictions JOIN truths USING (flow_id) WHERE isfinite(p_attack)"
    labelled_predictions = query_duckdb(awkward_dir, statement)
    version_metrics = serving.roc_auc_approx(spark, awkward_dir).collect()
    assert sum(
        version.n_attacks + version.n_normals for version in version_metrics
    ) == len(labelled_predictions)
    for version in version_metrics:
        rows = [
            row
            for row in labelled_predictions
            if (row["model"], row["model_version"]) == version[:2]
        ]
        assert version.n_attacks == sum(row["y"] for row in rows)
        has_both_classes = version.n_attacks and version.n_normals
        assert version.auc == (
            pytest.approx(roc_auc(rows), abs=0.0022) if has_both_classes else None
        )


def test_approx_auc_handles_tightly_clustered_scores_and_class_imbalance(spark):
    rng = np.random.default_rng(2)
    y = (rng.random(30_000) < 0.01).astype(int)
    scores = 0.5 + 1e-9 * np.maximum(rng.normal(y), 0)
    rows = [
        {"y": int(label), "p_attack": float(score)} for label, score in zip(y, scores)
    ]
    assert estimate_auc(
        spark.createDataFrame(rows), [], "y"
    ).first().auc == pytest.approx(roc_auc(rows), abs=0.0022)


def test_approx_deciles_are_within_tolerance_and_their_psi_is_exact(spark, medium_dir):
    statements = (
        "FROM labelled_flows WHERE split = 'train'",
        f"WITH {FIRST_ARRIVALS} FROM arrivals",
    )
    datasets = [query_duckdb(medium_dir, statement) for statement in statements]
    for result in drift.feature_drift_approx(spark, medium_dir).collect():
        columns = ([row[result.feature] for row in rows] for rows in datasets)
        reference, current = (
            np.sort([x for x in column if x is not None and math.isfinite(x)])
            for column in columns
        )
        assert (result.n_reference, result.n_current) == (len(reference), len(current))
        assert (result.deciles[0], result.deciles[10]) == (reference[0], reference[-1])
        expected_ranks = np.arange(11) / 10 * len(reference)
        tolerance = 0.001 * len(reference) + 1
        assert (
            np.searchsorted(reference, result.deciles, "left") + 1
            <= expected_ranks + tolerance
        ).all()
        assert (
            np.searchsorted(reference, result.deciles, "right")
            >= expected_ranks - tolerance
        ).all()

        counts = (
            np.histogram(values, np.unique(result.deciles))[0]
            for values in (reference, current)
        )
        r, c = (np.maximum(count / (count.sum() + 1e-9), 1e-9) for count in counts)
        assert result.psi == pytest.approx(((c - r) * np.log(c / r)).sum(), abs=1e-6)
