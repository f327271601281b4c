"""Jobs must not cache all feature vectors.

A cached vector is about 30 times the size of its stored flow, and is held entirely by the task that read the flow.
"""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from flowsift.detectors.boosting import BoostedTrees
from flowsift.detectors.forest import Forest
from flowsift.plans import features, model_choice
from tests.building import labelled_flow


@pytest.fixture
def fitted_plans(monkeypatch) -> list[str]:
    """Stub `fit` on the tree models and capture the optimized query plan of each training DataFrame."""
    plans = []

    def fake_fit(train_df, **_):
        plans.append(train_df._jdf.queryExecution().optimizedPlan().toString())
        importances = [0.0] * len(train_df.first().features)
        return SimpleNamespace(
            importances=importances,
            score=lambda df: df.withColumn("prediction", col("y")),
        )

    for model_cls in (Forest, BoostedTrees):
        monkeypatch.setattr(model_cls, "fit", fake_fit)
    return plans


def test_recursive_feature_elimination_does_not_cache_all_vectors(
    spark, tables, fitted_plans
):
    features.select_features_recursive(
        spark, tables(labelled_flows=[labelled_flow(n) for n in range(10)])
    )
    assert len(fitted_plans) == 10 and not any(
        "InMemoryRelation" in plan for plan in fitted_plans
    )


def test_feature_importance_report_does_not_cache_all_vectors(
    spark, tables, fitted_plans
):
    model_choice.feature_importance_top(
        spark, tables(labelled_flows=[labelled_flow(n) for n in range(10)])
    )
    assert len(fitted_plans) == 2 and not any(
        "InMemoryRelation" in plan for plan in fitted_plans
    )
