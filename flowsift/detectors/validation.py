"""Stratified cross-validation of detectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import chain, product
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowsift.detectors.detector import (
    Detector,
    format_hyperparameters,
    build_feature_vectors,
)
from flowsift.detectors.training import map_concurrently
from flowsift.functions.metrics import binary_metrics, confusion_counts
from flowsift.operators.preprocessing import Preprocessor
from flowsift.operators.splits import with_folds
from flowsift.sources.tables import create_small_df
from flowsift.storage import cached


class Candidate(NamedTuple):
    kind: str
    settings: dict[str, Any]


def _group_by_shared_fit(candidates: Sequence[Candidate]) -> list[list[Candidate]]:
    """Group candidates that differ only in tree count, with the largest forest first in each group.

    Trees are trained independently of forest size, so a smaller forest is a prefix of a larger one.
    """
    groups: dict[tuple, list[Candidate]] = {}
    for candidate in sorted(candidates, key=lambda c: -c.settings.get("trees", 0)):
        is_forest = (
            candidate.kind == "random_forest" and candidate.settings.get("trees", 0) > 0
        )
        shared_settings = (
            candidate.settings | {"trees": None} if is_forest else candidate.settings
        )
        groups.setdefault(
            (candidate.kind, *sorted(shared_settings.items())), []
        ).append(candidate)
    return sorted(groups.values(), key=lambda group: candidates.index(group[0]))


def _derive_candidate_detector(detector: Detector, candidate: Candidate) -> Detector:
    """Derive a candidate's detector from the one fitted for the largest candidate in its group."""
    if candidate.kind != "random_forest":
        return detector
    trees = detector.model.trees[: candidate.settings.get("trees")]
    return replace(detector, model=replace(detector.model, trees=trees))


def cross_validate(
    flows: DataFrame, candidates: Sequence[Candidate], n_folds: int
) -> DataFrame:
    """Evaluate each candidate on each fold, fitting the preprocessor and model on the other folds only.

    Returns ``model``, ``settings``, ``fold``, the confusion counts and all binary metrics.
    """
    spark = flows.sparkSession
    with cached(with_folds(flows, n_folds)) as folds_df:
        train_dfs = [folds_df.filter(col("fold") != fold) for fold in range(n_folds)]
        preprocessors = map_concurrently(spark, Preprocessor.fit, train_dfs)

        def evaluate_candidate(
            fold: int, candidate: Candidate, detector: Detector
        ) -> tuple:
            scored = _derive_candidate_detector(detector, candidate).score(
                folds_df.filter(col("fold") == fold), "y"
            )
            counts = scored.agg(*confusion_counts("y", "prediction")).first()
            return (
                candidate.kind,
                format_hyperparameters(candidate.settings),
                fold,
                *counts,
            )

        def evaluate_group(task: tuple[int, list[Candidate]]) -> list[tuple]:
            fold, group = task
            kind, settings = group[0]
            vectors = build_feature_vectors(
                kind, preprocessors[fold], train_dfs[fold], "row_id", "y"
            )
            detector = Detector.fit_vectors(
                kind, preprocessors[fold], vectors, **settings
            )
            return [
                evaluate_candidate(fold, candidate, detector) for candidate in group
            ]

        results = list(
            chain(
                *map_concurrently(
                    spark,
                    evaluate_group,
                    product(range(n_folds), _group_by_shared_fit(candidates)),
                )
            )
        )
    schema = "model string, settings string, fold int, tn bigint, fp bigint, fn bigint, tp bigint"
    return create_small_df(spark, results, schema).withColumns(binary_metrics())
