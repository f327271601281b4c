"""Model selection and hyperparameter tuning for detectors, using only the training split."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, desc, row_number, stddev_pop

from flowsift.detectors.detector import get_model_class
from flowsift.detectors.forest import FULL_DEPTH
from flowsift.detectors.training import map_concurrently
from flowsift.detectors.validation import Candidate, cross_validate
from flowsift.operators.dedup import top_n_per_key
from flowsift.operators.preprocessing import Preprocessor
from flowsift.plans.inputs import read_usable_flows
from flowsift.sources.tables import create_small_df, write_table
from flowsift.storage import job_dir

__all__ = ["cross_validate_detectors", "tune_detectors", "feature_importance_top"]

TREE_MODELS = ("random_forest", "boosted_trees")
TOP_IMPORTANCES = 15
SEARCH_GRID = {
    "random_forest": {"trees": (100, 200), "depth": (10, FULL_DEPTH)},
    "svm": {"c": (1.0, 10.0), "gamma": (0.001, 0.1)},
    "boosted_trees": {"rounds": (200, 500), "depth": (3, 6)},
}


def cross_validate_detectors(
    spark: SparkSession, data_dir: str, *, folds: int = 10
) -> DataFrame:
    """Cross-validate both tree detectors on the same stratified folds, with per-model mean and standard deviation."""
    candidates = [Candidate(model_type, {}) for model_type in TREE_MODELS]
    fold_metrics = cross_validate(
        read_usable_flows(spark, data_dir, "train"), candidates, folds
    )
    model_window = Window.partitionBy("model")
    return fold_metrics.select(
        "model",
        "fold",
        col("n_cases").alias("n_rows"),
        (col("tp") + col("fn")).alias("n_attacks"),
        "accuracy",
        "weighted_f1",
        avg("accuracy").over(model_window).alias("accuracy_mean"),
        stddev_pop("accuracy").over(model_window).alias("accuracy_std"),
        avg("weighted_f1").over(model_window).alias("f1_mean"),
        stddev_pop("weighted_f1").over(model_window).alias("f1_std"),
    )


def tune_detectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, folds: int = 3
) -> DataFrame:
    """Rank each detector's hyperparameter combinations in ``SEARCH_GRID`` by cross-validated weighted F1.

    The test split is never read, so it remains an unbiased holdout for the selected hyperparameters. The ranking
    is persisted, and its ``settings`` values can be passed to ``train_gate_register`` unchanged.
    """
    candidates = [
        Candidate(model_type, dict(zip(grid, values)))
        for model_type, grid in SEARCH_GRID.items()
        for values in product(*grid.values())
    ]
    scores = (
        cross_validate(read_usable_flows(spark, data_dir, "train"), candidates, folds)
        .groupBy("model", "settings")
        .agg(
            avg("weighted_f1").alias("f1_mean"),
            stddev_pop("weighted_f1").alias("f1_std"),
            avg("accuracy").alias("accuracy_mean"),
            avg("fpr").alias("fpr_mean"),
        )
    )
    rank_window = Window.partitionBy("model").orderBy(desc("f1_mean"), "settings")
    ranked = scores.withColumn("place", row_number().over(rank_window)).withColumn(
        "is_best", col("place") == 1
    )
    return write_table(ranked, f"{job_dir(spark, out_dir)}/tuning")


def feature_importance_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tree detector's top 15 features by importance, flagging those that appear in both lists."""
    flows = read_usable_flows(spark, data_dir, "train")
    preprocessor = Preprocessor.fit(flows)
    vectors = preprocessor.transform(flows, "row_id", "y")
    model_importances = map_concurrently(
        spark,
        lambda model_type: get_model_class(model_type).fit(vectors).importances,
        TREE_MODELS,
    )
    importances = create_small_df(
        spark,
        [
            (model_type, *pair)
            for model_type, scores in zip(TREE_MODELS, model_importances)
            for pair in zip(preprocessor.names, scores)
        ],
        "model string, feature string, importance double",
    )
    top_features = top_n_per_key(
        importances, ["model"], [desc("importance"), "feature"], TOP_IMPORTANCES
    )
    in_both = count("*").over(Window.partitionBy("feature")) == len(TREE_MODELS)
    return top_features.select(
        "model", "place", "feature", "importance", in_both.alias("in_both")
    )
