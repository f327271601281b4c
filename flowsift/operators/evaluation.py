"""Confusion counts, classification metrics and exact ranking curves for detectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    signum,
    try_divide,
    when,
)

from flowsift.functions.metrics import binary_metrics, confusion_counts
from flowsift.functions.values import typed_literal, is_finite
from flowsift.operators.joins import lookup_join
from flowsift.operators.ordering import with_running_totals
from flowsift.storage import materialize

# Each class's scores are summarized by this many quantiles, each with a relative rank error of at most 1/accuracy.
# The estimated AUC is then within 1/500 + 2/10000 of the exact value.
AUC_QUANTILES, AUC_SKETCH_ACCURACY = 500, 10000


def compute_metrics(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str = "y",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute ``n_rows``, confusion counts over the labelled rows, and all binary metrics per group."""
    counts = df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"), *confusion_counts(label_col, prediction_col)
    )
    return counts.withColumns(binary_metrics())


def compute_holdout_metrics(scores: DataFrame) -> DataFrame:
    """Run ``compute_metrics`` per model on holdout cases, treating family codes as normal or attack."""
    return compute_metrics(scores, ["model"], "true_class", "predicted_class")


def compute_score_curve(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    score_col: str = "p_attack",
) -> DataFrame:
    """Return one curve point per group and distinct finite score (``threshold``).

    ``attacks`` and ``normals`` count the rows at the threshold, ``tp`` and ``fp`` count those at or
    above it, and ``n_attacks`` and ``n_normals`` are the group totals.
    """
    points = (
        df.filter(is_finite(score_col))
        .groupBy(*group_cols, col(score_col).alias("threshold"))
        .agg(
            count_if(col(label_col) > 0).alias("attacks"),
            count_if(col(label_col) <= 0).alias("normals"),
        )
    )
    points = materialize(points).withColumn("falling", -col("threshold"))
    curve = with_running_totals(
        points, group_cols, ["falling"], {"tp": col("attacks"), "fp": col("normals")}
    )
    totals = points.groupBy(*group_cols).agg(
        F.sum("attacks").alias("n_attacks"), F.sum("normals").alias("n_normals")
    )
    return lookup_join(
        curve.drop("falling"), totals, group_cols, "inner", spread_by=["threshold"]
    )


def compute_curve_areas(curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC ``auc`` and ``average_precision`` per group from ``compute_score_curve`` output.

    Ties count as half in the AUC. Each metric is null if a class it requires is absent.
    """
    concordant_pairs = col("normals") * (col("tp") - col("attacks") / 2)
    precision = col("tp") / (col("tp") + col("fp"))
    return curve.groupBy(*group_cols, "n_attacks", "n_normals").agg(
        try_divide(
            F.sum(concordant_pairs), col("n_attacks").cast("double") * col("n_normals")
        ).alias("auc"),
        try_divide(F.sum(col("attacks") * precision), "n_attacks").alias(
            "average_precision"
        ),
    )


def estimate_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    score_col: str = "p_attack",
) -> DataFrame:
    """Compute exact class counts and an approximate ROC ``auc`` per group in one pass, without sorting.

    Quantiles adapt to the score distribution, so the error bound holds for any distribution.
    """
    quantile_levels = typed_literal(
        [(i + 0.5) / AUC_QUANTILES for i in range(AUC_QUANTILES)], "array<double>"
    )
    class_conditions = {"attacks": col(label_col) > 0, "normals": col(label_col) <= 0}
    sketches = (
        df.filter(is_finite(score_col))
        .groupBy(*group_cols)
        .agg(
            *(
                count_if(condition).alias(f"n_{name}")
                for name, condition in class_conditions.items()
            ),
            *(
                percentile_approx(
                    when(condition, col(score_col)),
                    quantile_levels,
                    AUC_SKETCH_ACCURACY,
                ).alias(name)
                for name, condition in class_conditions.items()
            ),
        )
    )
    net_concordance = aggregate(
        "attacks",
        lit(0.0),
        lambda acc, attack: aggregate(
            "normals",
            acc,
            lambda inner_acc, normal: inner_acc + signum(attack - normal),
        ),
    )
    return sketches.select(
        *group_cols,
        "n_attacks",
        "n_normals",
        ((1 + net_concordance / AUC_QUANTILES**2) / 2).alias("auc"),
    )


def evaluate(predictions: DataFrame) -> dict[str, float]:
    """Return the confusion counts and all binary metrics for ``prediction`` against ``y``."""
    return compute_metrics(predictions, []).drop("n_rows").first().asDict()
