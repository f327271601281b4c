"""Classification metrics as expressions over the confusion counts ``tn``, ``fp``, ``fn`` and ``tp``.

Attack is the positive class. Metrics with a zero denominator evaluate to 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, when

from flowsift.functions.values import safe_divide

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
GATE_METRICS = (
    *CONFUSION_COLUMNS,
    "accuracy",
    "attack_precision",
    "attack_recall",
    "f1",
    "fpr",
)


def _cells(label_col: str, prediction_col: str) -> dict[str, Column]:
    is_attack = col(label_col) > 0
    predicted_attack = col(prediction_col) > 0
    return {
        "tn": ~is_attack & ~predicted_attack,
        "fp": ~is_attack & predicted_attack,
        "fn": is_attack & ~predicted_attack,
        "tp": is_attack & predicted_attack,
    }


def confusion_counts(label_col: str, prediction_col: str) -> list[Column]:
    """Return the four confusion matrix aggregates. Any class above 0 is an attack; null labels are excluded."""
    return [
        count_if(condition).alias(name)
        for name, condition in _cells(label_col, prediction_col).items()
    ]


def confusion_cell(label_col: str, prediction_col: str) -> Column:
    """Return the name of the row's confusion matrix cell, or null if its label is null."""
    return coalesce(
        *(
            when(condition, name)
            for name, condition in _cells(label_col, prediction_col).items()
        )
    )


def binary_metrics() -> dict[str, Column]:
    """Return expressions for attack-class metrics and support-weighted averages over both classes."""
    tn, fp, fn, tp = (col(name) for name in CONFUSION_COLUMNS)
    n_attack, n_normal = tp + fn, tn + fp
    accuracy = safe_divide(tp + tn, n_attack + n_normal)
    precision = safe_divide(tp, tp + fp)
    f1 = safe_divide(2 * tp, 2 * tp + fp + fn)

    def weighted_average(attack_metric: Column, normal_metric: Column) -> Column:
        return safe_divide(
            n_attack * attack_metric + n_normal * normal_metric, n_attack + n_normal
        )

    return {
        "n_cases": n_attack + n_normal,
        "accuracy": accuracy,
        "attack_precision": precision,
        "attack_recall": safe_divide(tp, n_attack),
        "f1": f1,
        "fpr": safe_divide(fp, n_normal),
        "weighted_precision": weighted_average(precision, safe_divide(tn, tn + fn)),
        "weighted_recall": accuracy,
        "weighted_f1": weighted_average(f1, safe_divide(2 * tn, 2 * tn + fp + fn)),
    }
