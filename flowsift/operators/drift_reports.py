"""Aggregate per-feature PSI into a summary and a nested report for each window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    format_string,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from flowsift.functions.decisions import ATTACK_RATE_TOLERANCE, window_status

TOP_N_DRIFTED_FEATURES = 5
REPORT_DECIMALS = 4


def collect_by_psi_desc(*fields: str) -> Column:
    """Aggregate a window's features into structs of ``fields``, sorted by descending PSI and then by name."""
    entry = struct(-col("psi"), "feature", struct(*fields).alias("entry"))
    return sort_array(collect_list(entry))["entry"]


def summarise_drift(drift_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per window with its sample counts, ranked ``features`` and overall drift status."""
    n_drifted = count_if(col("status") != "STABLE")
    summary_df = drift_df.groupBy(*by).agg(
        F.max("reference_rows").alias("n_reference"),
        F.max("n_rows").alias("n_current"),
        n_drifted.cast("int").alias("n_drifted"),
        (n_drifted / count("*")).alias("drift_share"),
        collect_by_psi_desc("feature", "psi", "status").alias("features"),
    )
    top_feature = col("features")[0]
    return summary_df.withColumns(
        {
            "overall_status": window_status(col("drift_share")),
            "max_psi": top_feature["psi"],
            "top_feature": top_feature["feature"],
        }
    )


def _build_section(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _round_fields(**fields: Column) -> dict[str, Column]:
    return {name: F.round(value, REPORT_DECIMALS) for name, value in fields.items()}


def build_nested_report(
    window: Column, run_time: datetime, **sections: Column
) -> Column:
    """Build the report struct for a summarised window, appending any additional ``sections``."""
    return _build_section(
        timestamp=lit(f"{run_time:%Y%m%d_%H%M%S}"),
        window=window,
        n_features=size("features"),
        n_reference_samples=col("n_reference"),
        n_current_samples=col("n_current"),
        feature_drift=_build_section(
            n_drifted=col("n_drifted"),
            **_round_fields(drift_share=col("drift_share")),
            overall_status=col("overall_status"),
            top_drifted=F.slice("features", 1, TOP_N_DRIFTED_FEATURES),
            all_features=col("features"),
        ),
        **sections,
    )


def rate_change(reference: Column, current: Column) -> Column:
    """Return ``current - reference``, rounded so that floating-point error cannot push it over a threshold."""
    return F.round(current - reference, 9)


def rate_alert(reference: Column, current: Column) -> Column:
    return F.abs(rate_change(reference, current)) > ATTACK_RATE_TOLERANCE


def detector_sections() -> dict[str, Column]:
    """Build the prediction and performance drift sections. Each is null if its metrics are unavailable.

    They compare a window's ``attack_rate``, ``accuracy`` and ``weighted_f1`` with its ``reference_`` columns.
    """
    reference_rate = col("reference_attack_rate")
    current_rate = col("attack_rate")
    alert = rate_alert(reference_rate, current_rate)
    message = format_string(
        "The predicted attack rate moved by %+.1f points.",
        100 * (current_rate - reference_rate),
    )
    predictions = _build_section(
        reference=_build_section(
            **_round_fields(normal_rate=1 - reference_rate, attack_rate=reference_rate)
        ),
        current=_build_section(
            **_round_fields(normal_rate=1 - current_rate, attack_rate=current_rate)
        ),
        **_round_fields(delta_attack_rate=current_rate - reference_rate),
        alert=alert,
        message=when(alert, message).otherwise("The predicted attack rate is steady."),
    )
    reference_metrics = {
        "accuracy": col("reference_accuracy"),
        "f1": col("reference_f1"),
    }
    current_metrics = {"accuracy": col("accuracy"), "f1": col("weighted_f1")}
    performance = _build_section(
        reference=_build_section(**_round_fields(**reference_metrics)),
        current=_build_section(**_round_fields(**current_metrics)),
        **_round_fields(
            **{
                f"{name}_delta": current_metrics[name] - reference_metrics[name]
                for name in current_metrics
            }
        ),
    )
    return {
        "prediction_drift": when(current_rate.isNotNull(), predictions),
        "performance_drift": when(current_metrics["accuracy"].isNotNull(), performance),
    }
