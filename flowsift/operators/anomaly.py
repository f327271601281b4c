"""Anomaly thresholds from reconstruction errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from flowsift.operators.ordering import exact_percentiles
from flowsift.storage import materialize

NORMAL_ERROR_PERCENTILE = 95


def compute_error_thresholds(
    normal_df: DataFrame, by: Sequence[str] = (), decimals: int | None = None
) -> DataFrame:
    """Compute each group's ``threshold`` as the 95th percentile of ``recon_error`` on normal traffic."""
    counts_df = normal_df.groupBy(*by, col("recon_error").alias("value")).agg(
        count("*").alias("n")
    )
    percentiles_df = exact_percentiles(
        materialize(counts_df), by, [NORMAL_ERROR_PERCENTILE], decimals
    )
    return percentiles_df.select(*by, col("percentiles")[0].alias("threshold"))
