"""Drift alarms based on the maximum published PSI in each five-minute period.

Metric points are first aggregated to one row per period, so window partition sizes are bounded by the
number of periods in the time range, regardless of how many points a dataset publishes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from flowsift.functions.decisions import MAX_PSI, alarm_state
from flowsift.functions.values import is_finite, period_start

PERIOD_MINUTES = 5
_GAP_CHUNK_SIZE = 4096


def _periods_to_interval(n_periods: Column) -> Column:
    return make_dt_interval(mins=lit(PERIOD_MINUTES)) * n_periods


def observed_periods(points_df: DataFrame) -> DataFrame:
    """Compute the alarm state of each period with a valid PSI point. Also supports streaming DataFrames."""
    valid_df = points_df.filter((col("metric") == MAX_PSI) & is_finite("metric_value"))
    periods_df = valid_df.groupBy(
        "dataset_id", period_start("measured_at", PERIOD_MINUTES).alias("period_start")
    ).agg(
        count("*").alias("n_points"),
        F.max("metric_value").alias("max_psi"),
        F.max("measured_at").alias("last_point_at"),
    )
    return periods_df.withColumn("alarm_state", alarm_state(col("max_psi")))


def fill_missing_periods(periods_df: DataFrame) -> DataFrame:
    """Fill the gaps between observed periods with 'OK' periods, forward-filling ``last_point_at``."""
    next_start = lead("period_start").over(
        Window.partitionBy("dataset_id").orderBy("period_start")
    )
    n_missing = (
        call_function(
            "div", next_start - col("period_start"), _periods_to_interval(lit(1))
        )
        - 1
    )
    gaps_df = periods_df.withColumn("n_silent", coalesce(n_missing, lit(0)))
    # Explode long gaps in chunks to limit the size of each array.
    chunks_df = gaps_df.withColumn(
        "chunk", explode(sequence(lit(0), "n_silent", lit(_GAP_CHUNK_SIZE)))
    )
    steps = sequence(
        "chunk", least(col("chunk") + _GAP_CHUNK_SIZE - 1, col("n_silent"))
    )
    max_psi = when(col("step") == 0, col("max_psi"))
    return chunks_df.withColumn("step", explode(steps)).select(
        "dataset_id",
        (col("period_start") + _periods_to_interval(col("step"))).alias("period_start"),
        when(col("step") == 0, col("n_points")).otherwise(0).alias("n_points"),
        max_psi.alias("max_psi"),
        alarm_state(max_psi).alias("alarm_state"),
        "last_point_at",
    )


def find_alarm_episodes(periods_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive 'ALARM' periods (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy("dataset_id").orderBy("period_start")
    )
    alarms_df = periods_df.filter(col("alarm_state") == "ALARM")
    runs_df = alarms_df.withColumn(
        "run", col("period_start") - _periods_to_interval(row_number)
    )
    return (
        runs_df.groupBy("dataset_id", "run")
        .agg(
            F.min("period_start").alias("raised_at"),
            (F.max("period_start") + _periods_to_interval(lit(1))).alias("cleared_at"),
            count("*").alias("n_periods"),
            F.max("max_psi").alias("peak_psi"),
        )
        .drop("run")
    )
