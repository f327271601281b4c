"""Drift alarm history, computed from published metric points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators.alarms import (
    find_alarm_episodes,
    observed_periods,
    fill_missing_periods,
)
from flowsift.sources.tables import read_table

__all__ = ["psi_alarm_periods", "psi_alarm_episodes"]


def psi_alarm_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the alarm for every five-minute period, showing where an 'OK' state is due to missing data."""
    return fill_missing_periods(
        observed_periods(read_table(spark, data_dir, "metric_points"))
    )


def psi_alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when the alarm was raised and cleared, so that notifications can be sent once per episode."""
    return find_alarm_episodes(
        observed_periods(read_table(spark, data_dir, "metric_points"))
    )
