"""Unpivot numeric features to long format, so one aggregation covers all of them in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from flowsift.functions.values import columns_to_array, typed_literal, finite_or_null
from flowsift.schemas import NUMERIC


def feature_slots(spark: SparkSession, names: Sequence[str] = NUMERIC) -> DataFrame:
    """Return one row per ``feature`` with its index as ``slot``. Defaults to the numeric features."""
    return spark.range(1, numPartitions=1).select(
        posexplode(typed_literal(names, "array<string>")).alias("slot", "feature")
    )


def explode_features(
    flows: DataFrame, *keep_cols: str, vector: str | None = None
) -> DataFrame:
    """Explode each flow's numeric features, or the ``vector`` column if given, into ``slot`` and ``value`` rows."""
    return flows.select(
        *keep_cols,
        posexplode(vector or columns_to_array(NUMERIC)).alias("slot", "value"),
    )


def explode_finite_features(
    flows: DataFrame, *keep_cols: str, vector: str | None = None
) -> DataFrame:
    """Like ``explode_features``, but replace NaN and infinite values with null."""
    return explode_features(flows, *keep_cols, vector=vector).withColumn(
        "value", finite_or_null("value")
    )
