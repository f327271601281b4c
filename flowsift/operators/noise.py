"""Deterministic Gaussian noise on numeric features, for robustness testing of monitors and detectors."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import cos, expr, get, lit, log, sqrt, transform, when

from flowsift.functions.values import columns_to_array, typed_literal, uniform
from flowsift.operators.partitioning import with_columns_evaluated_once
from flowsift.operators.preprocessing import Bounds
from flowsift.schemas import SEED


def with_noise(
    flows: DataFrame,
    bounds: Bounds,
    level: Column,
    id_cols: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Add noise with a standard deviation of ``level`` times each feature's range (1 if the range is zero).

    The noise is derived from the seed and ``id_cols``, so a recomputed row gets the same values.
    """
    ranges = typed_literal(
        [high - low or 1.0 for low, high in bounds.values()], "array<double>"
    )

    def add_noise(value: Column, slot: Column) -> Column:
        u1, u2 = (uniform(lit(seed), lit(draw), slot, *id_cols) for draw in (1, 2))
        return value + level * get(ranges, slot) * sqrt(-2 * log(1 - u1)) * cos(
            math.tau * u2
        )

    values = columns_to_array(bounds)
    noisy = with_columns_evaluated_once(
        flows, _noisy=when(level == 0, values).otherwise(transform(values, add_noise))
    )
    return noisy.withColumns(
        {name: expr(f"_noisy[{slot}]") for slot, name in enumerate(bounds)}
    ).drop("_noisy")
