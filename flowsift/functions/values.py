"""Helpers for finiteness checks, strict number parsing, ratios and literals."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    from_json,
    hour,
    lit,
    make_dt_interval,
    md5,
    minute,
    shiftrightunsigned,
    to_date,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from flowsift.schemas import CATEGORICAL, NUMERIC

# A numeric string: an optional sign, digits, an optional fraction and an optional exponent.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A sequence of space-terminated numbers with no exponent and too few digits to overflow a double.
_PLAIN_NUMBERS_PATTERN = r"\A(?:-?[0-9]{1,300}+(?:\.[0-9]++)?+ )*+\z"


def is_finite(value: Column | str) -> Column:
    """Check that a value is not NaN or infinite, preserving nulls. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def has_usable_features() -> Column:
    """Check that none of a flow's 41 features is null or non-finite. The result is never null."""
    # Zero times a finite number is zero; zero times anything else is NaN or null.
    zero_sum_sql = " + ".join(f"0D * `{name}`" for name in NUMERIC)
    return expr(
        " AND ".join(
            [
                f"{zero_sum_sql} <=> 0D",
                *(f"`{name}` IS NOT NULL" for name in CATEGORICAL),
            ]
        )
    )


def columns_to_array(columns: Iterable[str] = NUMERIC) -> Column:
    """Combine columns into an array. Defaults to the numeric features in schema order."""
    return expr(f"array({', '.join(f'`{name}`' for name in columns)})")


def parse_numbers(strings: Column) -> Column:
    """Parse an array of strings as doubles. Empty, padded, non-numeric and overflowing values become null.

    Nearly all arrays hold plain decimals and pass a single regex check. The rest are validated per element.
    """

    def parse_element(text: Column) -> Column:
        return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))

    def parse_array(values: Column) -> Column:
        is_plain = concat(array_join(values, " ", "null"), lit(" ")).rlike(
            _PLAIN_NUMBERS_PATTERN
        )
        return when(is_plain, values.try_cast("array<double>")).otherwise(
            transform(values, parse_element)
        )

    # Wrap the input in a single-element array so it is evaluated once rather than at every reference.
    return transform(array(strings), parse_array)[0]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def typed_literal(value: Any, schema: str | ArrayType) -> Column:
    """Encode a nested Python value of any size as a single literal with the given schema."""
    return from_json(lit(json.dumps(value, default=datetime.isoformat)), schema)


def dataset_fingerprint(*columns: str) -> Column:
    """Return an aggregate that computes an order-independent hash of all rows, including duplicates."""
    return md5(
        concat_ws(" ", count("*"), F.sum(xxhash64(*columns).cast("decimal(38)")))
    )


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, unaffected by the session time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def period_start(timestamp: Column | str, minutes: int) -> Column:
    """Floor a ``timestamp_ntz`` value to a multiple of ``minutes`` since midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    since_midnight = make_dt_interval(mins=minute_of_day - minute_of_day % minutes)
    return to_date(timestamp).cast("timestamp_ntz") + since_midnight
