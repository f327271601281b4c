"""Fixed-length windows of consecutive flows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, size, sort_array, struct

from flowsift.operators.ordering import with_row_numbers

WINDOW_LENGTH = 20


def validate_window_length(length: int) -> None:
    if length < 2:
        raise ValueError(f"A window needs at least 2 rows, not {length}")


def build_tumbling_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    length: int,
    sort_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Group each key's rows, sorted by ``order_by``, into non-overlapping windows of ``length`` rows.

    Returns a zero-based ``window_no`` and ``steps``, the window's rows as an ordered array of structs. A key's last
    window may be incomplete. Skewed keys are numbered and grouped across multiple tasks. If ``sort_keys_df``, a
    materialized copy of the key and ordering columns, is provided, ``df`` is scanned only once.
    """
    validate_window_length(length)
    row_struct = struct(*(name for name in df.columns if name not in keys))
    grouped = with_row_numbers(
        df, keys, order_by, "_row_no", outline=sort_keys_df
    ).groupBy(*keys, expr(f"_row_no DIV {length}").alias("window_no"))
    sorted_steps = sort_array(collect_list(struct("_row_no", row_struct.alias("step"))))
    return grouped.agg(sorted_steps["step"].alias("steps"))


def full_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    length: int = WINDOW_LENGTH,
    sort_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Build windows with ``build_tumbling_windows`` and drop the incomplete ones."""
    return build_tumbling_windows(df, keys, order_by, length, sort_keys_df).filter(
        size("steps") == length
    )
