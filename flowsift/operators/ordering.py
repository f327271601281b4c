"""Row numbers, running totals and exact percentiles over groups of any size.

A window sends each group to one task. To avoid that, rows are first split into range buckets at sampled bounds.
Windows then run within each bucket, and a small table of bucket totals supplies the offsets. A row's
bucket depends only on its values, so a recomputed partition always matches the first attempt.

The input is read three times, twice for the ordering columns only. Materialize it if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_from_entries,
    min_by,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from flowsift.operators.partitioning import get_shuffle_parallelism

BUCKETS_PER_TASK = 8
MAX_BUCKETS = 1 << 16


def get_bucket_count(spark: SparkSession) -> int:
    return min(BUCKETS_PER_TASK * get_shuffle_parallelism(spark), MAX_BUCKETS)


def search_sorted(key: Column, bounds: Column, n_bounds: int) -> Column:
    """Count the bounds <= ``key`` by binary search over at most ``n_bounds`` sorted bounds."""
    steps = array(
        *(lit(1 << bit) for bit in reversed(range(max(n_bounds, 1).bit_length())))
    )
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            key >= get(bounds, index + step - 1), index + step
        ).otherwise(index),
    )


def _range_bucket_id(df: DataFrame, columns: Sequence[str]) -> Column:
    n_bounds = get_bucket_count(df.sparkSession) - 1
    sample_hash = xxhash64(*columns)
    sample = df.groupBy(pmod(F.hash(*columns), n_bounds)).agg(
        struct(*(min_by(name, sample_hash).alias(name) for name in columns)).alias(
            "bound"
        )
    )
    bounds_json = sample.agg(to_json(sort_array(collect_list("bound")))).first()[0]
    bounds = from_json(lit(bounds_json), ArrayType(sample.schema["bound"].dataType))
    return search_sorted(struct(*columns), bounds, n_bounds)


def with_range_bucket(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the range bucket ID ``_slice``, which is non-decreasing in ``columns`` order."""
    return df.withColumn("_slice", _range_bucket_id(df, columns))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    amounts: Mapping[str, Column],
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative sum of each amount per key, including the current row.

    ``order_cols`` sort ascending and must uniquely identify rows within a key. ``outline`` may be a
    materialized projection of ``df`` with just the columns used here; ``df`` is then read only once.
    """
    outline = df if outline is None else outline
    bucket_id = _range_bucket_id(outline, [*keys, *order_cols])
    bucketed = df.withColumn("_slice", bucket_id)
    join_key = struct(*keys, "_slice")
    by_bucket = outline.withColumn("_slice", bucket_id).groupBy(*keys, "_slice")
    totals = by_bucket.agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        join_key.alias("_part"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in amounts
        ),
    ).dropna()

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = bucketed.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
    )
    # Only a bucket's first key can have rows in earlier buckets, so `offsets` has fewer than MAX_BUCKETS rows.
    joined = local_totals.join(broadcast(offsets), join_key == col("_part"), "left")
    return joined.withColumns(
        {name: col(name) + coalesce(f"_before_{name}", lit(0)) for name in amounts}
    ).drop("_slice", *offsets.columns)


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    start: int = 0,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers per key, beginning at ``start`` and ascending by ``order_cols``."""
    numbered = with_running_totals(df, keys, order_cols, {output_col: lit(1)}, outline)
    return numbered.withColumn(output_col, col(output_col) + (start - 1))


def _select_order_statistics(
    df: DataFrame, keys: Sequence[str], ranks_fn: Callable[[Column], Column]
) -> DataFrame:
    """Select order statistics, sorting only the buckets that contain a requested rank.

    ``df`` has non-null ``keys``, ``value`` and ``n``, the value's occurrence count.
    ``ranks_fn`` maps a key's total count to an array of zero-based ranks. The result has one row per
    key containing any of those ranks, with ``total`` and ``at_rank``, a map from rank to value.
    """
    bucketed = with_range_bucket(df.select(*keys, "value", "n"), [*keys, "value"])
    key_window = Window.partitionBy(*keys)
    buckets = bucketed.groupBy(*keys, "_slice").agg(F.sum("n").alias("size"))
    buckets = buckets.withColumns(
        {
            "total": F.sum("size").over(key_window),
            "before": F.sum("size").over(key_window.orderBy("_slice")) - col("size"),
        }
    )

    def filter_ranks(ranks: Column, start: Column, size: Column) -> Column:
        return F.filter(ranks, lambda rank: (rank >= start) & (rank < start + size))

    bucket_ranks = filter_ranks(
        array_distinct(ranks_fn(col("total"))), col("before"), col("size")
    )
    buckets = buckets.withColumn("ranks", bucket_ranks).filter(F.size("ranks") > 0)

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_rank = col("before") + F.sum("n").over(running_window) - col("n")
    ranked = bucketed.join(buckets, [*keys, "_slice"]).withColumn(
        "first_rank", first_rank
    )
    matched = ranked.withColumn(
        "rank", explode(filter_ranks(col("ranks"), col("first_rank"), col("n")))
    )
    return matched.groupBy(*keys, "total").agg(
        map_from_entries(collect_list(struct("rank", "value"))).alias("at_rank")
    )


def exact_percentiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int],
    decimals: int | None = None,
) -> DataFrame:
    """Compute linearly interpolated ``percentiles`` of ``value`` per key, weighted by the count ``n``.

    Ranks use integer arithmetic, so a percentile that falls on a row returns exactly that row's value.
    """
    percent_array = lit(list(percents))

    def get_lower_rank(percent: Column, total: Column) -> Column:
        return call_function("div", percent * (total - 1), lit(100))

    def get_bounding_ranks(total: Column) -> Column:
        lower_ranks = transform(
            percent_array, lambda percent: get_lower_rank(percent, total)
        )
        return concat(lower_ranks, transform(lower_ranks, lambda rank: rank + 1))

    def interpolate_percentile(percent: Column) -> Column:
        rank = get_lower_rank(percent, col("total"))
        low = try_element_at("at_rank", rank)
        high = coalesce(try_element_at("at_rank", rank + 1), low)
        fraction = percent * (col("total") - 1) % 100 / 100
        value = when(fraction == 0, low).otherwise(low + (high - low) * fraction)
        return value if decimals is None else F.round(value, decimals)

    return _select_order_statistics(value_counts, keys, get_bounding_ranks).select(
        *keys, transform(percent_array, interpolate_percentile).alias("percentiles")
    )
