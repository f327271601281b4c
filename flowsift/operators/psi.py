"""Population stability index (PSI) for numeric features.

A baseline summarises the reference data in one row per feature. Any number of windows are then compared
with it in a single scan, which pre-aggregates bin counts before the shuffle. There are two variants:

* closed: decile bins between the reference minimum and maximum. Out-of-range values are not counted.
* smoothed: the outer bins are unbounded, and a low-cardinality feature has one bin per distinct value. This
  variant also detects drift in rare flags and values outside the reference range.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    greatest,
    lit,
    log,
    percentile_approx,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    zip_with,
)

from flowsift.functions.decisions import feature_status
from flowsift.operators.dedup import top_n_per_key
from flowsift.operators.long_form import feature_slots, explode_finite_features
from flowsift.operators.ordering import exact_percentiles
from flowsift.schemas import NUMERIC
from flowsift.storage import materialize

N_BINS = 10
SHARE_FLOOR, SMOOTHING = 1e-9, 1e-6
EDGE_DECIMALS, PSI_DECIMALS = 9, 6
# The relative rank error of the approximate deciles is at most 1/accuracy.
SKETCH_ACCURACY = 10000

_NO_NEW_LEVEL = float("inf")


def fit_baseline(
    reference_df: DataFrame,
    *,
    smoothed: bool = False,
    vector: str | None = None,
    names: Sequence[str] = NUMERIC,
) -> DataFrame:
    """Return one row per feature with its exact decile bins and the reference count in each bin.

    Bins are delimited by ``edges``, unless the feature has ``levels``, in which case each level is a bin.
    To monitor model inputs instead of raw features, pass their array column as ``vector`` along with ``names``.
    """
    values_df = explode_finite_features(reference_df, vector=vector)
    values_df = materialize(
        values_df.groupBy("slot", "value").agg(F.count("*").alias("n"))
    )
    finite_df = values_df.dropna()
    deciles_df = exact_percentiles(
        finite_df, ["slot"], range(0, 101, 100 // N_BINS), EDGE_DECIMALS
    )
    bins_df = _build_closed_bins(deciles_df, names)
    if smoothed:
        lowest_df = top_n_per_key(finite_df, ["slot"], ["value"], N_BINS + 1)
        distinct_df = lowest_df.groupBy("slot").agg(
            sort_array(collect_list("value")).alias("lowest")
        )
        lowest_values = coalesce("lowest", array())
        inner_edges = F.filter(
            "edges", lambda _, index: (index > 0) & (index < size("edges") - 1)
        )
        bins_df = bins_df.join(distinct_df, "slot", "left").withColumns(
            {
                "edges": concat(lit([float("-inf")]), inner_edges, lit([float("inf")])),
                "levels": when(size(lowest_values) <= N_BINS, lowest_values),
            }
        )
    return _with_reference_counts(bins_df.drop("lowest"), values_df)


def fit_approximate_baseline(reference_df: DataFrame) -> DataFrame:
    """Fit a closed baseline, estimating inner deciles with a quantile sketch to avoid shuffling the reference."""
    values_df = explode_finite_features(reference_df).withColumn("n", lit(1))
    inner_deciles = percentile_approx(
        "value", [i / N_BINS for i in range(1, N_BINS)], SKETCH_ACCURACY
    )
    deciles_df = values_df.groupBy("slot").agg(
        concat(array(F.min("value")), inner_deciles, array(F.max("value"))).alias(
            "percentiles"
        )
    )
    return _with_reference_counts(_build_closed_bins(deciles_df, NUMERIC), values_df)


def _build_closed_bins(deciles_df: DataFrame, names: Sequence[str]) -> DataFrame:
    deciles = coalesce("percentiles", array())
    return (
        feature_slots(deciles_df.sparkSession, names)
        .join(deciles_df, "slot", "left")
        .select(
            "slot",
            "feature",
            deciles.alias("deciles"),
            array_distinct(deciles).alias("edges"),
            lit(None).cast("array<double>").alias("levels"),
        )
    )


def _with_reference_counts(bins_df: DataFrame, values_df: DataFrame) -> DataFrame:
    n_bins = coalesce(array_size("levels"), greatest(size("edges") - 1, lit(0)))
    bins_df = materialize(bins_df.withColumn("n_bins", n_bins))
    counts_df = _cumulative_bin_counts(values_df, bins_df, []).select(
        "slot",
        col("n_rows").alias("reference_rows"),
        col("n_values").alias("reference_values"),
        col("counts").alias("reference_counts"),
    )
    return materialize(bins_df.join(counts_df, "slot"))


def _cumulative_bin_counts(
    values_df: DataFrame, baseline_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count the values at or above each bin's lower edge, then subtract adjacent totals to get per-bin counts.

    Conditional aggregation is used instead of grouping by bin, which keeps the generated code small
    enough for the JVM to compile. Grouping keys are never null, as Spark's fast hash map requires.
    """
    lower_edges = coalesce("levels", F.slice("edges", 1, "n_bins"))
    bins_df = baseline_df.select(
        "slot",
        "levels",
        lower_edges.alias("starts"),
        get("edges", "n_bins").alias("end"),
    )
    value = col("value")
    is_known_level = array_contains("levels", value)
    # The baseline is small enough to broadcast: one row of a few dozen numbers per feature.
    joined_df = values_df.join(broadcast(bins_df), "slot").withColumns(
        {
            "binned": when(coalesce(is_known_level, value <= col("end")), value),
            "new_level": when(~is_known_level, value).otherwise(_NO_NEW_LEVEL),
        }
    )

    def sum_if(condition: str, value_expr: str = "n") -> Column:
        return F.expr(f"sum(if({condition}, {value_expr}, 0))")

    cumulative_aggs = {
        f"from_{index}": sum_if(f"binned >= get(starts, {index})")
        for index in range(N_BINS)
    }
    aggs = {"n": F.sum("n"), "n_values": sum_if("value IS NOT NULL"), **cumulative_aggs}
    levels_df = joined_df.groupBy(*by, "slot", "new_level").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    if not by:
        levels_df = levels_df.union(
            baseline_df.select("slot", lit(_NO_NEW_LEVEL), *[lit(0)] * len(aggs))
        )

    adjacent_totals = pairwise([*(F.sum(name) for name in cumulative_aggs), lit(0)])
    is_unseen = f"new_level != double('{_NO_NEW_LEVEL}')"
    smoothed_count = f"(n + {SMOOTHING}D)"
    return levels_df.groupBy(*by, "slot").agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_values").alias("n_values"),
        array(*(total - next_total for total, next_total in adjacent_totals)).alias(
            "counts"
        ),
        sum_if(is_unseen, "1").alias("new_levels"),
        sum_if(is_unseen, smoothed_count).alias("new_mass"),
        sum_if(is_unseen, f"ln({smoothed_count} / {SMOOTHING}D)").alias(
            "new_log_ratio"
        ),
        sum_if(
            is_unseen, f"{smoothed_count} * ln({smoothed_count} / {SMOOTHING}D)"
        ).alias("new_weighted_log_ratio"),
    )


def count_bins(
    df: DataFrame,
    baseline_df: DataFrame,
    by: Sequence[str] = (),
    vector: str | None = None,
) -> DataFrame:
    """Compute ``n_rows``, finite ``n_values`` and per-bin ``counts`` for each window and feature.

    The ``by`` columns identify the window. Without them, the whole input is one window, even if it is empty.
    """
    return _cumulative_bin_counts(
        explode_finite_features(df, *by, vector=vector).withColumn("n", lit(1)),
        baseline_df,
        by,
    )


def _array_sum(array_col: Column) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)


def bin_proportions(counts_col: str) -> Column:
    """Return the bin proportions for closed PSI, floored so that the logarithm is defined for empty bins."""
    return transform(
        F.slice(counts_col, 1, "n_bins"),
        lambda count: greatest(
            count / (_array_sum(col(counts_col)) + SHARE_FLOOR), lit(SHARE_FLOOR)
        ),
    )


def closed_psi(counts_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Join bin counts to the baseline and add the ``psi`` and ``status`` columns."""
    terms = zip_with(
        bin_proportions("counts"),
        bin_proportions("reference_counts"),
        lambda c, r: (c - r) * log(c / r),
    )
    psi_df = counts_df.join(broadcast(baseline_df), "slot").withColumn(
        "psi", _array_sum(terms)
    )
    return psi_df.withColumns(
        {"status": feature_status(col("psi")), "psi": F.round("psi", PSI_DECIMALS)}
    )


def smoothed_psi(counts_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Join bin counts to a smoothed baseline and add the ``psi`` column.

    For smoothed current and reference counts c and r, PSI is the c-weighted mean of ln(c / r) minus its
    r-weighted mean. This lets any number of values unseen in the reference be represented by four
    sums instead of an unbounded list of bins.
    """
    current_counts, reference_counts = (
        transform(F.slice(counts_col, 1, "n_bins"), lambda count: count + SMOOTHING)
        for counts_col in ("counts", "reference_counts")
    )
    log_ratios = zip_with(current_counts, reference_counts, lambda c, r: log(c / r))

    def mean_log_ratio(
        weights: Column, unseen_sum: Column, unseen_weight: Column
    ) -> Column:
        weighted_sum = _array_sum(
            zip_with(weights, log_ratios, lambda weight, log_ratio: weight * log_ratio)
        )
        return try_divide(
            weighted_sum + unseen_sum, _array_sum(weights) + unseen_weight
        )

    current_mean = mean_log_ratio(
        current_counts, col("new_weighted_log_ratio"), col("new_mass")
    )
    reference_mean = mean_log_ratio(
        reference_counts,
        SMOOTHING * col("new_log_ratio"),
        SMOOTHING * col("new_levels"),
    )
    psi = F.round(greatest(current_mean - reference_mean, lit(0.0)), PSI_DECIMALS)
    return counts_df.join(broadcast(baseline_df), "slot").withColumn("psi", psi)


def feature_drift(
    df: DataFrame, baseline_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the closed PSI and drift status for each window and feature."""
    return closed_psi(count_bins(df, baseline_df, by), baseline_df)


def smoothed_drift(
    df: DataFrame, baseline_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the smoothed PSI for each window and feature."""
    return smoothed_psi(count_bins(df, baseline_df, by), baseline_df)
