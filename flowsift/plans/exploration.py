"""Exploration jobs: label encoding, class balance and feature distributions of the labelled flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from flowsift.functions.labels import attack_flag, binary_label
from flowsift.functions.values import is_finite
from flowsift.operators.dedup import top_n_per_key
from flowsift.operators.labels import with_attack_family, with_target
from flowsift.operators.long_form import feature_slots, explode_finite_features
from flowsift.operators.ordering import exact_percentiles
from flowsift.plans.inputs import read_split, read_taxonomy
from flowsift.schemas import CATEGORICAL
from flowsift.sources.tables import read_table
from flowsift.storage import job_dir, materialize, write_json_document

__all__ = [
    "encode_labels",
    "class_balance",
    "attack_family_counts",
    "categorical_top_values",
    "numeric_summary",
    "family_histograms",
]

TOP_CATEGORIES = 10
TOP_LABELS = 20
MOST_VARIABLE = 15
HISTOGRAM_FEATURES = ("src_bytes", "dst_bytes", "count", "srv_count")
HISTOGRAM_FAMILIES = ("Normal", "DoS", "Probe")
HISTOGRAM_BINS, HISTOGRAM_CUT_PERCENT = 50, 99


def encode_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Normalize each flow's label and derive its binary label, attack family and family code.

    Unknown and null labels are treated as attacks of the family 'Other', and their count is written to
    ``label_report.json``. With ``strict``, the job fails if there are any.
    """
    flows = read_table(spark, data_dir, "labelled_flows")
    encoded = with_attack_family(flows, read_taxonomy(spark, data_dir)).withColumn(
        "y", attack_flag()
    )
    counts = encoded.agg(
        count("*").alias("n_rows"), count_if(~col("known")).alias("n_unknown")
    ).first()
    write_json_document(
        spark, f"{job_dir(spark, out_dir)}/label_report.json", counts.asDict()
    )
    if strict and counts.n_unknown:
        raise ValueError(f"{counts.n_unknown} flows have a label outside the taxonomy")
    return encoded.select(
        "row_id",
        "clean_label",
        "known",
        "y",
        binary_label(col("y") == 1).alias("binary_label"),
        "attack_family",
        "family_code",
    )


def _percent_of_split() -> Column:
    return 100 * col("n_flows") / F.sum("n_flows").over(Window.partitionBy("split"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of normal and attack flows in each split."""
    flows = with_target(read_table(spark, data_dir, "labelled_flows"))
    flows_by_class = flows.groupBy(
        "split", binary_label(col("y") == 1).alias("binary_label")
    )
    return flows_by_class.agg(count("*").alias("n_flows")).withColumn(
        "pct", _percent_of_split()
    )


def attack_family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the traffic families in each split by flow count."""
    flows = read_table(spark, data_dir, "labelled_flows").filter(isnotnull("label"))
    label_counts = flows.groupBy("split", "label").agg(count("*").alias("n_flows"))
    family_counts = (
        with_attack_family(label_counts, read_taxonomy(spark, data_dir))
        .groupBy("split", "attack_family")
        .agg(
            F.sum("n_flows").alias("n_flows"),
            count_distinct("clean_label").alias("n_labels"),
        )
    )
    rank_window = Window.partitionBy("split").orderBy(desc("n_flows"), "attack_family")
    return family_counts.withColumns(
        {"pct": _percent_of_split(), "place": row_number().over(rank_window)}
    )


def categorical_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent raw values of each categorical column and the label in the training split."""
    values = read_split(spark, data_dir, "train").unpivot(
        [], [*CATEGORICAL, "label"], "column_name", "category"
    )
    counts = (
        values.dropna()
        .groupBy("column_name", "category")
        .agg(count("*").alias("n_flows"))
    )
    counts = materialize(counts)
    max_rank = when(col("column_name") == "label", TOP_LABELS).otherwise(TOP_CATEGORIES)
    top = top_n_per_key(
        counts,
        ["column_name"],
        [desc("n_flows"), "category"],
        max(TOP_LABELS, TOP_CATEGORIES),
    )
    distinct_counts = counts.groupBy("column_name").agg(count("*").alias("n_distinct"))
    return (
        top.filter(col("place") <= max_rank)
        .join(distinct_counts, "column_name")
        .select("column_name", "place", "category", "n_flows", "n_distinct")
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric feature's finite training values and rank the features by standard deviation."""
    is_constant = (F.min("value") == F.max("value")) & (count("value") > 1)
    stats = (
        explode_finite_features(read_split(spark, data_dir, "train"))
        .groupBy("slot")
        .agg(
            count("value").alias("n_values"),
            avg("value").alias("mean_value"),
            when(is_constant, 0.0).otherwise(stddev_samp("value")).alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    features = (
        feature_slots(spark)
        .join(stats, "slot", "left")
        .fillna({"n_values": 0})
        .drop("slot")
    )
    rank_window = Window.orderBy(F.round("std_value", 9).desc_nulls_last(), "feature")
    ranked = features.withColumn("place", row_number().over(rank_window))
    return ranked.withColumn("most_variable", col("place") <= MOST_VARIABLE)


def family_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-family density histograms of four features, using values below each feature's 99th percentile."""
    flows = with_attack_family(
        read_split(spark, data_dir, "train"), read_taxonomy(spark, data_dir)
    )
    group_keys = ["feature", "attack_family"]
    values = flows.unpivot(
        "attack_family", HISTOGRAM_FEATURES, "feature", "value"
    ).filter(is_finite("value"))
    counts = materialize(
        values.groupBy(*group_keys, "value").agg(count("*").alias("n"))
    )

    # Cutoffs and ranges are safe to broadcast: each has at most one row per histogram feature and family.
    cutoffs = exact_percentiles(
        counts, ["feature"], [HISTOGRAM_CUT_PERCENT], decimals=9
    )
    filtered = counts.filter(col("attack_family").isin(*HISTOGRAM_FAMILIES)).join(
        broadcast(cutoffs), "feature"
    )
    filtered = materialize(
        filtered.filter(col("value") < col("percentiles")[0]).drop("percentiles")
    )
    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = filtered.groupBy(*group_keys).agg(
        (F.min("value") - margin).alias("low"),
        (F.max("value") + margin).alias("high"),
        F.sum("n").alias("size"),
    )

    span = col("high") - col("low")
    bin_index = floor(try_divide(HISTOGRAM_BINS * (col("value") - col("low")), span))
    bin_counts = (
        filtered.join(broadcast(ranges), group_keys)
        .groupBy(
            *group_keys,
            least(bin_index, lit(HISTOGRAM_BINS - 1)).cast("int").alias("bin_no"),
        )
        .agg(F.sum("n").alias("n_flows"))
    )
    bins = ranges.withColumn(
        "bin_no", explode(sequence(lit(0), lit(HISTOGRAM_BINS - 1)))
    )
    bin_width = span / HISTOGRAM_BINS
    return (
        bins.join(bin_counts, [*group_keys, "bin_no"], "left")
        .fillna({"n_flows": 0})
        .select(
            *group_keys,
            "bin_no",
            (col("low") + col("bin_no") * bin_width).alias("bin_start"),
            bin_width.alias("width"),
            "n_flows",
            try_divide("n_flows", col("size") * bin_width).alias("density"),
        )
    )
