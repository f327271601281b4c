"""Splits, samples and folds of the training flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor, lit, when

from flowsift.operators import splits
from flowsift.operators.labels import with_target
from flowsift.operators.ordering import with_row_numbers
from flowsift.plans.inputs import read_split
from flowsift.schemas import SEED
from flowsift.sources.tables import write_json, write_table
from flowsift.storage import job_dir

__all__ = [
    "stratified_split",
    "ordered_split",
    "stratified_subsample",
    "stratified_folds",
    "drift_reference_sample",
]

SAMPLE_SIZES = (100, 8000, 30000)
DRIFT_SAMPLE_SIZE = 5000


def stratified_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Randomly split the training flows 80/20 with exact stratification by class, and write the assignments."""
    output_dir = job_dir(spark, out_dir)
    flows = splits.with_stratified_subset(
        with_target(read_split(spark, data_dir, "train")), seed=seed
    )
    stored = write_table(
        flows.select("row_id", "y", "subset", lit(seed).alias("seed")),
        f"{output_dir}/split",
    )
    write_json(
        stored.groupBy("seed", "subset", "y").agg(count("*").alias("n_rows")),
        f"{output_dir}/split_report",
    )
    return stored.drop("seed")


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the training flows in file order and split them 80/20 in that order, for sequence models."""
    flows = read_split(spark, data_dir, "train").select("row_id")
    n_train = flows.count() * (100 - splits.HOLDOUT_PERCENT) // 100
    numbered = with_row_numbers(flows, [], ["row_id"], "row_no")
    return numbered.withColumn(
        "subset", when(col("row_no") < n_train, "train").otherwise("validation")
    )


def stratified_subsample(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Flag stratified samples of exactly 100, 8,000 and 30,000 training flows."""
    flows = with_target(read_split(spark, data_dir, "train")).select("row_id", "y")
    return splits.with_sample_flags(
        flows, {f"in_{size}": size for size in SAMPLE_SIZES}, seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Randomly assign the training flows to ten stratified folds, and derive five folds by merging pairs."""
    flows = with_target(read_split(spark, data_dir, "train")).select("row_id", "y")
    folds = splits.with_folds(flows, 10, "fold_of_10", seed)
    return folds.withColumn("fold_of_5", floor(col("fold_of_10") / 2).cast("int"))


def drift_reference_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Sample and write a drift reference of 5,000 training flows and a disjoint control window of the same size.

    With fewer than 10,000 flows, each sample contains half of them and ``full_size`` is false.
    """
    flows = read_split(spark, data_dir, "train")
    ordering = splits.StratifiedOrdering.shuffled(flows, seed, stratified=False)
    sample_size = min(DRIFT_SAMPLE_SIZE, sum(ordering.sizes.values()) // 2)
    in_reference, is_sampled = ordering.among_first(
        lambda *_: [sample_size, 2 * sample_size]
    )
    flows = flows.withColumn(
        "side",
        when(in_reference, "reference").when(is_sampled, "stable").otherwise("unused"),
    )
    write_table(
        flows.filter(is_sampled).hint("rebalance"),
        f"{job_dir(spark, out_dir)}/drift_samples",
        ["side"],
    )
    return flows.select(
        "row_id", "side", lit(sample_size == DRIFT_SAMPLE_SIZE).alias("full_size")
    )
