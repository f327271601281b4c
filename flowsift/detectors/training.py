"""Helpers for sampling and partitioning training data, and for running independent fits concurrently."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from flowsift.functions.values import typed_literal
from flowsift.functions.vectors import to_mllib_vector, vector_size
from flowsift.operators.dedup import top_n_per_key
from flowsift.operators.partitioning import with_columns_evaluated_once
from flowsift.storage import shared_dir

# Default cap on labelled training rows for tree models. Large enough to use NSL-KDD and UNSW-NB15 without sampling.
MAX_TRAIN_ROWS = 200_000
MAX_ROWS_PER_TASK = 500_000
# 128 MB of dense vectors.
MAX_VALUES_PER_TASK = 16_000_000
DEFAULT_NUM_TASKS = 8
CONCURRENT_FITS = 5

Item = TypeVar("Item")
Result = TypeVar("Result")


def bounded_sample(df: DataFrame, max_rows: int | None) -> tuple[DataFrame, int, int]:
    """Return a stratified sample of at most ``max_rows`` rows, along with its row count and feature count.

    The sample has the columns ``draw``, ``y``, ``features`` and ``weight``. The row limit is split evenly across
    classes, so rare classes are kept in full, and ``weight`` restores the original class proportions.
    Rows are selected by ``draw``, a hash of the row, so the sample does not depend on the input's physical layout.
    """
    class_counts = dict(df.groupBy("y").count().collect())
    if not class_counts:
        raise ValueError("There are no rows to train on")
    remaining = sum(class_counts.values()) if max_rows is None else max_rows
    quotas = {}
    if remaining < len(class_counts):
        raise ValueError("The bound on training rows must leave room for every class")
    for y in sorted(class_counts, key=lambda y: (class_counts[y], y)):
        quotas[y] = min(class_counts[y], remaining // (len(class_counts) - len(quotas)))
        remaining -= quotas[y]

    quota, class_count = (
        typed_literal(counts, "map<string, bigint>")[col("y").cast("string")]
        for counts in (quotas, class_counts)
    )
    row_hash = xxhash64(*sorted(df.columns)).alias("draw")
    sample_df = df.select(
        row_hash, "y", "features", (class_count / quota).alias("weight")
    )
    if quotas != class_counts:
        # Hashes are uniformly distributed, so this prefilter leaves only slightly more than the quota to sort.
        is_candidate = col("draw") / 2.0**64 + 0.5 <= (1.1 * quota + 1000) / class_count
        sample_df = (
            top_n_per_key(sample_df.filter(is_candidate), ["y"], ["draw"], max_rows)
            .filter(col("place") <= quota)
            .drop("place")
        )
    return sample_df, sum(quotas.values()), df.select(vector_size(df)).first()[0]


def sample_and_repartition(
    df: DataFrame, min_rows_per_task: int, max_rows: int | None = None
) -> tuple[DataFrame, int, int]:
    """Take a ``bounded_sample`` and repartition it evenly.

    Partitioning and row order depend only on the data, so a seeded fit produces the same model on any cluster.
    ``min_rows_per_task`` amortises the fixed per-task overhead of each training pass.
    """
    sample_df, n_rows, n_features = bounded_sample(df, max_rows)
    min_partitions = math.ceil(
        max(n_rows / MAX_ROWS_PER_TASK, n_rows * n_features / MAX_VALUES_PER_TASK)
    )
    n_partitions = max(
        min(n_rows // min_rows_per_task, DEFAULT_NUM_TASKS), min_partitions
    )
    return (
        sample_df.repartition(n_partitions, "draw").sortWithinPartitions("draw"),
        n_rows,
        n_features,
    )


def fit_in_task(
    sample_df: DataFrame, fit_fn: Callable[[pa.Table], dict[str, Any]]
) -> dict[str, Any]:
    """Run a sequential fit on a ``bounded_sample`` in a single task and collect the fitted parameters."""

    def run_fit(table: pa.Table) -> pa.Table:
        return pa.table({"parameters": [json.dumps(fit_fn(table.sort_by("draw")))]})

    return json.loads(
        sample_df.groupBy()
        .applyInArrow(run_fit, "parameters string")
        .collect()[0]
        .parameters
    )


def to_mllib_examples(
    df: DataFrame, n_features: int, n_classes: int = 2, *passthrough_cols: str
) -> DataFrame:
    """Convert ``y`` and ``features`` to MLlib label and vector columns, with metadata that allows for absent classes."""
    return df.select(
        col("y")
        .cast("double")
        .alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": n_classes}}
        ),
        to_mllib_vector(df).alias(
            "features", metadata={"ml_attr": {"num_attrs": n_features}}
        ),
        *passthrough_cols,
    )


def fit_model(estimator: Estimator, examples_df: DataFrame) -> Model:
    """Fit an MLlib classifier and drop its training summary.

    The summary references the session, which is no longer serializable once it has run an ``Observation``.
    """
    shared_dir(examples_df.sparkSession)
    model = estimator.fit(examples_df)
    model._java_obj.setSummary(
        getattr(examples_df.sparkSession._jvm, "scala.Option").empty()
    )
    return model


def with_probabilities(df: DataFrame, model: Model) -> DataFrame:
    """Add an MLlib classifier's class ``probabilities`` and ``p_attack``, the probability of any nonzero class."""
    column_params = {
        model.featuresCol: "_vector",
        model.probabilityCol: "_probabilities",
        model.rawPredictionCol: "",
        model.predictionCol: "",
    }
    scored_df = model.transform(
        df.withColumn("_vector", to_mllib_vector(df)), column_params
    )
    scored_df = with_columns_evaluated_once(
        scored_df, probabilities=vector_to_array("_probabilities")
    )
    return scored_df.withColumn("p_attack", 1 - col("probabilities")[0]).drop(
        "_vector", "_probabilities"
    )


def map_concurrently(
    spark: SparkSession,
    fn: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_FITS,
) -> list[Result]:
    """Apply ``fn`` to each item in a thread pool so that its Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Each call gets its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(fn), item) for item in items
        ]
        return [future.result() for future in futures]
