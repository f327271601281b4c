"""Helpers that tune a query plan without changing its result."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from flowsift.storage import file_size

SMALL_SPLIT_BYTES = 16 << 20


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the expected number of shuffle tasks for the session."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores before expensive per-row work, if it has fewer splits than cores.

    Flows compress so well that one split can take minutes to parse. Large inputs are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def repartition_small_files(df: DataFrame) -> DataFrame:
    """Like ``spread``, but for any plan: uses input file sizes to avoid triggering the plan's shuffles."""
    spark, files = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if (
        0 < len(files) < n_cores
        and sum(file_size(spark, file) for file in files) < n_cores * SMALL_SPLIT_BYTES
    ):
        return df.repartition(n_cores)
    return df


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    The optimizer inlines a projected expression into every filter that uses it, but does not inline
    generator output.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
