"""Deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

ARRIVAL_ORDER = ("ingest_time", "record_id")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a one-based row number in ``place``.

    Spark applies the limit both before and after the shuffle, so even a heavily skewed key
    shuffles at most ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with all its columns."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def deduplicate_flows(flows_df: DataFrame) -> DataFrame:
    """Keep the earliest ingested record of each live flow, dropping redeliveries and retries."""
    return first_row_per_key(flows_df, ["flow_id"], ARRIVAL_ORDER)


def count_deliveries(flows_df: DataFrame) -> DataFrame:
    """Count the rows received (``n_copies``) and distinct send attempts (``n_sendings``) per flow."""
    attempts_df = flows_df.groupBy("flow_id", "record_id").agg(
        count("*").alias("n_copies")
    )
    return attempts_df.groupBy("flow_id").agg(
        F.sum("n_copies").alias("n_copies"), count("*").alias("n_sendings")
    )
