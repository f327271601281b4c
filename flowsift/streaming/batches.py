"""Micro-batch helpers for deduplication by key and idempotent appends."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from flowsift.operators.dedup import ARRIVAL_ORDER
from flowsift.sources.tables import replace_partitions
from flowsift.storage import cached

BatchHandler = Callable[[DataFrame, int], None]
Transform = Callable[[DataFrame], DataFrame]


def on_each_batch(
    stream: DataFrame, handle: BatchHandler, prepare: Transform = lambda df: df
) -> DataStreamWriter:
    """Call ``handle`` with each micro-batch's updated rows, cached so they can be read repeatedly.

    The batch is fully evaluated first because the state store only commits partitions that are read.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(prepare(batch_df)) as prepared_df:
            prepared_df.count()
            handle(prepared_df, batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def foreach_deduplicated_batch(
    stream: DataFrame,
    key: str,
    order_by: Sequence[str],
    handle: BatchHandler,
    condense: Transform = lambda df: df,
) -> DataStreamWriter:
    """Call ``handle`` on each micro-batch with the first row, by ``order_by``, of every previously unseen key.

    ``dropDuplicates`` would keep an arbitrary row from the batch and shuffle all duplicates of a hot key to one
    task. Instead, the state store keeps a count per key with no watermark, so retries are deduplicated however
    late they arrive. A key is new when its cumulative count equals its count in the current batch.

    ``condense`` can reduce row size before the sort and shuffle. It must return one row per input row and
    preserve the ``key`` and ``order_by`` columns.
    """
    condensed_df = condense(stream)
    key_counts = stream.groupBy(key).agg(count("*").alias("_seen"))
    rows_and_counts = condensed_df.withColumn("_seen", lit(-1)).unionByName(
        key_counts, allowMissingColumns=True
    )
    columns_sql = ", ".join(f"`{name}`" for name in condensed_df.columns)
    first_row = expr(
        f"min_by(struct({columns_sql}), if(_seen < 0, struct({', '.join(order_by)}), NULL))"
    )

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        per_key_df = batch_df.groupBy(key).agg(
            F.sum("_seen").alias("seen_before"), first_row.alias("first")
        )
        return per_key_df.filter("seen_before = 0").select("first.*")

    return on_each_batch(rows_and_counts, handle, deduplicate_batch)


def on_new_flows(
    stream: DataFrame, handle: BatchHandler, condense: Transform = lambda df: df
) -> DataStreamWriter:
    """Deduplicate live flows by ``flow_id`` and pass the earliest arrival of each to ``handle``."""
    return foreach_deduplicated_batch(
        stream, "flow_id", ARRIVAL_ORDER, handle, condense
    )


def append_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a micro-batch to a Parquet table. Each batch overwrites its own partitions, so retries are idempotent."""
    if partition_by:
        replace_partitions(
            df.withColumn("batch", lit(batch_id)), path, [*partition_by, "batch"]
        )
    else:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
