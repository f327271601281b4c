"""Run a streaming job by replaying historical data, then optionally processing new data as it arrives.

A job reads one inbox directory per input table, ``<out>/inbox/<table>/<delivery>/*.parquet``. Historical rows
are copied there unchanged and in arrival order. Producers may add further deliveries.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from flowsift.functions.values import typed_literal, dataset_fingerprint, period_start
from flowsift.operators.joins import broadcast_if_small, estimate_row_bytes
from flowsift.operators.ordering import search_sorted, with_range_bucket
from flowsift.schemas import TABLES
from flowsift.sources.tables import JSON_OPTIONS, read_table, stage
from flowsift.storage import list_names, materialize, commit_staged_path

DELIVERIES = 2
DELIVERY_BYTES_SETTING = "spark.flowsift.deliveryBytes"
DEFAULT_DELIVERY_BYTES = 16 << 30
TRIGGER_INTERVAL = "60 seconds"
# Each table's arrival time column, and the tiebreaker for rows with the same timestamp.
ARRIVAL_ORDERS = {
    "live_flows": ("ingest_time", "record_id"),
    "replay_messages": ("arrived_at", "message_id"),
    "metric_points": ("received_at", "measured_at"),
    "prediction_log": ("scored_at", "prediction_id"),
    "verdicts": ("labelled_at", "verdict_id"),
}
# Use RocksDB because deduplication state holds every flow id seen and is too large for the heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state."
    "RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_DELIVERY_PREFIX = "replay-"
_MIN_ROWS_PER_FILE = 2000


def inbox_path(out: str, table: str) -> str:
    return f"{out}/inbox/{table}"


def _get_max_delivery_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(DELIVERY_BYTES_SETTING, str(DEFAULT_DELIVERY_BYTES)))


def read_inbox(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Read the inbox as a stream. Micro-batches are capped in size but large enough to hold a whole delivery."""
    batch_bytes = 2 * max(_get_max_delivery_bytes(spark), DEFAULT_DELIVERY_BYTES)
    reader = spark.readStream.schema(TABLES[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{inbox_path(out, table)}/*")


def _find_undelivered_rows(
    source_df: DataFrame, inbox_df: DataFrame, arrival_col: str
) -> DataFrame:
    """Return rows missing from the inbox, including duplicates. Only hours whose fingerprints differ are compared."""
    hourly_dfs = [
        df.withColumn("hour", period_start(arrival_col, 60))
        for df in (source_df, inbox_df)
    ]
    source, inbox = (
        df.groupBy("hour").agg(dataset_fingerprint(*source_df.columns))
        for df in hourly_dfs
    )
    changed_hours = broadcast_if_small(
        materialize(source.subtract(inbox).select("hour"))
    )
    source, inbox = (
        df.join(changed_hours, "hour", "left_semi").drop("hour") for df in hourly_dfs
    )
    return materialize(source.exceptAll(inbox))


def _delivery_no(
    outline: DataFrame, buckets: Sequence[Row], order_cols: Sequence[str], limit: int
) -> Column:
    """Return each row's delivery number. A new delivery starts where cumulative ``size`` passes a multiple of ``limit``.

    Only the range ``buckets`` of ``outline`` that contain such a boundary are sorted. Rows are assigned by
    comparing their sort key with the boundaries, so they are never shuffled.
    """
    offsets, total_bytes = {}, 0
    for bucket_id, size, _ in buckets:
        if (total_bytes + size - 1) // limit > max(total_bytes - 1, 0) // limit:
            offsets[bucket_id] = total_bytes
        total_bytes += size
    with_offsets = outline.withColumn(
        "before",
        typed_literal(offsets, "map<string, bigint>")[col("_slice").cast("string")],
    )
    candidates = with_offsets.filter(col("_slice").isin(list(offsets))).groupBy(
        "before", *order_cols
    )
    cumulative_bytes = col("before") + F.sum("size").over(
        Window.partitionBy("before").orderBy(*order_cols)
    )
    running_totals = candidates.agg(F.sum("size").alias("size")).withColumn(
        "sent", cumulative_bytes
    )
    starts = running_totals.filter(
        f"(sent - 1) DIV {limit} > (sent - size - 1) DIV {limit}"
    )
    sort_key = struct(*order_cols)
    bounds_json, n_bounds = starts.agg(
        to_json(sort_array(collect_list(sort_key)), JSON_OPTIONS), count("*")
    ).first()
    bounds = from_json(
        lit(bounds_json), ArrayType(outline.select(*order_cols).schema), JSON_OPTIONS
    )
    return search_sorted(sort_key, bounds, n_bounds)


def _deliver(df: DataFrame, table: str, out: str, deliveries: int) -> Iterator[None]:
    """Write undelivered rows to the inbox in arrival order, yielding after each delivery.

    Rows are split into ``deliveries`` equal-sized chunks, or more if ``spark.flowsift.deliveryBytes`` requires it.
    Rows with the same timestamp and id stay in the same delivery.
    """
    spark = df.sparkSession
    order_cols = ARRIVAL_ORDERS[table]
    prefix = f"{inbox_path(out, table)}/{_DELIVERY_PREFIX}"
    n_committed = sum(
        name.startswith(_DELIVERY_PREFIX)
        for name in list_names(spark, inbox_path(out, table))
    )
    if n_committed:
        df = _find_undelivered_rows(
            df, spark.read.schema(df.schema).parquet(f"{prefix}*"), order_cols[0]
        )
    row_sizes = stage(
        with_range_bucket(
            df.select(*order_cols, estimate_row_bytes(df).alias("size")), order_cols
        )
    )
    buckets = sorted(
        row_sizes.groupBy("_slice")
        .agg(F.sum("size").alias("size"), count("*").alias("n_rows"))
        .collect()
    )
    total_bytes = sum(bucket.size for bucket in buckets)
    n_rows = sum(bucket.n_rows for bucket in buckets)
    if not total_bytes:
        return
    limit = min(math.ceil(total_bytes / deliveries), _get_max_delivery_bytes(spark))
    assigned_df = df.withColumn(
        "no", _delivery_no(row_sizes, buckets, order_cols, limit)
    )
    # Target one file per core so the stream can read each delivery in parallel.
    rows_per_file = max(
        math.ceil(n_rows * limit / total_bytes / spark.sparkContext.defaultParallelism),
        _MIN_ROWS_PER_FILE,
    )
    staging_dir = f"{out}/inbox/_staging/{uuid.uuid4().hex}"
    assigned_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "no"
    ).parquet(staging_dir)

    partitions = sorted(
        int(name.removeprefix("no="))
        for name in list_names(spark, staging_dir)
        if name.startswith("no=")
    )
    for delivery_no, partition in enumerate(partitions, n_committed):
        commit_staged_path(
            spark, f"{staging_dir}/no={partition}", f"{prefix}{delivery_no:09d}"
        )
        yield


def run_stream(
    spark: SparkSession,
    data_dir: str,
    out: str,
    tables: Sequence[str],
    define: Callable[..., DataStreamWriter],
    deliveries: int,
    follow: bool,
) -> None:
    """Run the query that ``define`` builds from the input streams until all historical rows are consumed.

    The query restarts from its checkpoint for each delivery, so deliveries are always processed
    in order. With ``follow``, it then keeps running and polls for new files every minute.
    A rerun delivers any rows added to the tables since the last run, regardless of their arrival time.
    """
    if deliveries < 1:
        raise ValueError("The stored rows need at least one delivery")
    for key, value in STATE_STORE.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)

    def run_query(**trigger: bool | str) -> None:
        writer = define(*(read_inbox(spark, out, table) for table in tables))
        query = (
            writer.option("checkpointLocation", f"{out}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    if any(list_names(spark, inbox_path(out, table)) for table in tables):
        run_query(availableNow=True)
    for _ in zip_longest(
        *(
            _deliver(read_table(spark, data_dir, table), table, out, deliveries)
            for table in tables
        )
    ):
        run_query(availableNow=True)
    if follow:
        run_query(processingTime=TRIGGER_INTERVAL)
