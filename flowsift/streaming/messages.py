"""Streaming jobs on replayed JSON flow messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, nullif, sha2, when
from pyspark.sql.streaming import DataStreamWriter

from flowsift.functions.values import period_start
from flowsift.operators.messages import validate_records, envelope_error, parse_messages
from flowsift.schemas import TABLES
from flowsift.sources.keyed_table import KeyedTable
from flowsift.sources.tables import JSON_OPTIONS, create_empty_df
from flowsift.storage import cached, exists, job_dir
from flowsift.streaming.batches import append_batch, foreach_deduplicated_batch
from flowsift.streaming.replay import DELIVERIES, run_stream

__all__ = ["stream_replay_ingest", "stream_quarantine_rates"]

_NO_ERROR = "none"


def stream_replay_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DELIVERIES,
    follow: bool = False,
) -> DataFrame:
    """Write every message unchanged to gzip files: valid ones under 'raw', malformed ones under 'quarantine'.

    Both destinations are partitions of one file sink, whose metadata log commits them atomically and exactly once.
    """
    out = f"{job_dir(spark, out_dir)}/stream_replay_ingest"

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        validated = parse_messages(messages).withColumn("error", envelope_error())
        routed = validated.select(
            *messages.columns,
            when(isnull("error"), "raw").otherwise("quarantine").alias("destination"),
            coalesce("error", lit(_NO_ERROR)).alias("error_type"),
        )
        writer = routed.writeStream.format("json").partitionBy(
            "destination", "error_type"
        )
        return writer.options(
            path=f"{out}/messages", compression="gzip", **JSON_OPTIONS
        )

    run_stream(
        spark, data_dir, out, ["replay_messages"], build_writer, deliveries, follow
    )
    schema = f"{TABLES['replay_messages']}, destination string, error_type string"
    ingested = create_empty_df(spark, schema)
    if exists(spark, f"{out}/messages"):
        ingested = (
            spark.read.schema(schema).options(**JSON_OPTIONS).json(f"{out}/messages")
        )
    return ingested.select(
        "message_id",
        "arrived_at",
        "destination",
        nullif("error_type", lit(_NO_ERROR)).alias("error_type"),
        sha2("body", 256).alias("body_sha256"),
    )


def stream_quarantine_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DELIVERIES,
    follow: bool = False,
) -> DataFrame:
    """Quarantine messages whose record cannot be scored, and maintain hourly counts per validation outcome."""
    out = f"{job_dir(spark, out_dir)}/stream_quarantine_rates"
    key_cols = ["hour_start", "outcome"]
    schema = "hour_start timestamp_ntz, outcome string, n_messages bigint"
    counts_table = KeyedTable(spark, f"{out}/hourly_counts", key_cols, schema)

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(F.sum("n_messages").alias("n_messages"))

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(
            validate_records(messages).select(*messages.columns, "outcome")
        ) as validated:
            append_batch(
                validated.filter(col("outcome") != "ok"),
                f"{out}/quarantine",
                batch_id,
                ["outcome"],
            )
            hourly_groups = validated.groupBy(
                period_start("arrived_at", 60).alias("hour_start"), "outcome"
            )
            counts_table.merge(
                hourly_groups.agg(count("*").alias("n_messages")),
                sum_counts,
                str(batch_id),
            )

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        return foreach_deduplicated_batch(
            messages, "message_id", ["arrived_at"], process_batch
        )

    run_stream(
        spark, data_dir, out, ["replay_messages"], build_writer, deliveries, follow
    )
    hourly_total = F.sum("n_messages").over(Window.partitionBy("hour_start"))
    return counts_table.read().withColumn("share", col("n_messages") / hourly_total)
