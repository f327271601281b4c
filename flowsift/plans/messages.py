"""Jobs that validate and merge replayed JSON flow messages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    create_map,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_values,
    map_zip_with,
    min_by,
    struct,
    to_date,
    when,
)

from flowsift.functions.values import dataset_fingerprint
from flowsift.operators.messages import (
    validate_records,
    extract_record_features,
    extract_flow_id,
)
from flowsift.operators.partitioning import spread
from flowsift.schemas import FEATURES, FEATURES_DDL
from flowsift.sources.keyed_table import KeyedTable
from flowsift.sources.tables import read_table, replace_partitions, stage
from flowsift.storage import cached, job_dir

__all__ = ["record_contract_check", "merge_replay_flows"]

_FLOW_SCHEMA = (
    "flow_id string, message_id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    f"daily_messages map<string, bigint>, record struct<{FEATURES_DDL}>"
)


def record_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message's record for scoring, and report missing, extra and non-numeric fields."""
    validated = validate_records(spread(read_table(spark, data_dir, "replay_messages")))
    return validated.select(
        "message_id", "outcome", "missing_fields", "extra_fields", "bad_fields"
    ).distinct()


def _aggregate_by_flow(
    flow_events: DataFrame, message_counts: Column, *extra_keys: str
) -> DataFrame:
    """Return the earliest record, first and last seen times and message counts per flow and ``extra_keys``."""
    order_columns = ("first_seen", "message_id")
    flows = flow_events.groupBy("flow_id", *extra_keys).agg(
        min_by(struct(*order_columns, "record"), struct(*order_columns)).alias("first"),
        F.max("last_seen").alias("last_seen"),
        message_counts.alias("daily_messages"),
    )
    return flows.select(
        "flow_id", *extra_keys, "last_seen", "daily_messages", "first.*"
    )


def _merge_day(flows: DataFrame) -> DataFrame:
    """Merge rows by flow, keeping each day's maximum count, since earlier merges saw the same messages or fewer."""

    def merge_max_counts(acc: Column, counts: Column) -> Column:
        return map_zip_with(acc, counts, lambda _, left, right: greatest(left, right))

    empty_counts = create_map().cast("map<string, bigint>")
    return _aggregate_by_flow(
        flows, aggregate(collect_list("daily_messages"), empty_counts, merge_max_counts)
    )


def merge_replay_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    through: date | None = None,
) -> DataFrame:
    """Upsert valid messages, one arrival day at a time, into a table with one row per flow.

    A flow keeps the payload of its first message; retries only update ``last_seen`` and ``n_messages``.
    The table records each merged day with a fingerprint of its messages, so a rerun resumes where the job
    stopped and reprocesses any day that has new messages. ``through`` is an optional inclusive end date.
    """
    output_dir = job_dir(spark, out_dir)
    table = KeyedTable(spark, f"{output_dir}/replay_flows", ["flow_id"], _FLOW_SCHEMA)
    messages = read_table(spark, data_dir, "replay_messages").withColumn(
        "day", to_date("arrived_at")
    )
    if through:
        messages = messages.filter(col("day") <= through)
    daily_fingerprints = (
        messages.groupBy("day").agg(dataset_fingerprint("message_id")).collect()
    )
    pending = {
        day: f"{day}_{fingerprint}"
        for day, fingerprint in sorted(daily_fingerprints)
        if not table.has_increment(f"{day}_{fingerprint}")
    }
    messages = messages.filter(col("day").isin(list(pending)))

    reject_reason = when(col("outcome") != "ok", col("outcome")).when(
        isnull("flow_id"), "no_flow_id"
    )
    validated = (
        validate_records(messages.distinct())
        .withColumn("flow_id", extract_flow_id())
        .withColumn("reason", reject_reason)
    )
    parsed = extract_record_features(
        validated,
        "day",
        "message_id",
        "arrived_at",
        "flow_id",
        "reason",
        "if(reason IS NULL, NULL, body) AS body",
    )
    with cached(parsed):
        invalid = parsed.filter(isnotnull("reason")).select(
            "day", "message_id", "arrived_at", "reason", "body"
        )
        replace_partitions(
            invalid.hint("rebalance", "day"), f"{output_dir}/replay_quarantine", ["day"]
        )
        flow_events = parsed.filter(isnull("reason")).select(
            "flow_id",
            "day",
            "message_id",
            col("arrived_at").alias("first_seen"),
            col("arrived_at").alias("last_seen"),
            struct(*FEATURES).alias("record"),
        )
        daily_flows = _aggregate_by_flow(
            flow_events, create_map(col("day").cast("string"), count("*")), "day"
        )
        daily_flows = stage(daily_flows.hint("rebalance", "day"), partition_by=["day"])

    for day, increment in pending.items():
        table.merge(
            daily_flows.filter(col("day") == day).drop("day"), _merge_day, increment
        )
    n_messages = aggregate(
        map_values("daily_messages"), lit(0).cast("bigint"), lambda total, n: total + n
    )
    feature_columns = (
        f"record.{name}" for name in ("service", "src_bytes", "dst_bytes", "urgent")
    )
    flows = table.read().withColumn("n_messages", n_messages)
    return flows.select(
        "flow_id",
        "message_id",
        "first_seen",
        "last_seen",
        "n_messages",
        *feature_columns,
    )
