"""Data lake ETL that deduplicates valid flows and quarantines invalid lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, isnull, lit, month, to_date, when, year

from flowsift.operators import lines as line_ops
from flowsift.operators.dedup import first_row_per_key
from flowsift.operators.lines import Delivery
from flowsift.operators.partitioning import union_all, with_columns_evaluated_once
from flowsift.plans.inputs import read_taxonomy
from flowsift.schemas import FEATURE_SCHEMA_VERSION, LAYOUTS, Layout
from flowsift.sources.flow_files import read_delivery
from flowsift.sources.tables import (
    read_if_exists,
    register_table,
    replace_partitions,
    stage,
    write_json,
    write_table,
)
from flowsift.storage import job_dir, materialize

__all__ = ["quarantine_bad_lines", "curate_lake_by_day", "reconcile_landed_rows"]

_LINEAGE = (
    "file_id",
    "line_no",
    "source_file",
    "ingest_time",
    "ingest_day",
    "raw_label",
)
_DAY_FOLDERS = ("year", "month", "day")


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write invalid lines and their lineage to quarantine, partitioned by dataset and reason."""
    lines = line_ops.extract_data_lines(
        line_ops.with_header_checks(read_delivery(spark, data_dir))
    )
    invalid_lines = line_ops.select_invalid_lines(
        line_ops.validate_lines(lines, read_taxonomy(spark, data_dir))
    )
    stored = write_table(
        invalid_lines, f"{job_dir(spark, out_dir)}/quarantine", ["dataset_id", "reason"]
    )
    return stored.drop("file_name", "landed_at")


def _write_daily_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], since: date | None
) -> DataFrame:
    """Write and return the full table. If ``since`` is set, overwrite only the partitions present in ``df``."""
    df = df.hint("rebalance", *partition_by)
    if not since:
        return write_table(df, path, partition_by)
    replace_partitions(df, path, partition_by)
    return read_if_exists(df.sparkSession, path, df.schema.toDDL())


def _write_flows(
    deduplicated_lines: DataFrame, layout: Layout, path: str, since: date | None
) -> DataFrame:
    """Write lines to the layout's lake table with typed and lineage columns, and register it in the catalog."""
    parsed = with_columns_evaluated_once(
        line_ops.with_fields(deduplicated_lines), numbers=line_ops.numbers(layout)
    )
    enriched = line_ops.with_labels(parsed, layout).withColumns(
        {
            "source_file": col("file_name"),
            "ingest_time": col("landed_at"),
            "ingest_day": to_date("landed_at"),
            "feature_schema_version": lit(FEATURE_SCHEMA_VERSION),
            "year": year("landed_at"),
            "month": month("landed_at"),
            "day": day("landed_at"),
        }
    )
    metadata_columns = [
        *line_ops.IDENTITY_COLUMNS,
        *_LINEAGE,
        "split",
        "feature_schema_version",
        *_DAY_FOLDERS,
    ]
    stored = _write_daily_partitions(
        line_ops.select_fields(enriched, layout, metadata_columns, typed=True),
        path,
        _DAY_FOLDERS,
        since,
    )
    register_table(
        stored.sparkSession,
        f"lake_{layout.sql_name}",
        path,
        stored.schema,
        _DAY_FOLDERS,
    )
    return stored.select("dataset_id", "flow_id", *_LINEAGE, "binary_label")


def _to_reconciliation_entries(
    df: DataFrame, metric: str, count_expr: str = "1", time: str = "landed_at"
) -> DataFrame:
    return df.selectExpr(
        "dataset_id",
        f"to_date({time}) AS ingest_day",
        f"'{metric}' AS account",
        f"bigint({count_expr}) AS n",
    )


def _reconcile(entries: list[DataFrame]) -> DataFrame:
    metrics = [
        "n_files",
        "n_declared",
        "n_raw",
        "n_curated",
        "n_repeated",
        "n_quarantined",
    ]
    sums = (
        F.sum(when(col("account") == name, col("n"))).alias(name) for name in metrics
    )
    daily_counts = (
        union_all(entries)
        .groupBy("dataset_id", "ingest_day")
        .agg(*sums)
        .fillna(0, metrics)
    )
    return daily_counts.withColumn("n_missing", col("n_declared") - col("n_raw"))


def _stage_lines(delivery: Delivery, taxonomy: DataFrame) -> DataFrame:
    """Validate, fingerprint and stage each line once. Lines stay unparsed to reduce shuffle size."""
    lines = line_ops.validate_lines(
        line_ops.extract_data_lines(line_ops.with_header_checks(delivery)), taxonomy
    )
    return stage(line_ops.with_flow_id(lines).drop("fields", "numbers"), ["dataset_id"])


def _deduplicate_new_flows(
    valid_lines: DataFrame, path: str, since: date | None
) -> DataFrame:
    """Return the earliest line per flow, excluding flows ingested into ``path`` before ``since``."""
    deduplicated = first_row_per_key(
        valid_lines, ["flow_id"], ["landed_at", "file_id", "line_no"]
    )
    if not since:
        return deduplicated
    existing = read_if_exists(
        valid_lines.sparkSession, path, "flow_id string, ingest_day date"
    )
    return deduplicated.join(
        materialize(existing.filter(col("ingest_day") < since).select("flow_id")),
        "flow_id",
        "left_anti",
    )


def _build_lake(
    spark: SparkSession, data_dir: str, out: str, since: date | None
) -> tuple[DataFrame, DataFrame]:
    """Write the lake and quarantine tables. Return the flows and validated reconciliation for the processed days."""
    start_date = lit(str(since or date.min)).cast("date")
    files, raw_lines = read_delivery(spark, data_dir)
    files = files.filter(
        col("dataset_id").isin([layout.dataset_id for layout in LAYOUTS])
    )
    files = files.filter(to_date("landed_at") >= start_date)
    lines = _stage_lines(Delivery(files, raw_lines), read_taxonomy(spark, data_dir))

    invalid_lines = line_ops.select_invalid_lines(lines).withColumn(
        "ingest_day", to_date("landed_at")
    )
    quarantine = _write_daily_partitions(
        invalid_lines, f"{out}/lake_quarantine", ["dataset_id", "ingest_day"], since
    )
    entries = [
        _to_reconciliation_entries(files, "n_files"),
        _to_reconciliation_entries(files, "n_declared", "declared_rows"),
        _to_reconciliation_entries(lines, "n_raw"),
        _to_reconciliation_entries(
            quarantine.filter(col("ingest_day") >= start_date), "n_quarantined"
        ),
    ]
    tables = []
    for layout in LAYOUTS:
        path = f"{out}/lake/dataset={layout.dataset_id}"
        valid_lines = lines.filter(
            isnull("reason") & (col("dataset_id") == layout.dataset_id)
        )
        new_flows = _deduplicate_new_flows(valid_lines, path, since)
        tables.append(
            _write_flows(new_flows, layout, path, since).filter(
                col("ingest_day") >= start_date
            )
        )
        # Count duplicates from the input and curated rows from storage so reconciliation detects lost rows.
        entries += [
            _to_reconciliation_entries(valid_lines, "n_repeated"),
            _to_reconciliation_entries(new_flows, "n_repeated", "-1"),
        ]
        entries.append(
            _to_reconciliation_entries(tables[-1], "n_curated", time="ingest_time")
        )
    daily_counts = materialize(_reconcile(entries))

    write_json(daily_counts, f"{out}/reconciliation")
    if mismatch := daily_counts.filter(
        "n_raw != n_curated + n_repeated + n_quarantined"
    ).first():
        raise RuntimeError(
            f"The stored rows do not add up to the landed rows: {mismatch.asDict()}"
        )
    return union_all(tables), daily_counts


def curate_lake_by_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Build the lake of valid, deduplicated, typed flows with lineage, partitioned by dataset and day.

    Invalid lines are quarantined instead of failing their file. The tables are registered as ``lake_nsl_kdd``
    and ``lake_unsw_nb15``, and the job fails if the landed row counts do not reconcile. If ``since`` is set,
    earlier partitions are left unchanged and only their flow IDs are read.
    """
    return _build_lake(spark, data_dir, job_dir(spark, out_dir), since)[0]


def reconcile_landed_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Build the lake and reconcile each day's landed rows against curated, duplicate and quarantined counts."""
    return _build_lake(spark, data_dir, job_dir(spark, out_dir), since)[1]
