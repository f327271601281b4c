"""Model registry backed by append-only tables of model versions and analysts' approval decisions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, when

from flowsift.functions.decisions import APPROVED, PENDING, REJECTED, passes_gate
from flowsift.functions.values import timestamp_ntz_literal
from flowsift.operators.dedup import first_row_per_key, top_n_per_key
from flowsift.operators.joins import lookup_join
from flowsift.operators.ordering import with_row_numbers
from flowsift.schemas import TABLES
from flowsift.sources.tables import read_if_exists
from flowsift.storage import materialize

VERSION_KEY = ("model", "model_version")
CANDIDATE_SCHEMA = "model string, artifact_uri string, run_id bigint, f1 double, registered_at timestamp_ntz"
_VERSION_SCHEMA = "model string, model_version int, artifact_uri string, run_id bigint, f1 double, registered_at timestamp_ntz"


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    return read_if_exists(spark, f"{path}/versions", _VERSION_SCHEMA)


def read_decisions(spark: SparkSession, path: str) -> DataFrame:
    return read_if_exists(spark, f"{path}/decisions", TABLES["approvals"])


def read_registry(
    spark: SparkSession, path: str, as_of: datetime | None = None
) -> DataFrame:
    """Return every version with its latest ``approval`` and ``decided_at``, ignoring any decisions after ``as_of``."""
    decisions = read_decisions(spark, path)
    if as_of:
        decisions = decisions.filter(col("decided_at") <= timestamp_ntz_literal(as_of))
    latest_decisions = first_row_per_key(
        decisions, VERSION_KEY, [desc("decided_at"), desc("approval_id")]
    )
    statuses = latest_decisions.select(
        *VERSION_KEY, col("decision").alias("approval"), "decided_at"
    )
    return (
        read_versions(spark, path)
        .join(statuses, list(VERSION_KEY), "left")
        .fillna({"approval": PENDING})
    )


def with_serving_versions(registry: DataFrame) -> DataFrame:
    """Add each model's highest approved version as ``serving_version``, and the next as ``rollback_version``."""
    top_versions = top_n_per_key(
        registry.filter(col("approval") == APPROVED),
        ["model"],
        [desc("model_version")],
        2,
    )
    roles = enumerate(["serving_version", "rollback_version"], start=1)
    role_cols = (
        F.max(when(col("place") == rank, col("model_version"))).alias(role)
        for rank, role in roles
    )
    return lookup_join(
        registry,
        top_versions.groupBy("model").agg(*role_cols),
        ["model"],
        "left",
        spread_by=["model_version"],
    )


def register(candidates: DataFrame, path: str) -> DataFrame:
    """Register the candidates that pass the release gate, and return all versions.

    Version numbers are assigned sequentially per model unless ``candidates`` has a ``model_version`` column.
    Each artifact is registered once, for its earliest run. Registration never approves a version.
    """
    spark = candidates.sparkSession
    existing_df = read_versions(spark, path)
    artifact_key = ["model", "artifact_uri"]
    order_by = ["registered_at", "run_id"]
    eligible_df = candidates.filter(passes_gate(col("f1")) & isnotnull("artifact_uri"))
    new_df = materialize(
        first_row_per_key(eligible_df, artifact_key, order_by).join(
            existing_df, artifact_key, "left_anti"
        )
    )

    if "model_version" in new_df.columns:
        new_versions = new_df.join(existing_df, list(VERSION_KEY), "left_anti")
    else:
        last_versions = existing_df.groupBy("model").agg(
            F.max("model_version").alias("last_version")
        )
        numbered = with_row_numbers(
            new_df, ["model"], order_by, "new_no", start=1
        ).join(last_versions, "model", "left")
        version = coalesce("last_version", lit(0)) + col("new_no")
        new_versions = numbered.withColumn("model_version", version.cast("int"))
    new_versions.select(*existing_df.columns).write.mode("append").parquet(
        f"{path}/versions"
    )
    return read_versions(spark, path)


def record_decisions(
    approvals: DataFrame, path: str, *, accept_earlier: bool = False
) -> None:
    """Append approvals and rejections for registered versions, skipping duplicates.

    Decisions that predate their version's registration are ignored unless ``accept_earlier`` is set.
    """
    spark = approvals.sparkSession
    versions = read_versions(spark, path).select(*VERSION_KEY, "registered_at")
    decisions = approvals.filter(col("decision").isin(APPROVED, REJECTED)).distinct()
    matched_decisions = lookup_join(
        decisions, versions, VERSION_KEY, "inner", spread_by=["approval_id"]
    )
    if not accept_earlier:
        matched_decisions = matched_decisions.filter(
            col("decided_at") >= col("registered_at")
        )
    new_decisions = matched_decisions.join(
        read_decisions(spark, path), "approval_id", "left_anti"
    )
    new_decisions.select(*approvals.columns).write.mode("append").parquet(
        f"{path}/decisions"
    )
