"""Tests for model approvals, which determine the model version used to score each flow."""

from __future__ import annotations

import pytest
from flowsift.functions import decisions
from flowsift.plans import runs
from flowsift.plans.shared_sql import FIRST_ARRIVALS, GROUND_TRUTH, USABLE
from flowsift.streaming.flows import stream_score_flows
from tests.comparing import assert_same_rows, collect_rows, query_duckdb

SERVED_VERSIONS = f"""
WITH {FIRST_ARRIVALS},
standing AS (
    SELECT flow_id, model_version, decision FROM arrivals JOIN approvals ON decided_at <= ingest_time
    WHERE model = 'live_detector' AND model_version IN (1, 2) AND decision IN ('Approved', 'Rejected')
    QUALIFY row_number() OVER (PARTITION BY flow_id, model_version ORDER BY decided_at DESC, approval_id DESC) = 1),
serving AS (SELECT flow_id, max(model_version) AS model_version FROM standing WHERE decision = 'Approved' GROUP BY 1)
SELECT flow_id, record_id, model_version,
    CASE WHEN model_version IS NULL THEN 'no_model' WHEN {USABLE} THEN 'scored' ELSE 'bad_features' END AS outcome
FROM arrivals LEFT JOIN serving USING (flow_id)"""


def attach_labels(rows, data_dir):
    labels = {
        row["flow_id"]: row["y"]
        for row in query_duckdb(
            data_dir, f"WITH {GROUND_TRUTH} SELECT flow_id, y FROM truths"
        )
    }
    scored_rows = (
        row
        for row in rows
        if row["flow_id"] in labels and row["prediction"] is not None
    )
    return [row | {"y": labels[row["flow_id"]]} for row in scored_rows]


def test_model_approval_is_idempotent(spark, small_dir, tmp_path):
    initial_rows = collect_rows(
        runs.approve_model_versions(spark, small_dir, str(tmp_path))
    )
    n_decisions = spark.read.parquet(f"{tmp_path}/registry/decisions").count()
    assert_same_rows(
        collect_rows(runs.approve_model_versions(spark, small_dir, str(tmp_path))),
        initial_rows,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/registry/decisions").count() == n_decisions > 0
    )
