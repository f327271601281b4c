"""DuckDB SQL reference queries for the run history jobs."""

MERGE_RUN_LEDGER = """
SELECT run_id, entry_id, model, status, params, train_rows, metrics.f1, metrics.training_seconds, artifact_uri,
       min(logged_at) OVER run AS started_at, logged_at AS updated_at, count(DISTINCT entry_id) OVER run AS n_entries
FROM run_log WINDOW run AS (PARTITION BY run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, entry_id DESC) = 1"""

BEST_AND_LATEST_RUNS = f"""
WITH runs AS ({MERGE_RUN_LEDGER}),
totals AS (
    SELECT model, count(*) AS n_runs, count(*) FILTER (status = 'FINISHED') AS n_finished,
           count(*) FILTER (status = 'FAILED') AS n_failed
    FROM runs GROUP BY model),
latest AS (
    SELECT model, run_id AS latest_run_id, CASE WHEN isfinite(f1) THEN f1 END AS latest_f1
    FROM runs WHERE status = 'FINISHED'
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY updated_at DESC, run_id DESC) = 1),
best AS (
    SELECT model, run_id AS best_run_id, f1 AS best_f1, artifact_uri AS best_artifact_uri
    FROM runs WHERE status = 'FINISHED' AND isfinite(f1)
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, updated_at, run_id) = 1)
FROM totals LEFT JOIN latest USING (model) LEFT JOIN best USING (model)"""

REGISTER_MODEL_VERSIONS = f"""
WITH artifacts AS (
    FROM ({MERGE_RUN_LEDGER}) WHERE status = 'FINISHED' AND artifact_uri IS NOT NULL AND isfinite(f1) AND f1 >= 0.70
    QUALIFY row_number() OVER (PARTITION BY model, artifact_uri ORDER BY updated_at, run_id) = 1)
SELECT model, row_number() OVER (PARTITION BY model ORDER BY updated_at, run_id) AS model_version, artifact_uri, run_id,
       f1, updated_at AS registered_at, 'PendingManualApproval' AS approval
FROM artifacts"""

APPROVE_MODEL_VERSIONS = f"""
WITH versions AS ({REGISTER_MODEL_VERSIONS}),
decided AS (
    SELECT model, model_version, decision, decided_at FROM approvals JOIN versions USING (model, model_version)
    WHERE decision IN ('Approved', 'Rejected') AND decided_at >= registered_at
    QUALIFY row_number() OVER (PARTITION BY model, model_version ORDER BY decided_at DESC, approval_id DESC) = 1),
approved AS (
    SELECT model, list(model_version ORDER BY model_version DESC) AS highest
    FROM decided WHERE decision = 'Approved' GROUP BY model)
SELECT model, model_version, artifact_uri, registered_at, coalesce(decision, approval) AS approval, decided_at,
       highest[1] AS serving_version, highest[2] AS rollback_version
FROM versions LEFT JOIN decided USING (model, model_version) LEFT JOIN approved USING (model)"""
