"""DuckDB SQL reference queries for the lake jobs."""

from flowsift.plans.shared_sql import VALIDATED_LINES

_LAKE = f"""{VALIDATED_LINES},
lake AS (
    FROM checked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id, flow_id ORDER BY landed_at, file_id, line_no) = 1)"""

QUARANTINE_BAD_LINES = f"""
WITH {VALIDATED_LINES}
SELECT file_id, line_no, dataset_id, reason, CASE WHEN reason = 'bad_number' THEN no_number END AS bad_field, line_text
FROM checked WHERE reason IS NOT NULL"""

CURATE_LAKE_BY_DAY = f"""
WITH {_LAKE}
SELECT dataset_id, flow_id, file_id, line_no, file_name AS source_file, landed_at AS ingest_time,
       landed_at::DATE AS ingest_day, raw_label, binary_label
FROM lake"""

RECONCILE_LANDED_ROWS = f"""
WITH {_LAKE},
per_file AS (
    SELECT dataset_id, landed_at::DATE AS ingest_day, coalesce(declared_rows, 0) AS declared,
           (SELECT count(*) FROM checked c WHERE c.file_id = files.file_id) AS raw,
           (SELECT count(reason) FROM checked c WHERE c.file_id = files.file_id) AS bad,
           (SELECT count(*) FROM lake l WHERE l.file_id = files.file_id) AS kept
    FROM files)
SELECT dataset_id, ingest_day, count(*) AS n_files, sum(declared) AS n_declared, sum(raw) AS n_raw,
       sum(kept) AS n_curated, sum(raw - bad - kept) AS n_repeated, sum(bad) AS n_quarantined,
       sum(declared - raw) AS n_missing
FROM per_file GROUP BY ALL"""
