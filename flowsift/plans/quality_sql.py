"""DuckDB SQL reference queries for the data quality jobs."""

from flowsift.plans.shared_sql import CLEAN_LABEL, FIRST_ARRIVALS, GROUND_TRUTH, USABLE
from flowsift.schemas import FEATURES, NUMERIC

NONFINITE_FEATURE_CHECK = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, '{name}' AS feature, count(*) AS n_rows,
           count(*) FILTER ("{name}" IS NULL) AS n_null, count(*) FILTER (isnan("{name}")) AS n_nan,
           count(*) FILTER (isinf("{name}")) AS n_infinite, n_null + n_nan + n_infinite = 0 AS passed
    FROM {table}""" for table in ("labelled_flows", "live_flows") for name in NUMERIC)

DAILY_QUALITY_PROFILE = f"""
WITH {GROUND_TRUTH}
SELECT ingest_time::DATE AS ingest_day, count(*) AS n_rows, count(DISTINCT flow_id) AS n_flows,
       (n_rows - n_flows) / n_rows AS duplicate_share, count(*) FILTER (host_id IS NULL) AS n_null_host,
       count(*) FILTER (event_time IS NULL) AS n_null_event_time, count(*) FILTER (NOT {USABLE}) AS n_error_rows,
       count(DISTINCT flow_id) FILTER (y = 0) AS n_normal, count(DISTINCT flow_id) FILTER (y = 1) AS n_attack,
       count(DISTINCT flow_id) FILTER (y IS NULL) AS n_unlabelled
FROM live_flows LEFT JOIN truths USING (flow_id) GROUP BY ingest_day"""

DEDUP_FLOWS = f"""
WITH {FIRST_ARRIVALS}
SELECT flow_id, record_id, host_id, event_time, ingest_time, service, src_bytes, dst_bytes, n_copies, n_sendings
FROM arrivals JOIN (
    SELECT flow_id, count(*) AS n_copies, count(DISTINCT record_id) AS n_sendings FROM live_flows GROUP BY flow_id
) USING (flow_id)"""

SPLIT_LEAKAGE = f"""
SELECT min(row_id) FILTER (split = 'train') AS first_train_row, min(row_id) FILTER (split = 'test') AS first_test_row,
       count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test, label
FROM (SELECT * REPLACE ({CLEAN_LABEL} AS label) FROM labelled_flows)
GROUP BY {", ".join(f'"{name}"' for name in FEATURES)}, difficulty, label
HAVING n_train > 0 AND n_test > 0"""
