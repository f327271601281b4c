"""DuckDB SQL queries for the final results of the flow streaming jobs."""

from flowsift.plans.shared_sql import CLOSED_PSI, FIRST_ARRIVALS, NUMERIC_ARRAY, USABLE

STREAM_DEDUP_FLOWS = f"""
WITH {FIRST_ARRIVALS}
SELECT flow_id, record_id, host_id, event_time, ingest_time, service, src_bytes, dst_bytes FROM arrivals"""

STREAM_FEATURE_DRIFT = f"""
WITH {FIRST_ARRIVALS}, reference AS (FROM labelled_flows WHERE split = 'train'),
current AS (SELECT *, ingest_time::DATE AS w FROM arrivals), named AS (SELECT DISTINCT w FROM current), {CLOSED_PSI}
SELECT w AS ingest_day, feature, n_values, psi, status FROM drift"""

STREAM_HOST_SEQUENCES = f"""
WITH {FIRST_ARRIVALS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY ingest_time, record_id) - 1 AS row_no
    FROM arrivals WHERE host_id IS NOT NULL AND {USABLE})
SELECT host_id, row_no // 20 AS window_no, min(ingest_time) AS opened_at, max(ingest_time) AS closed_at,
       list(flow_id ORDER BY row_no) AS flow_ids, list({NUMERIC_ARRAY} ORDER BY row_no) AS flow_values
FROM numbered GROUP BY host_id, window_no HAVING count(*) = 20"""
