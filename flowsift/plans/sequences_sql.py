"""DuckDB SQL equivalents of the sequence jobs."""

from flowsift.plans.shared_sql import (
    FIRST_ARRIVALS,
    USABLE_FLOWS,
    NUMERIC_ARRAY,
    GROUND_TRUTH,
    USABLE,
)

SEQUENCE_WINDOWS = f"""
WITH {USABLE_FLOWS}
SELECT split, window_no, min(row_id) AS first_row_id, max(row_id) AS last_row_id, arg_min(y, row_id) AS y_first,
       arg_max(y, row_id) AS y_last, list({NUMERIC_ARRAY} ORDER BY row_id) AS flow_values
FROM (SELECT *, (row_number() OVER (PARTITION BY split ORDER BY row_id) - 1) // 20 AS window_no FROM learnable)
GROUP BY split, window_no HAVING count(*) = 20"""

HOST_SEQUENCE_WINDOWS = f"""
WITH {FIRST_ARRIVALS}, {GROUND_TRUTH},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY event_time, flow_id) - 1 AS row_no
    FROM arrivals LEFT JOIN truths USING (flow_id) WHERE host_id IS NOT NULL AND event_time IS NOT NULL AND {USABLE})
SELECT host_id, row_no // 20 AS window_no, min(event_time) AS start_time, max(event_time) AS end_time,
       list(flow_id ORDER BY row_no) AS flow_ids, list({NUMERIC_ARRAY} ORDER BY row_no) AS flow_values,
       last(y ORDER BY row_no) AS y_last
FROM numbered GROUP BY host_id, window_no HAVING count(*) = 20"""
