"""DuckDB reference queries for the alarm jobs."""

from flowsift.plans.shared_sql import ALARM_PERIODS

PSI_ALARM_PERIODS = f"""
WITH {ALARM_PERIODS},
grid AS (
    SELECT dataset_id, unnest(generate_series(min(period_start), max(period_start), INTERVAL 5 MINUTE)) AS period_start
    FROM periods GROUP BY dataset_id)
SELECT dataset_id, period_start, coalesce(n_points, 0) AS n_points, max_psi,
       if(max_psi > 0.25, 'ALARM', 'OK') AS alarm_state,
       max(last_point_at) OVER (PARTITION BY dataset_id ORDER BY period_start) AS last_point_at
FROM grid LEFT JOIN periods USING (dataset_id, period_start)"""

PSI_ALARM_EPISODES = f"""
SELECT dataset_id, min(period_start) AS raised_at, max(period_start) + INTERVAL 5 MINUTE AS cleared_at,
       count(*) AS n_periods, max(max_psi) AS peak_psi
FROM (SELECT *, count(*) FILTER (alarm_state = 'OK') OVER (PARTITION BY dataset_id ORDER BY period_start) AS quiet
      FROM ({PSI_ALARM_PERIODS}))
WHERE alarm_state = 'ALARM' GROUP BY dataset_id, quiet"""
