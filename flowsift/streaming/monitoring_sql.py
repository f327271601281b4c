"""DuckDB SQL queries for the final results of the monitoring streaming jobs."""

from flowsift.plans.shared_sql import ALARM_PERIODS, PREDICTIONS, GROUND_TRUTH

STREAM_PSI_ALARM = f"WITH {ALARM_PERIODS} SELECT *, if(max_psi > 0.25, 'ALARM', 'OK') AS alarm_state FROM periods"

STREAM_LATE_LABELS = f"""
WITH {PREDICTIONS}, {GROUND_TRUTH}
SELECT prediction_id, flow_id, model, prediction, verdict_id, y,
       (epoch_us(labelled_at) - epoch_us(scored_at)) / 1e6 AS delay_seconds,
       CASE y WHEN 1 THEN if(prediction > 0, 'tp', 'fn') WHEN 0 THEN if(prediction > 0, 'fp', 'tn') END AS outcome
FROM predictions LEFT JOIN truths USING (flow_id)"""
