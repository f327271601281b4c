"""DuckDB SQL equivalents of the jobs on served predictions."""

from flowsift.plans.shared_sql import (
    F1,
    FIRST_ARRIVALS,
    PREDICTIONS,
    GROUND_TRUTH,
    confusion_counts,
    ratio,
)

_CLIPPED = "CASE WHEN isfinite(p_attack) THEN least(greatest(p_attack, 0), 1) END"
_RESPONSE = f"""count(*) AS n_samples, avg((prediction > 0)::INT) AS attack_rate,
    list(flow_id ORDER BY prediction_id) AS flow_ids, list(prediction ORDER BY prediction_id) AS predictions,
    list({_CLIPPED} ORDER BY prediction_id) AS p_attacks,
    list(greatest({_CLIPPED}, 1 - {_CLIPPED}) ORDER BY prediction_id) AS confidences"""

BATCH_SCORE_RESPONSES = f"WITH {PREDICTIONS} SELECT request_id, model, {_RESPONSE} FROM predictions GROUP BY ALL"

BATCH_SCORE_PAGES = f"""
WITH {PREDICTIONS}
SELECT request_id, model, page_no, {_RESPONSE}
FROM (SELECT *, (row_number() OVER (PARTITION BY request_id, model ORDER BY prediction_id) - 1) // 500 AS page_no
      FROM predictions)
GROUP BY ALL"""

RISK_DECISIONS = f"""
WITH {PREDICTIONS}
SELECT prediction_id, flow_id, model, 100 * {_CLIPPED} AS risk,
       CASE WHEN risk IS NULL THEN 'unscored' WHEN risk >= 75 THEN 'alert' ELSE 'allow' END AS decision
FROM predictions"""

RISK_DETECTION_RATES = f"""
WITH {GROUND_TRUTH}
SELECT model, if(y = 0, 'normal', 'attack') AS truth, count(*) AS n_predictions,
       count(*) FILTER (risk >= 75) AS n_alerts,
       100 * n_alerts / n_predictions AS alert_pct, avg(risk) AS risk_mean, stddev_pop(risk) AS risk_std
FROM ({RISK_DECISIONS}) JOIN truths USING (flow_id) WHERE risk IS NOT NULL GROUP BY model, truth"""

ENSEMBLE_HOST_ALERTS = f"""
WITH {FIRST_ARRIVALS},
latest AS (
    FROM prediction_log WHERE model IN ('lstm', 'random_forest', 'boosted_trees') AND isfinite(p_attack)
    QUALIFY row_number() OVER (PARTITION BY flow_id, model ORDER BY scored_at DESC, prediction_id DESC) = 1),
risks AS (SELECT flow_id, round(least(greatest(100 * avg(p_attack), 0), 100), 9) AS risk FROM latest GROUP BY flow_id)
SELECT host_id, event_time::DATE AS event_day, count(*) AS n_flows, count(risk) AS n_scored,
       count(*) FILTER (risk >= 75) AS n_alerts, max(risk) AS max_risk,
       first(flow_id ORDER BY risk DESC, flow_id) FILTER (risk IS NOT NULL) AS top_flow_id
FROM arrivals LEFT JOIN risks USING (flow_id) WHERE host_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

JOIN_LATE_LABELS = f"""
WITH {PREDICTIONS}, {GROUND_TRUTH}
SELECT model, model_version, count(*) AS n_predictions, count(y) AS n_labelled, n_labelled / n_predictions AS coverage,
       {confusion_counts("y", "prediction")},
       CASE WHEN n_labelled > 0 THEN {ratio("tp", "tp + fn")} END AS attack_recall,
       CASE WHEN n_labelled > 0 THEN {ratio("fp", "fp + tn")} END AS fpr, CASE WHEN n_labelled > 0 THEN {F1} END AS f1
FROM predictions LEFT JOIN truths USING (flow_id) GROUP BY model, model_version"""

METRICS_BY_FAMILY = f"""
WITH {PREDICTIONS}, {GROUND_TRUTH},
counts AS (
    SELECT model, coalesce(family, 'Other') AS attack_family, count(*) AS n_predictions,
           count(*) FILTER (prediction > 0) AS n_flagged
    FROM predictions JOIN truths USING (flow_id) LEFT JOIN attack_families ON label = clean_label GROUP BY ALL),
normals AS (SELECT model, n_flagged AS fp, n_predictions AS n_normal FROM counts WHERE attack_family = 'Normal')
SELECT counts.*, CASE WHEN attack_family <> 'Normal' THEN n_flagged / n_predictions END AS family_recall,
       CASE WHEN attack_family <> 'Normal' THEN 2 * n_flagged / (n_flagged + n_predictions + coalesce(fp, 0)) END AS f1,
       coalesce(fp / n_normal, 0) AS fpr
FROM counts LEFT JOIN normals USING (model)"""
