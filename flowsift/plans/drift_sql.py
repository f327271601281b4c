"""DuckDB SQL equivalents of the drift jobs."""

from flowsift.plans import shared_sql as shared

_TRAINING_REFERENCE = "reference AS (FROM labelled_flows WHERE split = 'train')"
_DAILY_WINDOWS = f"""{_TRAINING_REFERENCE}, {shared.FIRST_ARRIVALS},
current AS (SELECT *, event_time::DATE AS w FROM arrivals WHERE event_time IS NOT NULL),
named AS (SELECT DISTINCT w FROM current)"""
_DRIFT_SEVERITY = """n_drifted / 38 AS drift_share,
    CASE WHEN drift_share > 0.5 THEN 'CRITICAL' WHEN drift_share > 0.3 THEN 'WARNING'
         ELSE 'STABLE' END AS overall_status"""

DRIFT_REFERENCE_BINS = (
    f"WITH {_TRAINING_REFERENCE}, {shared.REFERENCE_BINS} FROM reference_bins"
)

DRIFT_REPORT_TEST_SET = f"""
WITH {_TRAINING_REFERENCE}, current AS (SELECT *, split AS w FROM labelled_flows WHERE split = 'test'),
named AS (SELECT 'test' AS w), {shared.CLOSED_PSI}
SELECT feature, psi, status, row_number() OVER (ORDER BY psi DESC, feature) AS place,
       (SELECT count(*) FROM reference) AS n_reference, n_current,
       count(*) FILTER (status <> 'STABLE') OVER () AS n_drifted, {_DRIFT_SEVERITY}
FROM drift"""

DRIFT_DAILY_REPORTS = f"""
WITH {_DAILY_WINDOWS}, {shared.CLOSED_PSI}
SELECT w AS event_day, n_current AS n_flows, count(*) FILTER (status <> 'STABLE') AS n_drifted, {_DRIFT_SEVERITY},
       max(psi) AS max_psi, first(feature ORDER BY psi DESC, feature) AS top_feature
FROM drift GROUP BY w, n_current"""

FEATURE_DRIFT_SMOOTHED = f"""
WITH {_DAILY_WINDOWS}, {shared.SMOOTHED_PSI} SELECT w AS event_day, feature, n_values, psi, psi > 0.25 AS critical FROM drift"""

DRIFT_ALARM_DRILL = f"""
WITH {shared.TRAIN},
reference AS (FROM train WHERE row_id % 2 = 0),
spread AS (SELECT coalesce(nullif(max(duration) - min(duration), 0), 1) AS shift FROM train WHERE isfinite(duration)),
current AS (
    SELECT *, 'stable' AS w FROM train WHERE row_id % 2 <> 0
    UNION ALL SELECT * REPLACE (duration + (FROM spread) AS duration), 'synthetic_shift'
              FROM train WHERE row_id % 2 <> 0
    UNION ALL SELECT *, 'official_test' FROM labelled_flows WHERE split = 'test'),
named AS (SELECT unnest(['stable', 'synthetic_shift', 'official_test']) AS w), {shared.SMOOTHED_PSI}
SELECT w AS window_name, (SELECT count(*) FROM reference) AS reference_rows, n_current AS current_rows,
       max(psi) AS max_psi, count(*) FILTER (psi > 0.25) AS critical_count, critical_count / 38 AS critical_share,
       w = 'synthetic_shift' AS synthetic, max_psi > 0.25 AS alarm
FROM drift GROUP BY w, n_current"""

CALIBRATE_PSI_THRESHOLDS = f"""
WITH {shared.TRAIN},
shuffled AS (
    SELECT *, row_number() OVER (ORDER BY sha256('42|' || row_id)) - 1 - count(*) OVER () // 2 AS n FROM train),
reference AS (SELECT * EXCLUDE (n) FROM shuffled WHERE n < 0),
current AS (
    SELECT * EXCLUDE (n), size || ' ' || n // size AS w FROM (SELECT *, unnest([100, 1000, 5000]) AS size FROM shuffled)
    WHERE n >= 0 QUALIFY count(*) OVER (PARTITION BY w) = size),
named AS (SELECT DISTINCT w FROM current), {shared.SMOOTHED_PSI}
SELECT split_part(w, ' ', 1)::INT AS window_size, feature, count(*) AS n_windows,
       quantile_cont(psi, 0.5) AS psi_median, quantile_cont(psi, 0.95) AS psi_p95,
       avg((psi > 0.10)::INT) AS warning_share, avg((psi > 0.25)::INT) AS critical_share
FROM (SELECT w, feature, psi FROM drift UNION ALL SELECT w, 'MaxPSI', max(psi) FROM drift GROUP BY w) GROUP BY ALL"""

PREDICTION_DRIFT = f"""
WITH {shared.PREDICTIONS},
rates AS (SELECT model, avg((predicted_class > 0)::INT) AS reference_attack_rate FROM holdout_scores GROUP BY model)
SELECT model, scored_at::DATE AS scored_day, count(*) AS n_predictions, reference_attack_rate,
       avg((prediction > 0)::INT) AS attack_rate, avg((prediction <= 0)::INT) AS normal_rate,
       round(attack_rate - reference_attack_rate, 9) AS delta_attack_rate,
       coalesce(abs(delta_attack_rate) > 0.10, false) AS alert
FROM predictions LEFT JOIN rates USING (model) GROUP BY model, scored_day, reference_attack_rate"""

PERFORMANCE_DRIFT = f"""
WITH {shared.PREDICTIONS}, {shared.GROUND_TRUTH}, {shared.HOLDOUT_CONFUSION},
before AS (SELECT model, {shared.ACCURACY} AS reference_accuracy, {shared.WEIGHTED_F1} AS reference_f1 FROM held_out),
days AS (
    SELECT model, scored_at::DATE AS scored_day, count(*) AS n_labelled, {shared.confusion_counts("y", "prediction")}
    FROM predictions JOIN truths USING (flow_id) GROUP BY ALL)
SELECT model, scored_day, n_labelled, {shared.ACCURACY} AS accuracy, {shared.WEIGHTED_F1} AS weighted_f1,
       reference_accuracy, reference_f1, round(accuracy - reference_accuracy, 9) AS accuracy_delta,
       round(weighted_f1 - reference_f1, 9) AS f1_delta, coalesce(accuracy_delta < -0.02, false) AS degraded
FROM days LEFT JOIN before USING (model)"""
