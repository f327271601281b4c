"""DuckDB SQL equivalents of the evaluation jobs."""

from flowsift.plans.evaluation import BENCHMARKS
from flowsift.plans.shared_sql import (
    ACCURACY,
    F1,
    HOLDOUT_CONFUSION,
    WEIGHTED_F1,
    ratio,
)

_WEIGHTED_METRICS = f"""{HOLDOUT_CONFUSION},
weighted AS (
    SELECT model, tn + fp + fn + tp AS n_cases, {ACCURACY} AS accuracy,
           ((tp + fn) * {ratio("tp", "tp + fp")} + (tn + fp) * {ratio("tn", "tn + fn")}) / n_cases
                AS weighted_precision,
           ((tp + fn) * {ratio("tp", "tp + fn")} + (tn + fp) * {ratio("tn", "tn + fp")}) / n_cases AS weighted_recall,
           {WEIGHTED_F1} AS weighted_f1, {ratio("fp", "fp + tn")} AS fpr
    FROM held_out)"""
_CURVE = """curve AS (
    SELECT DISTINCT model, p_attack AS threshold,
           count(*) FILTER (true_class > 0) OVER falling AS tp, count(*) FILTER (true_class <= 0) OVER falling AS fp,
           count(*) FILTER (true_class > 0) OVER whole AS n_attacks,
           count(*) FILTER (true_class <= 0) OVER whole AS n_normals
    FROM holdout_scores WHERE isfinite(p_attack)
    WINDOW whole AS (PARTITION BY model), falling AS (PARTITION BY model ORDER BY p_attack DESC))"""
_FAMILY_CASES = "cases AS (FROM holdout_scores WHERE true_class BETWEEN 0 AND 4 AND predicted_class BETWEEN 0 AND 4)"
_TARGETS = ", ".join(
    f"('{model}', '{metric}', {target}::DOUBLE)"
    for model, targets in BENCHMARKS.items()
    for metric, target in targets.items()
)

COMPARE_DETECTORS = f"""
WITH {_WEIGHTED_METRICS},
ranks AS (
    SELECT model, true_class > 0 AS attack, rank() OVER (PARTITION BY model ORDER BY p_attack)
           + (count(*) OVER (PARTITION BY model, p_attack) - 1) / 2 AS mid_rank
    FROM holdout_scores WHERE isfinite(p_attack)),
areas AS (
    SELECT model, count(*) FILTER (attack) AS a,
           (sum(mid_rank) FILTER (attack) - a * (a + 1) / 2) / nullif(a * (count(*) - a), 0) AS auc
    FROM ranks GROUP BY model)
SELECT model, row_number() OVER (ORDER BY accuracy DESC, model) AS place, weighted.* EXCLUDE (model), auc
FROM weighted LEFT JOIN areas USING (model)"""

RELEASE_GATE = f"""
WITH {HOLDOUT_CONFUSION}
SELECT *, {ACCURACY} AS accuracy, {ratio("tp", "tp + fp")} AS attack_precision,
       {ratio("tp", "tp + fn")} AS attack_recall,
       {F1} AS f1, {ratio("fp", "fp + tn")} AS fpr, if(f1 >= 0.70, 'PendingManualApproval', 'NotRegistered') AS status
FROM held_out"""

FAMILY_CONFUSION_MATRIX = f"""
WITH {_FAMILY_CASES},
classes AS (
    SELECT model, unnest(range(max(greatest(true_class, predicted_class)) + 1)) AS code FROM cases GROUP BY model),
cells AS (SELECT model, a.code AS true_class, b.code AS predicted_class FROM classes a JOIN classes b USING (model))
SELECT model, true_class, predicted_class, count(case_id) AS n_cases
FROM cells LEFT JOIN cases USING (model, true_class, predicted_class) GROUP BY ALL"""

PER_CLASS_METRICS = f"""
WITH {_FAMILY_CASES}
SELECT model, class_code, count(*) FILTER (true_class = class_code) AS n_true,
       count(*) FILTER (predicted_class = class_code) AS n_predicted,
       count(*) FILTER (true_class = class_code AND predicted_class = class_code) AS n_right,
       {ratio("n_right", "n_predicted")} AS class_precision, {ratio("n_right", "n_true")} AS class_recall,
       {ratio("2 * n_right", "n_true + n_predicted")} AS f1,
       {ratio("n_predicted - n_right", "count(*) - n_true")} AS fpr
FROM (SELECT *, unnest(range(5)) AS class_code FROM cases) GROUP BY model, class_code"""

ROC_CURVE = f"""
WITH {_CURVE}
SELECT model, threshold, tp, fp, tp / nullif(n_attacks, 0) AS tpr, fp / nullif(n_normals, 0) AS fpr FROM curve"""

PRECISION_RECALL_AUC = f"""
WITH {_CURVE}
SELECT model, n_attacks + n_normals AS n_scored, n_attacks, n_attacks / n_scored AS attack_share,
       sum(tp / (tp + fp) * rise) / nullif(n_attacks, 0) AS average_precision
FROM (SELECT *, tp - lag(tp, 1, 0) OVER (PARTITION BY model ORDER BY threshold DESC) AS rise FROM curve)
GROUP BY model, n_attacks, n_normals"""

THRESHOLD_FOR_TARGET_FPR = f"""
WITH {_CURVE},
chosen AS (
    SELECT model, threshold, tp, fp FROM curve WHERE 50 * fp <= n_normals
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY threshold) = 1)
SELECT model, n_attacks, n_normals, threshold, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp,
       coalesce(tp / n_attacks, 0) AS attack_recall, coalesce(fp / n_normals, 0) AS fpr
FROM (SELECT DISTINCT model, n_attacks, n_normals FROM curve WHERE n_attacks > 0 AND n_normals > 0)
LEFT JOIN chosen USING (model)"""

BENCHMARK_CHECK = f"""
WITH {_WEIGHTED_METRICS},
targets (model, metric, target) AS (VALUES {_TARGETS}),
checks AS (
    SELECT *, CASE WHEN target IS NULL THEN 'NO_BENCHMARK' WHEN round(abs(actual - target), 9) <= 0.02 THEN 'PASS'
                   ELSE 'FAIL' END AS status
    FROM (SELECT model, unnest(['accuracy', 'precision', 'recall', 'f1', 'fpr']) AS metric,
                 unnest([accuracy, weighted_precision, weighted_recall, weighted_f1, fpr]) AS actual FROM weighted)
    LEFT JOIN targets USING (model, metric))
SELECT *, CASE WHEN bool_or(status = 'FAIL') OVER same THEN 'FAIL' WHEN count(target) OVER same = 0 THEN 'NO_BENCHMARK'
               ELSE 'PASS' END AS model_status
FROM checks WINDOW same AS (PARTITION BY model)"""

ANOMALY_THRESHOLD_SCORES = """
WITH cases AS (FROM holdout_scores WHERE isfinite(recon_error) AND recon_error >= 0)
SELECT case_id, model, recon_error, threshold, recon_error > threshold AS flagged,
       least(recon_error / (2 * threshold + 1e-9), 1) AS anomaly_score
FROM cases JOIN (
    SELECT model, round(quantile_cont(recon_error, 0.95), 12) AS threshold
    FROM cases WHERE true_class = 0 GROUP BY model
) USING (model)"""
