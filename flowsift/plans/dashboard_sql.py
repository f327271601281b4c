"""DuckDB reference queries for the dashboard jobs."""

_REPORTS = """reports AS (
    SELECT *, row_number() OVER (PARTITION BY folder ORDER BY file_name, report_id) AS report_no,
           count(*) OVER (PARTITION BY folder) AS n_reports
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS json FROM report_files)
    WHERE starts_with(file_name, 'drift_report_') AND ends_with(file_name, '.json') AND json_type(json) = 'OBJECT')"""

DRIFT_DASHBOARD_CARDS = f"""
WITH {_REPORTS}
SELECT folder, n_reports, report_id, json ->> '$.window' AS window_name,
       coalesce(json ->> '$.feature_drift.overall_status', 'UNKNOWN') AS overall_status,
       coalesce((json ->> '$.feature_drift.n_drifted')::INT, 0) AS n_drifted,
       coalesce((json ->> '$.n_features')::INT, 25) AS n_features,
       coalesce((json ->> '$.feature_drift.drift_share')::DOUBLE, 0) AS drift_share,
       (json ->> '$.prediction_drift.current.attack_rate')::DOUBLE AS attack_rate,
       (json ->> '$.prediction_drift.delta_attack_rate')::DOUBLE AS delta_attack_rate,
       (json ->> '$.prediction_drift.alert')::BOOLEAN AS alert,
       (json ->> '$.performance_drift.current.accuracy')::DOUBLE AS accuracy,
       (json ->> '$.performance_drift.accuracy_delta')::DOUBLE AS accuracy_delta
FROM reports WHERE report_no = n_reports"""

DRIFT_REPORT_HISTORY = f"""
WITH {_REPORTS}
SELECT report_id, folder, report_no, coalesce(json ->> '$.window', '?') AS window_name,
       (json ->> '$.n_current_samples')::BIGINT AS n_current,
       coalesce((json ->> '$.feature_drift.n_drifted')::INT, 0) AS n_drifted,
       coalesce((json ->> '$.feature_drift.drift_share')::DOUBLE, 0) AS drift_share,
       coalesce(json ->> '$.feature_drift.overall_status', 'STABLE') AS overall_status
FROM reports"""

DRIFT_LATEST_TOP_FEATURES = f"""
WITH {_REPORTS},
latest AS (SELECT *, (json -> '$.feature_drift.all_features[*]')[:15] AS top FROM reports WHERE report_no = n_reports)
SELECT folder, place, report_id, entry ->> 'feature' AS feature, (entry ->> 'psi')::DOUBLE AS psi,
       entry ->> 'status' AS status
FROM (SELECT *, unnest(top) AS entry, generate_subscripts(top, 1) AS place FROM latest)"""
