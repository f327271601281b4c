"""Common table expressions and SQL fragments shared by the jobs' DuckDB queries."""

from flowsift.schemas import CATEGORICAL, FEATURES, NSL, NUMERIC, UNSW, Layout

NUMERIC_ARRAY = "[" + ", ".join(f'"{name}"' for name in NUMERIC) + "]"
USABLE = "coalesce({}, false)".format(
    " AND ".join(
        [f'isfinite("{name}")' for name in NUMERIC]
        + [f"{name} IS NOT NULL" for name in CATEGORICAL]
    )
)
CLEAN_LABEL = "lower(trim(label, ' '))"
TARGET = f"CASE WHEN {CLEAN_LABEL} = 'normal' THEN 0 ELSE 1 END"


def is_number(expr: str) -> str:
    pattern = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    return f"coalesce(regexp_full_match({expr}, '{pattern}') AND isfinite(try_cast({expr} AS DOUBLE)), false)"


def ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def unpivot_features(source: str, id_cols_sql: str = "") -> str:
    """Return SQL that unpivots the numeric features into (``feature``, ``x``) rows, keeping only finite values."""
    return (
        f"FROM (SELECT {id_cols_sql} unnest({list(NUMERIC)}) AS feature, unnest({NUMERIC_ARRAY}) AS x FROM {source}) "
        "WHERE isfinite(x)"
    )


def confusion_counts(label_col: str, prediction_col: str) -> str:
    cells = {"tn": ("<=", "<="), "fp": ("<=", ">"), "fn": (">", "<="), "tp": (">", ">")}
    return ", ".join(
        f"count(*) FILTER ({label_col} {label_op} 0 AND {prediction_col} {prediction_op} 0) AS {name}"
        for name, (label_op, prediction_op) in cells.items()
    )


ACCURACY = ratio("tp + tn", "tp + tn + fp + fn")
F1 = ratio("2 * tp", "2 * tp + fp + fn")
WEIGHTED_F1 = f"((tp + fn) * {F1} + (tn + fp) * {ratio('2 * tn', '2 * tn + fp + fn')}) / (tp + tn + fp + fn)"

FEATURE_NAMES = f"features AS (SELECT unnest({list(NUMERIC)}) AS feature, unnest(range({len(NUMERIC)})) AS slot)"
TRAIN = "train AS (FROM labelled_flows WHERE split = 'train')"
USABLE_FLOWS = f"learnable AS (SELECT *, {TARGET} AS y FROM labelled_flows WHERE label IS NOT NULL AND {USABLE})"
FIRST_ARRIVALS = """arrivals AS (
    FROM live_flows QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY ingest_time, record_id) = 1)"""
GROUND_TRUTH = f"""truths AS (
    SELECT flow_id, verdict_id, labelled_at, {CLEAN_LABEL} AS clean_label, {TARGET} AS y
    FROM verdicts WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY labelled_at DESC, verdict_id DESC) = 1)"""
PREDICTIONS = (
    "predictions AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log)"
)
HOLDOUT_CONFUSION = f"""held_out AS (
    SELECT model, {confusion_counts("true_class", "predicted_class")} FROM holdout_scores GROUP BY model)"""


def _first_invalid_numeric_field(layout: Layout) -> str:
    cases = (
        f"WHEN NOT {is_number(f'f[{layout.fields.index(name) + 1}]')} THEN '{name}'"
        for name in layout.numeric
    )
    return f"CASE {' '.join(cases)} END"


VALIDATED_LINES = f"""
files AS (
    SELECT l.*, dataset_id = 'nsl-kdd' AS nsl, first_line,
           dataset_id = 'nsl-kdd' OR coalesce(first_text = '{UNSW.header}', false) AS header_ok
    FROM landing_files l LEFT JOIN (
        SELECT file_id, min(line_no) AS first_line, arg_min(line_text, line_no) AS first_text
        FROM raw_lines WHERE line_text <> '' GROUP BY file_id) USING (file_id)
    WHERE dataset_id IN ('nsl-kdd', 'unsw-nb15')),
split_lines AS (
    SELECT *, string_split(line_text, ',') AS f, if(nsl, 42, 45) AS label_at, f[label_at] AS raw_label,
           lower(trim(raw_label, ' ')) AS clean_label
    FROM raw_lines JOIN files USING (file_id) WHERE line_text <> '' AND (nsl OR line_no > first_line)),
lines AS (
    SELECT s.*, family, len(f) = if(nsl, 43, 45) AS width_ok,
           coalesce(if(nsl, family IS NOT NULL, raw_label IN ('0', '1')), false) AS label_ok,
           if(nsl, {_first_invalid_numeric_field(NSL)}, {_first_invalid_numeric_field(UNSW)}) AS no_number,
           sha256(array_to_string(list_filter(f[:label_at - 1] || [clean_label] || f[label_at + 1:],
                                              lambda x: x <> ''), '|')) AS flow_id,
           if(clean_label IN ('normal', '0'), 'normal', 'attack') AS binary_label
    FROM split_lines s LEFT JOIN attack_families ON label = clean_label),
checked AS (
    SELECT *, CASE WHEN NOT header_ok THEN 'bad_header' WHEN NOT width_ok THEN 'bad_width'
                   WHEN NOT label_ok THEN 'bad_label' WHEN no_number IS NOT NULL THEN 'bad_number' END AS reason
    FROM lines)"""

PARSED_MESSAGES = """
documents AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS json FROM replay_messages),
opened AS (
    SELECT *, coalesce(json_type(json) = 'OBJECT', false) AS is_object,
           coalesce(json_type(json, '$.record') = 'OBJECT', false) AS has_record
    FROM documents)"""

VALIDATED_MESSAGES = f"""{PARSED_MESSAGES},
faults AS (
    SELECT *, json_keys(json, '$.record') AS keys,
           list_sort(list_filter({list(FEATURES)}, lambda k: NOT list_contains(keys, k))) AS missing,
           list_sort(list_filter(keys, lambda k: NOT list_contains({list(FEATURES)}, k))) AS extra,
           json_extract_string(json, {[f"$.record.{name}" for name in NUMERIC]}) AS texts
    FROM (SELECT DISTINCT ON (message_id) * FROM opened)),
messages AS (
    SELECT *, list_sort(list_filter({list(NUMERIC)}, lambda k, i: NOT {is_number("texts[i]")})) AS bad,
           CASE WHEN NOT is_object THEN 'bad_json' WHEN NOT has_record THEN 'no_record'
                WHEN len(missing) + len(extra) > 0 THEN 'wrong_fields'
                WHEN len(bad) > 0 THEN 'bad_number' ELSE 'ok' END AS outcome
    FROM faults)"""

ALARM_PERIODS = """periods AS (
    SELECT dataset_id, time_bucket(INTERVAL 5 MINUTE, measured_at) AS period_start, count(*) AS n_points,
           max(metric_value) AS max_psi, max(measured_at) AS last_point_at
    FROM metric_points WHERE metric = 'MaxPSI' AND isfinite(metric_value) GROUP BY ALL)"""

_DECILES = f"""
reference_values AS ({unpivot_features("reference")}),
deciles AS (
    SELECT feature, count(DISTINCT x) AS n_distinct, list_sort(list_distinct(list_transform(
               quantile_cont(x, {[step / 10 for step in range(11)]}), lambda q: round(q, 9)))) AS edges
    FROM reference_values GROUP BY feature),
decile_bins AS (
    SELECT feature, n_distinct, bin_no, edges[bin_no + 1] AS lower_edge, edges[bin_no + 2] AS upper_edge,
           bin_no = len(edges) - 2 AS is_last
    FROM (SELECT *, unnest(range(len(edges) - 1)) AS bin_no FROM deciles))"""
_WINDOWS = f"""{FEATURE_NAMES},
windows AS (SELECT w, (SELECT count(*) FROM current WHERE current.w = named.w) AS n_current FROM named),
current_values AS ({unpivot_features("current", "w,")}),
sizes AS (SELECT w, feature, count(*) AS n_values FROM current_values GROUP BY ALL)"""
_IN_CLOSED_BIN = "v.feature = b.feature AND x >= lower_edge AND (x < upper_edge OR is_last AND x = upper_edge)"

# Requires a `reference` relation containing the baseline flows.
REFERENCE_BINS = f"""{_DECILES},
reference_bins AS (
    SELECT b.feature, bin_no, lower_edge, upper_edge, count(x) AS n_values,
           greatest(count(x) / (sum(count(x)) OVER (PARTITION BY b.feature) + 1e-9), 1e-9) AS share
    FROM decile_bins b LEFT JOIN reference_values v ON {_IN_CLOSED_BIN}
    GROUP BY b.feature, bin_no, lower_edge, upper_edge)"""

# Both PSI variants require `reference` (baseline flows), `named` (window keys `w`) and `current` (flows per window).
CLOSED_PSI = f"""{REFERENCE_BINS}, {_WINDOWS},
current_bins AS (
    SELECT w, b.feature, bin_no, count(*) AS n
    FROM decile_bins b JOIN current_values v ON {_IN_CLOSED_BIN} GROUP BY ALL),
shares AS (
    SELECT w, feature, share AS r,
           greatest(coalesce(n, 0) / (sum(coalesce(n, 0)) OVER (PARTITION BY w, feature) + 1e-9), 1e-9) AS c
    FROM (FROM windows, reference_bins) LEFT JOIN current_bins USING (w, feature, bin_no)),
drift AS (
    SELECT w, feature, n_current, coalesce(n_values, 0) AS n_values, round(coalesce(total, 0), 6) AS psi,
           CASE WHEN total > 0.25 THEN 'CRITICAL' WHEN total > 0.10 THEN 'WARNING' ELSE 'STABLE' END AS status
    FROM (FROM windows, features) LEFT JOIN sizes USING (w, feature)
    LEFT JOIN (SELECT w, feature, sum((c - r) * ln(c / r)) AS total FROM shares GROUP BY ALL) USING (w, feature))"""

SMOOTHED_PSI = f"""{_DECILES}, {_WINDOWS},
sides AS (
    SELECT w, feature, x, 0 AS r, count(*) AS c FROM current_values GROUP BY ALL
    UNION ALL SELECT w, feature, x, r, 0
    FROM windows, (SELECT feature, x, count(*) AS r FROM reference_values GROUP BY ALL)),
bins AS (
    SELECT w, s.feature, coalesce(bin_no, x) AS bin, sum(r) + 1e-6 AS r, sum(c) + 1e-6 AS c
    FROM sides s LEFT JOIN decile_bins b ON s.feature = b.feature AND n_distinct > 10
        AND (bin_no = 0 OR x >= lower_edge) AND (is_last OR x < upper_edge)
    GROUP BY ALL),
shares AS (
    SELECT w, feature, r / sum(r) OVER same AS r, c / sum(c) OVER same AS c
    FROM bins WINDOW same AS (PARTITION BY w, feature)),
drift AS (
    SELECT w, feature, n_current, coalesce(n_values, 0) AS n_values, round(coalesce(total, 0), 6) AS psi
    FROM (FROM windows, features) LEFT JOIN sizes USING (w, feature)
    LEFT JOIN (SELECT w, feature, sum((c - r) * ln(c / r)) AS total FROM shares GROUP BY ALL) USING (w, feature))"""
