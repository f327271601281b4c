"""DuckDB SQL equivalents of the exploration jobs."""

from flowsift.plans.shared_sql import (
    CLEAN_LABEL,
    FEATURE_NAMES,
    TARGET,
    TRAIN,
    unpivot_features,
)

_ENCODED = f"""encoded AS (
    SELECT f.*, a.label IS NOT NULL AS known, if(y = 0, 'normal', 'attack') AS binary_label,
           coalesce(family, 'Other') AS attack_family, coalesce(a.family_code, 1) AS family_code
    FROM (SELECT *, {CLEAN_LABEL} AS clean_label, {TARGET} AS y FROM labelled_flows) f
    LEFT JOIN attack_families a ON a.label = clean_label)"""

ENCODE_LABELS = f"""
WITH {_ENCODED} SELECT row_id, clean_label, known, y, binary_label, attack_family, family_code FROM encoded"""

CLASS_BALANCE = f"""
WITH {_ENCODED}
SELECT split, binary_label, count(*) AS n_flows, 100 * count(*) / sum(count(*)) OVER (PARTITION BY split) AS pct
FROM encoded WHERE label IS NOT NULL GROUP BY split, binary_label"""

ATTACK_FAMILY_COUNTS = f"""
WITH {_ENCODED}
SELECT split, attack_family, count(*) AS n_flows, count(DISTINCT clean_label) AS n_labels,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY split) AS pct,
       row_number() OVER (PARTITION BY split ORDER BY count(*) DESC, attack_family) AS place
FROM encoded WHERE label IS NOT NULL GROUP BY split, attack_family"""

CATEGORICAL_TOP_VALUES = " UNION ALL ".join(
    f"""(
    SELECT '{name}' AS column_name, row_number() OVER (ORDER BY count(*) DESC, {name}) AS place, {name} AS category,
           count(*) AS n_flows, count(*) OVER () AS n_distinct
    FROM labelled_flows WHERE split = 'train' AND {name} IS NOT NULL GROUP BY {name} QUALIFY place <= {max_rank})"""
    for name, max_rank in {
        "protocol_type": 10,
        "service": 10,
        "flag": 10,
        "label": 20,
    }.items()
)

NUMERIC_SUMMARY = f"""
WITH {TRAIN}, {FEATURE_NAMES}
SELECT feature, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       max(x) AS max_value, row_number() OVER (ORDER BY round(std_value, 9) DESC NULLS LAST, feature) AS place,
       place <= 15 AS most_variable
FROM features LEFT JOIN ({unpivot_features("train")}) USING (feature) GROUP BY feature"""

FAMILY_HISTOGRAMS = f"""
WITH {_ENCODED},
shown AS (
    FROM ({unpivot_features("encoded WHERE split = 'train'", "attack_family,")})
    WHERE feature IN ('src_bytes', 'dst_bytes', 'count', 'srv_count')
    QUALIFY x < round(quantile_cont(x, 0.99) OVER (PARTITION BY feature), 9)),
ranges AS (
    SELECT feature, attack_family, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low,
           max(x) + margin AS high, (high - low) / 50 AS width, count(*) AS size
    FROM shown WHERE attack_family IN ('Normal', 'DoS', 'Probe') GROUP BY feature, attack_family),
filled AS (
    SELECT feature, attack_family, least(49, floor(50 * (x - low) / (high - low)))::BIGINT AS bin_no, count(*) AS n
    FROM shown JOIN ranges USING (feature, attack_family) GROUP BY ALL)
SELECT feature, attack_family, bin_no, low + bin_no * width AS bin_start, width, coalesce(n, 0) AS n_flows,
       n_flows / (size * width) AS density
FROM (SELECT *, unnest(range(50)) AS bin_no FROM ranges) LEFT JOIN filled USING (feature, attack_family, bin_no)"""
