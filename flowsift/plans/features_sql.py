"""DuckDB SQL equivalents of the feature jobs that involve no randomness."""

from flowsift.plans.shared_sql import (
    CLEAN_LABEL,
    FEATURE_NAMES,
    FIRST_ARRIVALS,
    USABLE_FLOWS,
    NUMERIC_ARRAY,
    TRAIN,
    USABLE,
    unpivot_features,
)
from flowsift.schemas import CATEGORICAL

_CATEGORIES = f"[{', '.join(CATEGORICAL)}]"
_USABLE_TRAIN = f"{USABLE_FLOWS}, train AS (FROM learnable WHERE split = 'train')"
_FITTED = f"""{FEATURE_NAMES},
bounds AS (
    SELECT slot, feature, min(x) AS low, max(x) AS high
    FROM features LEFT JOIN ({unpivot_features("train")}) USING (feature) GROUP BY ALL),
categories AS (
    SELECT *, row_number() OVER (ORDER BY column_no, category) - 1 AS slot, source || '_' || category AS feature
    FROM (SELECT DISTINCT unnest([1, 2, 3]) AS column_no, unnest({list(CATEGORICAL)}) AS source,
                          unnest({_CATEGORIES}) AS category FROM train)
    WHERE category IS NOT NULL),
fitted AS (
    SELECT (SELECT list(low ORDER BY slot) FROM bounds) AS lows, (SELECT list(high ORDER BY slot) FROM bounds) AS highs,
           (SELECT coalesce(list(categories ORDER BY slot), []) FROM categories) AS known)"""
_SCALED = f"""list_transform({NUMERIC_ARRAY}, lambda x, i:
    CASE WHEN isfinite(x) THEN (x - lows[i]) / if(highs[i] = lows[i], 1, highs[i] - lows[i]) END)"""
_ACTIVE_CATEGORIES = (
    f"list_filter(known, lambda k: k.category = {_CATEGORIES}[k.column_no])"
)

FIT_PREPROCESSOR = f"""
WITH {_USABLE_TRAIN}, {_FITTED}
SELECT slot, feature, 'numeric' AS kind, feature AS source_column, NULL AS category, low AS min_value, high AS max_value
FROM bounds
UNION ALL SELECT slot + 38, feature, 'category', source, category, NULL, NULL FROM categories"""

ONE_HOT_ENCODE = f"""
WITH {TRAIN}, {_FITTED}
SELECT row_id, len(known) AS width, list_transform({_ACTIVE_CATEGORIES}, lambda k: k.slot) AS hot_slots,
       list_transform({_ACTIVE_CATEGORIES}, lambda k: k.feature) AS hot_names
FROM labelled_flows, fitted"""

MINMAX_SCALE = f"""
WITH {TRAIN}, {_FITTED}
SELECT row_id, {_SCALED} AS scaled,
       len(list_filter({NUMERIC_ARRAY}, lambda x, i: isfinite(x) AND (x < lows[i] OR x > highs[i]))) AS n_outside
FROM labelled_flows, fitted"""

APPLY_PREPROCESSOR = f"""
WITH {_USABLE_TRAIN}, {_FITTED}, {FIRST_ARRIVALS}
SELECT flow_id,
       {_SCALED} || list_transform(known, lambda k: (k.category = {_CATEGORIES}[k.column_no])::DOUBLE) AS features,
       3 - len({_ACTIVE_CATEGORIES}) AS n_unseen
FROM arrivals, fitted WHERE {USABLE} AND len(known) > 0"""

RARE_ATTACK_NEIGHBOURS = f"""
WITH {_USABLE_TRAIN}, {_FITTED},
rare AS (
    SELECT row_id, family, {_SCALED} AS point, {_CATEGORIES} AS kinds
    FROM (SELECT * REPLACE ({CLEAN_LABEL} AS label) FROM train) JOIN attack_families USING (label), fitted
    WHERE family IN ('R2L', 'U2R')),
pairs AS (
    SELECT a.row_id, family, b.row_id AS other, sqrt(
               list_distance(a.point, b.point) ** 2 + 2 * len(list_filter(a.kinds, lambda k, i: k <> b.kinds[i]))
           ) AS distance
    FROM rare a JOIN rare b USING (family) WHERE a.row_id <> b.row_id)
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY round(distance, 9), other) AS place,
       family AS attack_family, other AS neighbour_row_id, distance
FROM pairs QUALIFY place <= 5"""
