"""DuckDB SQL reference queries for the ingest jobs."""

from flowsift.plans.shared_sql import VALIDATED_LINES
from flowsift.schemas import FEATURES, NSL

_VALIDATED = f"""{VALIDATED_LINES},
validated AS (
    SELECT d.file_id, d.dataset_id, count(line_no) AS n_rows, d.header_ok,
           count(*) FILTER (NOT width_ok) AS n_bad_width, count(*) FILTER (width_ok AND NOT label_ok) AS n_bad_label,
           coalesce(n_rows = d.declared_rows, false) AS count_ok,
           d.header_ok AND count_ok AND n_bad_width + n_bad_label = 0 AS passed
    FROM files d LEFT JOIN lines USING (file_id) GROUP BY d.file_id, d.dataset_id, d.header_ok, d.declared_rows),
curated AS (FROM lines WHERE file_id IN (SELECT file_id FROM validated WHERE passed))"""

LAND_RAW_FILES = """
WITH contents AS (
    SELECT file_id, dataset_id, file_name, declared_rows,
           coalesce(string_agg(line_text || chr(10), '' ORDER BY line_no), '') AS content,
           greatest(count(*) FILTER (line_text <> '') - if(dataset_id = 'unsw-nb15', 1, 0), 0) AS n_rows
    FROM landing_files LEFT JOIN raw_lines USING (file_id) GROUP BY file_id, dataset_id, file_name, declared_rows)
SELECT file_id, dataset_id, 'v1' AS dataset_version, file_name, sha256(content) AS sha256, strlen(content) AS n_bytes,
       n_rows, coalesce(n_rows = declared_rows, false) AS accepted
FROM contents"""

VALIDATE_RAW_FILES = f"WITH {_VALIDATED} FROM validated"

CURATE_NSL_FLOWS = f"""
WITH {_VALIDATED}
SELECT file_id, line_no, flow_id, clean_label AS label, binary_label, family AS attack_family,
       nullif(f[2], '') AS protocol_type, nullif(f[3], '') AS service, nullif(f[4], '') AS flag,
       nullif(f[1], '') AS duration, nullif(f[5], '') AS src_bytes, nullif(f[6], '') AS dst_bytes,
       dataset_id, 'v1' AS dataset_version
FROM curated WHERE nsl"""

CURATE_UNSW_FLOWS = f"""
WITH {_VALIDATED}
SELECT file_id, line_no, flow_id, nullif(f[1], '') AS id, nullif(f[2], '') AS dur, nullif(f[3], '') AS proto,
       nullif(f[4], '') AS service, nullif(f[5], '') AS state, nullif(f[8], '') AS sbytes, nullif(f[9], '') AS dbytes,
       nullif(f[44], '') AS attack_cat, raw_label AS label, binary_label,
       if(raw_label = '0', 'Normal', trim(attack_cat, ' ')) AS attack_family, dataset_id, 'v1' AS dataset_version
FROM curated WHERE NOT nsl"""

NSL_LABEL_COUNTS = f"SELECT binary_label, count(*) AS n_flows FROM ({CURATE_NSL_FLOWS}) GROUP BY binary_label"

UNSW_CATEGORY_COUNTS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, attack_cat NULLS LAST) AS place, attack_cat, count(*) AS n_flows
FROM ({CURATE_UNSW_FLOWS}) GROUP BY attack_cat"""

CAST_NSL_FEATURES = f"""
WITH {VALIDATED_LINES}
SELECT file_id, line_no, nullif(f[2], '') AS protocol_type, nullif(f[3], '') AS service, nullif(f[4], '') AS flag,
       list_select(f, {[NSL.fields.index(name) + 1 for name in NSL.numeric]})::DOUBLE[] AS numbers,
       if(clean_label = 'normal', 0, 1) AS y
FROM lines WHERE nsl AND len(f) IN (42, 43) AND raw_label <> '' AND no_number IS NULL"""

_TYPED_FEATURES = ", ".join(
    f'''nullif(f[{position}], ''){"::DOUBLE" if name in NSL.numeric else ""} AS "{name}"'''
    for position, name in enumerate(FEATURES, start=1)
)

BUILD_LABELLED_FLOWS = f"""
WITH {VALIDATED_LINES}
SELECT row_number() OVER (ORDER BY landed_at, file_id, line_no) - 1 AS row_id, split, {_TYPED_FEATURES},
       clean_label AS label, try_cast(f[43] AS INT) AS difficulty
FROM lines WHERE nsl AND len(f) IN (42, 43) AND raw_label <> '' AND no_number IS NULL"""
