"""DuckDB SQL queries for the final results of the message streaming jobs."""

from flowsift.plans.shared_sql import VALIDATED_MESSAGES, PARSED_MESSAGES

STREAM_REPLAY_INGEST = f"""
WITH {PARSED_MESSAGES}
SELECT message_id, arrived_at, if(error_type IS NULL, 'raw', 'quarantine') AS destination, error_type,
       sha256(body) AS body_sha256
FROM (SELECT *, CASE WHEN NOT is_object THEN 'bad_json' WHEN coalesce(json ->> '$.flow_id', '') = '' THEN 'no_flow_id'
                     WHEN NOT has_record THEN 'no_record' END AS error_type FROM opened)"""

STREAM_QUARANTINE_RATES = f"""
WITH {VALIDATED_MESSAGES}
SELECT hour_start, outcome, count(*) AS n_messages, count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM (SELECT date_trunc('hour', arrived_at) AS hour_start, outcome FROM messages) GROUP BY hour_start, outcome"""
