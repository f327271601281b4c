"""DuckDB SQL reference queries for the message jobs."""

from flowsift.plans.shared_sql import VALIDATED_MESSAGES

RECORD_CONTRACT_CHECK = f"""
WITH {VALIDATED_MESSAGES}
SELECT message_id, outcome, if(outcome = 'wrong_fields', missing, []) AS missing_fields,
       if(outcome = 'wrong_fields', extra, []) AS extra_fields, if(outcome = 'bad_number', bad, []) AS bad_fields
FROM messages"""

MERGE_REPLAY_FLOWS = f"""
WITH {VALIDATED_MESSAGES},
valid AS (
    SELECT *, json ->> '$.flow_id' AS flow_id FROM messages
    WHERE outcome = 'ok' AND json_type(json, '$.flow_id') = 'VARCHAR' AND flow_id <> '')
SELECT flow_id, message_id, arrived_at AS first_seen, max(arrived_at) OVER flow AS last_seen,
       count(*) OVER flow AS n_messages, json ->> '$.record.service' AS service,
       (json ->> '$.record.src_bytes')::DOUBLE AS src_bytes, (json ->> '$.record.dst_bytes')::DOUBLE AS dst_bytes,
       (json ->> '$.record.urgent')::DOUBLE AS urgent
FROM valid WINDOW flow AS (PARTITION BY flow_id)
QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY arrived_at, message_id) = 1"""
