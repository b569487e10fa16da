"""DuckDB reference queries for the notifier's batch jobs."""

from tachbook.plans.common_sql import (
    ARCHIVED_EVENTS_CTE,
    DELIVERED_EVENTS_CTE,
    FINALIZED_EVENT_TYPE,
    MESSAGE_EXPR,
)

NOTIFICATION_REPLAY = f"""
WITH {ARCHIVED_EVENTS_CTE}
SELECT id, event_time, table_name, hex(encode({MESSAGE_EXPR})) AS value_hex
FROM archived WHERE is_routed AND is_marker"""

EVENT_DEAD_LETTERS = f"""
WITH {DELIVERED_EVENTS_CTE}
SELECT delivery_id, received_at,
       CASE WHEN coalesce(body, '') = '' THEN 'empty_body' WHEN NOT readable THEN 'malformed'
            WHEN coalesce(type, '') = '' THEN 'missing_type'
            WHEN json_type(event, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'missing_data'
            WHEN coalesce(bucket, '') = '' THEN 'missing_bucket'
            WHEN coalesce(object_name, '') = '' THEN 'missing_name' END AS reason,
       body
FROM delivered WHERE reason IS NOT NULL"""

EVENT_AUDIT_LOG = f"""
WITH {ARCHIVED_EVENTS_CTE}
SELECT id, disposition, 'gs://' || bucket || '/' || nullif(object_name, '') AS object_uri,
       if(is_marker, table_name, NULL) AS table_name
FROM archived WHERE is_routed"""

MISSED_MARKERS = rf"""
WITH {ARCHIVED_EVENTS_CTE},
folded AS (
    SELECT *, lower(regexp_replace(object_name, '[^\x00-\x7F]', '?', 'g')) AS lower_name FROM archived)
SELECT DISTINCT id, bucket, object_name,
       CASE WHEN is_marker THEN 'wrong_bucket'
            WHEN regexp_full_match(lower_name, 'processed/[^/]+/_success\n?') THEN 'wrong_case'
            WHEN regexp_matches(object_name, '^processed/[^/]+/_SUCCESS') THEN 'trailing_text'
            ELSE 'wrong_path' END AS reason
FROM folded
WHERE type = {FINALIZED_EVENT_TYPE} AND contains(lower_name, '_success') AND NOT (is_routed AND is_marker)"""

DELIVERY_HEALTH = f"""
WITH {DELIVERED_EVENTS_CTE},
ordered AS (
    SELECT *, id IS NOT NULL
              AND row_number() OVER (PARTITION BY id ORDER BY received_at, delivery_id) > 1 AS again,
           date_diff('microsecond', event_time, received_at) / 1e6 AS delay
    FROM delivered)
SELECT received_at::DATE AS received_on, count(*) AS deliveries,
       count(*) FILTER (NOT readable) AS unreadable, count(*) FILTER (again) AS redeliveries,
       count(*) FILTER (NOT again AND delay > 600) AS late_deliveries,
       max(delay) FILTER (NOT again) AS max_lag_seconds
FROM ordered GROUP BY received_on"""

DEAD_LETTER_RECOVERY = rf"""
WITH {DELIVERED_EVENTS_CTE},
closed AS (
    SELECT delivery_id, received_at,
           regexp_extract(body, '(?s)^.*"\s*:\s*"(?:[^"\\]|\\.)*"')
               || repeat('}}', unnest([1, 2, 3])) AS body
    FROM delivered WHERE NOT readable),
reread AS (WITH event_deliveries AS (SELECT * FROM closed), {DELIVERED_EVENTS_CTE} SELECT * FROM delivered)
SELECT delivery_id, received_at, id, table_name,
       EXISTS (SELECT 1 FROM delivered d WHERE d.is_routed AND d.is_marker
                 AND d.id = reread.id AND d.table_name = reread.table_name) AS already_announced,
       body
FROM reread WHERE is_routed AND is_marker"""
