"""DuckDB SQL for the final results of the job run monitoring streams."""

from tachbook.plans.common_sql import ARCHIVED_EVENTS_CTE

_STEPS_CTE = f"""{ARCHIVED_EVENTS_CTE},
steps AS (SELECT DISTINCT * FROM archived WHERE is_routed AND event_time IS NOT NULL)"""

RUN_SESSIONS_STREAM = f"""
WITH {_STEPS_CTE},
flagged AS (
    SELECT *, event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTES AS opens
    FROM steps WHERE regexp_matches(object_name, '^(raw_data|staging|processed)/[^/]+/')
    WINDOW in_order AS (PARTITION BY table_name ORDER BY event_time)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY table_name ORDER BY event_time) AS session_no
    FROM flagged)
SELECT table_name, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count,
       count(*) FILTER (is_upload) AS upload_count, count(*) FILTER (is_marker) AS marker_count
FROM numbered GROUP BY table_name, session_no"""

OVERDUE_UPLOAD_STREAM = f"""
WITH {_STEPS_CTE},
uploads AS (
    SELECT id AS upload_id, table_name, event_time AS uploaded_at,
           event_time + INTERVAL 6 HOURS AS deadline
    FROM steps WHERE is_upload)
SELECT * FROM uploads
WHERE deadline < (SELECT max(event_time) FROM archived)
  AND NOT EXISTS (SELECT 1 FROM steps WHERE is_marker AND steps.table_name = uploads.table_name
                                        AND event_time BETWEEN uploaded_at AND deadline)"""
