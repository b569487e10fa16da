"""DuckDB reference queries for the job run and storage usage reports."""

from tachbook.plans.common_sql import ARCHIVED_EVENTS_CTE, FINALIZED_EVENT_TYPE

TABLE_FRESHNESS = f"""
WITH {ARCHIVED_EVENTS_CTE},
done AS (
    SELECT *, lag(event_time) OVER (PARTITION BY table_name ORDER BY event_time) AS previous
    FROM (SELECT DISTINCT id, table_name, event_time FROM archived
          WHERE is_routed AND is_marker AND event_time IS NOT NULL))
SELECT table_name, count(*) AS completions, max(event_time) AS last_completed_at,
       max(date_diff('microsecond', previous, event_time)) / 1e6 AS longest_gap_seconds,
       max(event_time) + INTERVAL 168 HOURS < (SELECT max(event_time) FROM archived) AS stale
FROM done GROUP BY table_name"""

UPLOAD_TO_MARKER_LATENCY = f"""
WITH {ARCHIVED_EVENTS_CTE},
steps AS (SELECT DISTINCT * FROM archived WHERE is_routed AND event_time IS NOT NULL),
markers AS (SELECT * FROM steps WHERE is_marker)
SELECT u.id AS upload_id, u.table_name, u.event_time AS uploaded_at,
       m.id AS marker_id, m.event_time AS completed_at,
       date_diff('microsecond', u.event_time, m.event_time) / 1e6 AS wait_seconds
FROM steps u LEFT JOIN markers m ON m.table_name = u.table_name AND m.event_time >= u.event_time
WHERE u.is_upload
QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY m.event_time, m.id) = 1"""

ABANDONED_STAGING_RUNS = f"""
WITH {ARCHIVED_EVENTS_CTE},
written AS (
    SELECT bucket, object_name, generation, table_name,
           max(size_bytes) AS bytes, max(event_time) AS written_at
    FROM archived
    WHERE type = {FINALIZED_EVENT_TYPE} AND bucket IS NOT NULL AND generation IS NOT NULL
      AND regexp_matches(object_name, '^staging/[^/]+/[^/]+/')
    GROUP BY ALL)
SELECT bucket, table_name, split_part(object_name, '/', 3) AS run_name, count(*) AS object_count,
       coalesce(sum(bytes), 0)::BIGINT AS size_bytes, max(written_at) AS last_written_at
FROM written ANTI JOIN (SELECT * FROM archived WHERE type LIKE '%.deleted')
    USING (bucket, object_name, generation)
GROUP BY ALL
HAVING max(written_at) + INTERVAL 24 HOURS < (SELECT max(event_time) FROM archived)"""

_LIFETIMES_CTE = f"""{ARCHIVED_EVENTS_CTE},
seen AS (
    SELECT bucket, object_name, generation, table_name,
           coalesce(max(size_bytes) FILTER (type = {FINALIZED_EVENT_TYPE}), 0) AS bytes,
           min(event_time) FILTER (type = {FINALIZED_EVENT_TYPE}) AS written_at,
           min(event_time) FILTER (type LIKE '%.archived' OR type LIKE '%.deleted') AS retired,
           min(event_time) FILTER (type LIKE '%.deleted') AS deleted
    FROM archived WHERE bucket IS NOT NULL AND object_name IS NOT NULL AND generation IS NOT NULL
    GROUP BY ALL),
lifetimes AS (
    SELECT *, if(retired < written_at, written_at, retired) AS retired_at,
           if(deleted < written_at, written_at, deleted) AS deleted_at,
           coalesce(nullif(regexp_extract(object_name, '^(raw_data|staging|processed)/', 1), ''), 'other')
               AS area
    FROM seen WHERE written_at IS NOT NULL)"""

TABLE_RUN_HISTORY = f"""
WITH {_LIFETIMES_CTE},
runs AS (
    SELECT bucket, table_name, split_part(object_name, '/', 3) AS run_name, min(written_at) AS started_at,
           max(if(deleted_at < written_at + INTERVAL 30 DAYS, deleted_at, written_at)) AS ended_at,
           count(*) AS staged_files, sum(bytes)::BIGINT AS staged_bytes,
           CASE WHEN count(deleted_at) < count(*) THEN 'pending'
                WHEN max(deleted_at - written_at) >= INTERVAL 30 DAYS THEN 'expired' ELSE 'own' END AS cleanup
    FROM lifetimes WHERE regexp_matches(object_name, '^staging/[^/]+/[^/]+/') GROUP BY ALL)
SELECT r.*, e.run_name AS previous_run,
       date_diff('microsecond', e.ended_at, r.started_at) / 1e6 AS idle_seconds,
       coalesce(e.ended_at > r.started_at, false) AS overlapping
FROM runs r LEFT JOIN runs e ON e.bucket = r.bucket AND e.table_name = r.table_name
                            AND (e.started_at, e.run_name) < (r.started_at, r.run_name)
QUALIFY row_number() OVER (PARTITION BY r.bucket, r.table_name, r.run_name
                           ORDER BY e.ended_at DESC, e.run_name DESC) = 1"""

DAILY_STORAGE_FOOTPRINT = f"""
WITH {_LIFETIMES_CTE},
days AS (
    SELECT DISTINCT bucket, area, unnest([written_at, retired_at, deleted_at])::DATE AS day FROM lifetimes),
states AS (
    SELECT *, CASE WHEN written_at::DATE > day OR deleted_at::DATE <= day THEN 'absent'
                   WHEN retired_at::DATE <= day THEN 'archived' ELSE 'live' END AS state
    FROM days JOIN lifetimes USING (bucket, area) WHERE day IS NOT NULL)
SELECT bucket, area, day,
       sum(if(written_at::DATE = day, bytes, 0))::BIGINT AS written_bytes,
       sum(if(deleted_at::DATE = day, bytes, 0))::BIGINT AS deleted_bytes,
       sum(if(state = 'live', bytes, 0))::BIGINT AS live_bytes,
       sum(if(state = 'archived', bytes, 0))::BIGINT AS archived_bytes
FROM states GROUP BY ALL"""

RETENTION_AUDIT = f"""
WITH {_LIFETIMES_CTE},
kept AS (
    SELECT *, written_at + INTERVAL 31 DAYS < (SELECT max(event_time) FROM archived) AS overdue,
           written_at + INTERVAL 23 DAYS <= (SELECT max(event_time) FROM archived) AS due_soon
    FROM lifetimes WHERE deleted_at IS NULL)
SELECT bucket, area, count(*) AS stored_versions, sum(bytes)::BIGINT AS stored_bytes,
       count(*) FILTER (overdue) AS overdue_versions, sum(if(overdue, bytes, 0))::BIGINT AS overdue_bytes,
       count(*) FILTER (retired_at IS NULL AND due_soon AND NOT overdue) AS expiring_live_versions,
       min(written_at) AS oldest_written_at
FROM kept GROUP BY ALL"""
