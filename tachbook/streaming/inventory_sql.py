"""DuckDB SQL for the final contents of the streaming views of the object store."""

from tachbook.plans.common_sql import ARCHIVED_EVENTS_CTE, FINALIZED_EVENT_TYPE

HOURLY_DISPOSITION_STREAM = f"""
WITH {ARCHIVED_EVENTS_CTE}
SELECT date_trunc('hour', event_time) AS hour_start,
       if(is_routed, disposition, 'not_routed') AS disposition,
       count(*) AS event_count, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes
FROM archived WHERE event_time IS NOT NULL GROUP BY 1, 2"""

LIVE_OBJECTS_STREAM = f"""
WITH {ARCHIVED_EVENTS_CTE},
newest AS (
    SELECT bucket, object_name, generation, max(size_bytes) AS size_bytes, max(event_time) AS written_at
    FROM archived
    WHERE type = {FINALIZED_EVENT_TYPE} AND bucket IS NOT NULL AND object_name <> '' AND generation IS NOT NULL
    GROUP BY bucket, object_name, generation
    QUALIFY generation = max(generation) OVER (PARTITION BY bucket, object_name))
SELECT * FROM newest
ANTI JOIN (SELECT * FROM archived WHERE type LIKE '%.deleted' OR type LIKE '%.archived')
    USING (bucket, object_name, generation)"""
