"""DuckDB SQL for the final contents of the event archive."""

from tachbook.plans.common_sql import DELIVERED_EVENTS_CTE

EVENT_ARCHIVE_STREAM = f"""
WITH {DELIVERED_EVENTS_CTE}
SELECT delivery_id, received_at::DATE AS received_on, id, type, event_time,
       bucket, object_name, generation, size_bytes
FROM delivered WHERE readable"""
