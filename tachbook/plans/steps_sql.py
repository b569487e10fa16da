"""DuckDB SQL equivalents of the individual pipeline steps."""

from tachbook.plans.common_sql import (
    AIRCRAFT_RECORDS_CTE,
    ARCHIVED_EVENTS_CTE,
    FLIGHT_RECORDS_CTE,
    MESSAGE_EXPR,
)
from tachbook.plans.status_sql import RECENT_HOURS

SNAPSHOT_WITH_RECENT_HOURS = f"""
SELECT * FROM aircraft LEFT JOIN ({RECENT_HOURS}) USING (aircraft_id)"""

CREDITED_HOURS = f"""
SELECT aircraft_id, recent_flight_hours, coalesce(recent_flight_hours, 0) AS recent_hours_cleaned
FROM ({SNAPSHOT_WITH_RECENT_HOURS})"""

TOTAL_HOURS_BREAKDOWN = f"""
SELECT aircraft_id, initial_total_flight_hours, recent_flight_hours,
       initial_total_flight_hours + coalesce(recent_flight_hours, 0) AS updated_total_flight_hours
FROM ({SNAPSHOT_WITH_RECENT_HOURS})"""

PROJECTED_STATUS = f"""
SELECT aircraft_id, model,
       initial_total_flight_hours + coalesce(recent_flight_hours, 0) AS updated_total_flight_hours
FROM ({SNAPSHOT_WITH_RECENT_HOURS})"""

FIRST_STATUS_ROWS = f"""
SELECT * FROM ({PROJECTED_STATUS}) ORDER BY ALL NULLS LAST LIMIT 10"""

STATUS_OF_RECORDS = """
SELECT aircraft_id, model,
       initial_total_flight_hours + coalesce(hours, 0) AS updated_total_flight_hours
FROM aircraft_records
LEFT JOIN (SELECT aircraft_id, sum(flight_duration_hours) AS hours FROM flight_records GROUP BY ALL)
    USING (aircraft_id)"""

CHECKED_UPLOAD_STATUS = (
    f"WITH {AIRCRAFT_RECORDS_CTE}, {FLIGHT_RECORDS_CTE} {STATUS_OF_RECORDS}"
)

ROUTED_EVENTS = f"""
WITH {ARCHIVED_EVENTS_CTE} SELECT id, type, bucket, object_name FROM archived WHERE is_routed"""

NAMED_EVENTS = f"""
WITH {ARCHIVED_EVENTS_CTE} SELECT id, bucket, object_name FROM archived WHERE object_name <> ''"""

MARKER_EVENTS = f"""
WITH {ARCHIVED_EVENTS_CTE} SELECT id, bucket, object_name FROM archived WHERE is_marker"""

MARKER_TABLES = f"""
WITH {ARCHIVED_EVENTS_CTE} SELECT id, table_name FROM archived WHERE is_marker"""

MESSAGE_TEXTS = f"""
WITH {ARCHIVED_EVENTS_CTE} SELECT id, {MESSAGE_EXPR} AS message FROM archived WHERE is_routed AND is_marker"""

MESSAGE_PAYLOADS = f"""
SELECT id, hex(encode(message)) AS value_hex FROM ({MESSAGE_TEXTS})"""

OBJECT_ADDRESSES = f"""
SELECT id, 'gs://' || bucket || '/' || object_name AS object_uri FROM ({NAMED_EVENTS})"""

NAME_DISPOSITIONS = f"""
WITH {ARCHIVED_EVENTS_CTE} SELECT id, disposition FROM archived"""
