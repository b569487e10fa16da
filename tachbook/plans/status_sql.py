"""DuckDB SQL equivalents of the status jobs."""

from tachbook.plans.common_sql import REGISTER_CTE
from tachbook.plans.reconciliation_sql import ORPHAN_KEY_MATCHES

RECENT_HOURS = """
SELECT aircraft_id, sum(flight_duration_hours) AS recent_flight_hours
FROM flights GROUP BY aircraft_id"""

UPDATED_AIRCRAFT_STATUS = f"""
SELECT aircraft_id, model,
       initial_total_flight_hours + coalesce(recent_flight_hours, 0) AS updated_total_flight_hours
FROM aircraft LEFT JOIN ({RECENT_HOURS}) USING (aircraft_id)"""

STAGE_ROW_COUNTS = f"""
SELECT 'aircraft' AS stage, count(*) AS row_count FROM aircraft
UNION ALL SELECT 'flights', count(*) FROM flights
UNION ALL SELECT 'status', count(*) FROM ({UPDATED_AIRCRAFT_STATUS})"""

STATUS_PREVIEW = f"""
SELECT * FROM ({UPDATED_AIRCRAFT_STATUS}) ORDER BY ALL NULLS LAST LIMIT 10"""

STATUS_PUBLISH_QUARANTINE = f"""
SELECT if(aircraft_id IS NULL, 'quarantined', 'published') AS destination, *
FROM ({UPDATED_AIRCRAFT_STATUS})"""

VALIDATED_AIRCRAFT_STATUS = f"""
WITH {REGISTER_CTE},
counted AS (
    SELECT aircraft_id, flight_duration_hours AS hours FROM flights
    WHERE flight_id IS NOT NULL AND aircraft_id IS NOT NULL AND hours > 0 AND hours <= 24
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY hours DESC, aircraft_id) = 1)
SELECT aircraft_id, model, coalesce(kept, 0) AS counted_flights,
       coalesce(logged, 0) - counted_flights AS rejected_rows,
       initial + coalesce(flown, 0) AS updated_total_flight_hours
FROM register
LEFT JOIN (SELECT aircraft_id, count(*) AS kept, sum(hours) AS flown FROM counted GROUP BY ALL)
    USING (aircraft_id)
LEFT JOIN (SELECT aircraft_id, count(*) AS logged FROM flights GROUP BY ALL) USING (aircraft_id)"""

RECOVERED_AIRCRAFT_STATUS = f"""
WITH {REGISTER_CTE},
matched AS (SELECT * FROM ({ORPHAN_KEY_MATCHES}) WHERE candidates = 1),
credited AS (
    SELECT coalesce(suggested_id, aircraft_id) AS aircraft_id, orphan_id, flight_duration_hours AS hours
    FROM flights LEFT JOIN matched ON aircraft_id = orphan_id WHERE hours > 0 AND hours <= 24)
SELECT aircraft_id, model, count(DISTINCT orphan_id) AS recovered_ids, count(orphan_id) AS recovered_flights,
       round(coalesce(sum(hours) FILTER (orphan_id IS NOT NULL), 0), 6) AS recovered_hours,
       round(initial + coalesce(sum(hours), 0), 6) AS total_hours
FROM register LEFT JOIN credited USING (aircraft_id) GROUP BY aircraft_id, model, initial"""
