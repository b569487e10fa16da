"""DuckDB SQL for the final results of the flight streams."""

from tachbook.plans.common_sql import FLIGHT_RECORDS_CTE, REGISTER_CTE

FLIGHT_INGEST_STREAM = f"""
WITH {FLIGHT_RECORDS_CTE}
SELECT DISTINCT flight_id, aircraft_id, flight_date, flight_duration_hours
FROM flight_records WHERE flight_id IS NOT NULL AND aircraft_id IS NOT NULL"""

RUNNING_STATUS_STREAM = """
WITH flown AS (
    SELECT aircraft_id, count(*) AS seen, sum(flight_duration_hours) AS hours FROM flights GROUP BY ALL)
SELECT aircraft_id, model, coalesce(seen, 0) AS flights_seen,
       initial_total_flight_hours + coalesce(hours, 0) AS updated_total_flight_hours
FROM aircraft LEFT JOIN flown USING (aircraft_id) WHERE aircraft_id IS NOT NULL"""

HOURS_MILESTONE_STREAM = f"""
WITH {REGISTER_CTE},
totals AS (
    SELECT aircraft_id, model, initial, round(initial + sum(flight_duration_hours), 6) AS total
    FROM register JOIN flights USING (aircraft_id)
    WHERE flight_duration_hours > 0 AND flight_duration_hours <= 24
    GROUP BY aircraft_id, model, initial),
reached AS (
    SELECT *, unnest(generate_series(1000, floor(total)::BIGINT, 1000)) AS milestone_hours FROM totals)
SELECT aircraft_id, milestone_hours, model FROM reached WHERE milestone_hours > round(initial, 6)"""
