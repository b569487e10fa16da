"""DuckDB reference queries for the merge jobs."""

from tachbook.plans.common_sql import (
    AIRCRAFT_FILE_RECORDS_CTE,
    DATED_FLIGHTS_CTE,
    FLIGHT_RECORDS_CTE,
    REGISTER_CTE,
)

_LATEST_RECORDS_CTE = f"""{FLIGHT_RECORDS_CTE},
winners AS (
    SELECT flight_id, aircraft_id, flight_date, flight_duration_hours, file_name AS source_file
    FROM flight_records
    WHERE flight_id IS NOT NULL AND aircraft_id IS NOT NULL AND isfinite(flight_duration_hours)
    QUALIFY row_number() OVER (
        PARTITION BY flight_id ORDER BY uploaded_at DESC, file_name DESC, line_no DESC) = 1)"""

FLIGHT_LOG_UPSERT = f"""
WITH {_LATEST_RECORDS_CTE}
SELECT * FROM winners
UNION ALL SELECT *, NULL FROM flights ANTI JOIN winners USING (flight_id)"""

STATUS_RESTATEMENT = f"""
WITH {_LATEST_RECORDS_CTE},
postings AS (
    SELECT aircraft_id, flight_duration_hours AS hours, false AS added
    FROM flights SEMI JOIN winners USING (flight_id)
    UNION ALL
    SELECT aircraft_id, flight_duration_hours, true FROM winners SEMI JOIN flights USING (flight_id))
SELECT aircraft_id, count(*) FILTER (NOT added) AS withdrawn_rows,
       round(coalesce(sum(hours) FILTER (NOT added AND isfinite(hours)), 0), 6) AS withdrawn_hours,
       count(*) FILTER (added) AS added_rows,
       round(coalesce(sum(hours) FILTER (added), 0), 6) AS added_hours,
       round(added_hours - withdrawn_hours, 6) AS net_hours
FROM postings WHERE aircraft_id IS NOT NULL GROUP BY aircraft_id"""

STATUS_INCREMENTAL_MERGE = f"""
WITH {FLIGHT_RECORDS_CTE},
flown AS (
    SELECT aircraft_id, sum(flight_duration_hours) AS hours, count(DISTINCT file_name) AS files
    FROM flight_records GROUP BY ALL)
SELECT aircraft_id, model,
       initial_total_flight_hours + coalesce(hours, 0) AS updated_total_flight_hours,
       coalesce(files, 0) AS files_applied
FROM aircraft LEFT JOIN flown USING (aircraft_id) WHERE aircraft_id IS NOT NULL"""

AIRCRAFT_REGISTER_HISTORY = f"""
WITH {REGISTER_CTE}, {AIRCRAFT_FILE_RECORDS_CTE},
states AS (
    SELECT aircraft_id, NULL::TIMESTAMP AS valid_from, model, initial FROM register
    UNION ALL
    SELECT aircraft_id, uploaded_at, min(model), max(initial_total_flight_hours) FROM aircraft_records
    WHERE aircraft_id IS NOT NULL AND isfinite(initial_total_flight_hours) GROUP BY ALL),
changes AS (
    SELECT * FROM states WINDOW in_time AS (PARTITION BY aircraft_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR model IS DISTINCT FROM lag(model) OVER in_time
         OR initial IS DISTINCT FROM lag(initial) OVER in_time)
SELECT aircraft_id, (row_number() OVER in_time)::INT AS version_no, model,
       initial AS initial_total_flight_hours, valid_from, lead(valid_from) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY aircraft_id ORDER BY valid_from NULLS FIRST)"""

FLIGHT_LOG_PERIOD_CLOSE = f"""
WITH {REGISTER_CTE}, {DATED_FLIGHTS_CTE},
marked AS (
    SELECT *, coalesce(flown_on <= '2024-03-31' AND isfinite(hours) AND initial IS NOT NULL, false) AS closed
    FROM dated JOIN register USING (aircraft_id)),
counted AS (
    SELECT aircraft_id, sum(hours) FILTER (closed) AS hours,
           count(*) FILTER (closed) AS archived, count(*) FILTER (NOT closed) AS remaining
    FROM marked GROUP BY ALL)
SELECT aircraft_id, model,
       initial_total_flight_hours + if(isfinite(initial_total_flight_hours), coalesce(hours, 0), 0)
           AS initial_total_flight_hours,
       coalesce(archived, 0) AS archived_flights, coalesce(remaining, 0) AS open_flights
FROM aircraft LEFT JOIN counted USING (aircraft_id)"""
