"""DuckDB reference queries for the reconciliation reports."""

from tachbook.plans.common_sql import (
    AIRCRAFT_RECORDS_CTE,
    DATED_FLIGHTS_CTE,
    REGISTER_CTE,
)

_NORMALIZED_ID_EXPR = "upper(regexp_replace(aircraft_id, '[^A-Za-z0-9]', '', 'g'))"

SNAPSHOT_RECONCILIATION = f"""
WITH {REGISTER_CTE}, {AIRCRAFT_RECORDS_CTE},
exported AS (
    SELECT aircraft_id, min(model) AS model,
           max(initial_total_flight_hours) FILTER (isfinite(initial_total_flight_hours)) AS initial
    FROM aircraft_records WHERE aircraft_id IS NOT NULL GROUP BY aircraft_id),
compared AS (
    SELECT coalesce(s.aircraft_id, e.aircraft_id) AS aircraft_id,
           s.model IS DISTINCT FROM e.model AS by_model,
           (s.initial IS NULL) <> (e.initial IS NULL) OR abs(s.initial - e.initial) > 0.001 AS by_hours,
           CASE WHEN e.aircraft_id IS NULL THEN 'only_stored'
                WHEN s.aircraft_id IS NULL THEN 'only_export'
                WHEN by_model AND by_hours THEN 'model_and_hours'
                WHEN by_model THEN 'model' WHEN by_hours THEN 'hours' END AS difference,
           s.model AS stored_model, e.model AS export_model,
           s.initial AS stored_hours, e.initial AS export_hours
    FROM register s FULL JOIN exported e ON s.aircraft_id = e.aircraft_id)
SELECT * EXCLUDE (by_model, by_hours) FROM compared WHERE difference IS NOT NULL"""

SNAPSHOT_KEY_CONFLICTS = f"""
SELECT plain_id, count(*) AS snapshot_rows, count(DISTINCT aircraft_id) AS spellings,
       count(DISTINCT model) AS models, min(hours) AS least_hours, max(hours) AS greatest_hours,
       models > 1 OR coalesce(least_hours <> greatest_hours, false) AS conflicting
FROM (SELECT *, {_NORMALIZED_ID_EXPR} AS plain_id,
             if(isfinite(initial_total_flight_hours), initial_total_flight_hours, NULL) AS hours
      FROM aircraft)
WHERE plain_id <> '' GROUP BY plain_id HAVING snapshot_rows > 1"""

HOURS_RECONCILIATION = """
WITH listed AS (SELECT aircraft_id, count(initial_total_flight_hours) AS n FROM aircraft GROUP BY ALL),
fated AS (
    SELECT n, if(isfinite(flight_duration_hours), flight_duration_hours, NULL) AS hours,
           CASE WHEN aircraft_id IS NULL THEN 'no_aircraft_id' WHEN n IS NULL THEN 'unknown_aircraft'
                WHEN n = 0 THEN 'null_initial_hours' WHEN n = 1 THEN 'credited_once'
                ELSE 'credited_repeatedly' END AS fate
    FROM flights LEFT JOIN listed USING (aircraft_id))
SELECT fate, count(*) AS flight_rows, round(coalesce(fsum(hours), 0), 6) AS logged_hours,
       round(coalesce(fsum(hours * n), 0), 6) AS credited_hours
FROM fated GROUP BY fate"""

ORPHAN_FLIGHT_KEYS = f"""
WITH {DATED_FLIGHTS_CTE}
SELECT aircraft_id, count(*) AS flight_rows,
       round(coalesce(sum(hours) FILTER (isfinite(hours)), 0), 6) AS lost_hours,
       min(flown_on) AS first_flown_on, max(flown_on) AS last_flown_on
FROM dated ANTI JOIN aircraft USING (aircraft_id) GROUP BY aircraft_id"""

ORPHAN_KEY_MATCHES = f"""
WITH orphans AS (
    SELECT DISTINCT aircraft_id, {_NORMALIZED_ID_EXPR} AS plain
    FROM flights ANTI JOIN aircraft USING (aircraft_id)),
known AS (SELECT DISTINCT aircraft_id, {_NORMALIZED_ID_EXPR} AS plain FROM aircraft)
SELECT o.aircraft_id AS orphan_id,
       first(k.aircraft_id ORDER BY o.plain <> k.plain, k.aircraft_id) AS suggested_id,
       min(levenshtein(o.plain, k.plain))::INT AS edits, count(*) AS candidates
FROM orphans o JOIN known k ON levenshtein(o.plain, k.plain) <= 1
WHERE o.plain <> '' AND k.plain <> '' GROUP BY o.aircraft_id"""

_TEXT_PROFILE_TEMPLATE = """
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
       max(length({column}))::INT AS max_length, NULL::BIGINT AS non_finite_count,
       NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
FROM {table}"""

_NUMERIC_PROFILE_TEMPLATE = """
SELECT '{table}', '{column}', count(*), count(*) - count({column}), count(DISTINCT {column}), NULL,
       count(*) FILTER (NOT isfinite({column})),
       min({column}) FILTER (isfinite({column})), max({column}) FILTER (isfinite({column}))
FROM {table}"""

INPUT_COLUMN_PROFILE = "\nUNION ALL".join(
    [
        _TEXT_PROFILE_TEMPLATE.format(table="aircraft", column="aircraft_id"),
        _TEXT_PROFILE_TEMPLATE.format(table="aircraft", column="model"),
        _NUMERIC_PROFILE_TEMPLATE.format(
            table="aircraft", column="initial_total_flight_hours"
        ),
        _TEXT_PROFILE_TEMPLATE.format(table="flights", column="flight_id"),
        _TEXT_PROFILE_TEMPLATE.format(table="flights", column="aircraft_id"),
        _TEXT_PROFILE_TEMPLATE.format(table="flights", column="flight_date"),
        _NUMERIC_PROFILE_TEMPLATE.format(
            table="flights", column="flight_duration_hours"
        ),
    ]
)
