"""DuckDB reference queries for the maintenance reports."""

from tachbook.plans.common_sql import REGISTER_CTE, USABLE_FLIGHTS_CTE

_PLANNED_CHECKS_CTE = f"""{REGISTER_CTE}, {USABLE_FLIGHTS_CTE},
planned AS (
    SELECT aircraft_id, model, check_type, interval_hours
    FROM register JOIN check_intervals USING (model))"""

CHECKS_DUE = f"""
WITH {_PLANNED_CHECKS_CTE},
last_checks AS (
    SELECT aircraft_id, check_type, interval_hours,
           max(done_on) FILTER (done_on <= DATE '2024-06-30') AS last_done_on
    FROM planned LEFT JOIN maintenance_checks USING (aircraft_id, check_type) GROUP BY ALL),
flown AS (
    SELECT aircraft_id, check_type, interval_hours, last_done_on,
           coalesce(sum(hours) FILTER (flown_on <= DATE '2024-06-30'
                                       AND coalesce(flown_on > last_done_on, true)), 0) AS since
    FROM last_checks LEFT JOIN usable USING (aircraft_id) GROUP BY ALL)
SELECT aircraft_id, check_type, last_done_on, round(since, 6) AS hours_since,
       round(interval_hours - since, 6) + 0.0 AS hours_left, hours_left < 0 AS overdue
FROM flown"""

_CONSECUTIVE_CHECKS_CTE = f"""{_PLANNED_CHECKS_CTE},
pairs AS (
    SELECT *, lag(done_on) OVER (PARTITION BY aircraft_id, check_type ORDER BY done_on)
                  AS previous_done_on
    FROM (SELECT DISTINCT aircraft_id, model, check_type, done_on, interval_hours
          FROM planned JOIN maintenance_checks USING (aircraft_id, check_type)
          WHERE done_on IS NOT NULL))"""

CHECK_OVERRUNS = f"""
WITH {_CONSECUTIVE_CHECKS_CTE}
SELECT aircraft_id, check_type, previous_done_on, done_on,
       round(sum(hours), 6) AS hours_between, interval_hours
FROM pairs JOIN usable USING (aircraft_id)
WHERE flown_on > previous_done_on AND flown_on <= done_on
GROUP BY ALL HAVING hours_between > interval_hours"""

CHECK_INTERVAL_USAGE = f"""
WITH {_CONSECUTIVE_CHECKS_CTE},
stretches AS (
    SELECT p.*, round(coalesce(sum(hours), 0), 6) AS flown
    FROM pairs p LEFT JOIN usable u
        ON u.aircraft_id = p.aircraft_id AND flown_on > previous_done_on AND flown_on <= done_on
    WHERE previous_done_on IS NOT NULL GROUP BY ALL)
SELECT model, check_type, interval_hours, count(*) AS checks,
       count(*) FILTER (flown < interval_hours * 0.8) AS early_checks,
       count(*) FILTER (flown > interval_hours) AS late_checks, avg(flown) AS mean_hours_between,
       round(sum(greatest(interval_hours - flown, 0)), 6) AS unused_hours
FROM stretches GROUP BY ALL"""

MINIMAL_CHECK_SCHEDULE = f"""
WITH RECURSIVE {_PLANNED_CHECKS_CTE},
flying_days AS MATERIALIZED (
    SELECT aircraft_id, flown_on, interval_hours, sum(hours) AS day_hours,
           row_number() OVER (PARTITION BY aircraft_id ORDER BY flown_on) AS day_no
    FROM usable JOIN planned USING (aircraft_id) WHERE check_type = 'line'
    GROUP BY aircraft_id, flown_on, interval_hours),
walked AS (
    SELECT aircraft_id, day_no, flown_on, 1 AS block_no, day_hours AS used
    FROM flying_days WHERE day_no = 1
    UNION ALL
    SELECT d.aircraft_id, d.day_no, d.flown_on,
           block_no + (round(used + day_hours, 6) > interval_hours)::INT,
           if(round(used + day_hours, 6) > interval_hours, day_hours, used + day_hours)
    FROM walked w JOIN flying_days d ON d.aircraft_id = w.aircraft_id AND d.day_no = w.day_no + 1)
SELECT aircraft_id, block_no, min(flown_on) AS first_flown_on, max(flown_on) AS last_flown_on,
       round(max(used), 6) AS block_hours
FROM walked GROUP BY aircraft_id, block_no"""

MAINTENANCE_LOG_VALIDATION = f"""
WITH {REGISTER_CTE},
entries AS (
    SELECT *, min(check_id) OVER (PARTITION BY aircraft_id, check_type, done_on) AS first_id
    FROM maintenance_checks)
SELECT check_id, e.aircraft_id, e.check_type, done_on,
       CASE WHEN e.aircraft_id IS NULL OR e.check_type IS NULL OR done_on IS NULL THEN 'missing_field'
            WHEN r.aircraft_id IS NULL THEN 'unknown_aircraft'
            WHEN has_plan IS NULL THEN 'no_plan'
            WHEN interval_hours IS NULL THEN 'unplanned_type'
            WHEN first_id < check_id THEN 'duplicate' ELSE 'accepted' END AS verdict,
       if(verdict = 'duplicate', first_id, NULL) AS duplicate_of
FROM entries e LEFT JOIN register r USING (aircraft_id)
LEFT JOIN (SELECT DISTINCT model, true AS has_plan FROM check_intervals) USING (model)
LEFT JOIN check_intervals USING (model, check_type)"""

# The exact part of the workshop load forecast: actual checks due in each backtest week.
CHECKS_DUE_PER_WEEK = f"""
WITH {_PLANNED_CHECKS_CTE},
last_checks AS (
    SELECT p.*, max(done_on) FILTER (done_on < '2024-04-01') AS done_on
    FROM planned p LEFT JOIN maintenance_checks USING (aircraft_id, check_type) GROUP BY ALL),
meters AS (
    SELECT DISTINCT aircraft_id, model, check_type, flown_on,
           floor(round(sum(hours) OVER (PARTITION BY aircraft_id, check_type ORDER BY flown_on), 6)
                 / interval_hours)::BIGINT AS reached
    FROM last_checks JOIN usable USING (aircraft_id) WHERE coalesce(flown_on > done_on, true)),
due AS (
    SELECT aircraft_id, model, check_type, multiple, min(flown_on) - DATE '2024-04-01' AS day
    FROM (SELECT *, unnest(generate_series(1, reached)) AS multiple FROM meters) GROUP BY ALL),
counted AS (
    SELECT DISTINCT aircraft_id, model, check_type, if(day < 0, 0, multiple), greatest(day, 0) // 7 AS week
    FROM due)
SELECT DATE '2024-04-01' + 7 * week::INT AS week_start, model, check_type, count(aircraft_id) AS actual_checks
FROM (SELECT *, unnest(range(13)) AS week FROM check_intervals)
LEFT JOIN counted USING (model, check_type, week) GROUP BY ALL"""
