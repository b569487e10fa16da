"""DuckDB SQL equivalents of the utilization reports."""

from tachbook.plans.common_sql import REGISTER_CTE, USABLE_FLIGHTS_CTE

DAILY_HOURS_LEDGER = f"""
WITH {REGISTER_CTE}, {USABLE_FLIGHTS_CTE}
SELECT aircraft_id, flown_on, count(*) AS flight_count, sum(hours) AS day_hours,
       initial + sum(sum(hours)) OVER (PARTITION BY aircraft_id ORDER BY flown_on) AS total_hours
FROM usable JOIN register USING (aircraft_id) GROUP BY aircraft_id, flown_on, initial"""

MONTH_END_STATUS_BACKFILL = f"""
WITH {REGISTER_CTE}, {USABLE_FLIGHTS_CTE},
months AS (
    SELECT *, last_day(unnest(range(DATE '2023-07-01', DATE '2024-07-01', INTERVAL 1 MONTH)))
                  AS month_end
    FROM register)
SELECT aircraft_id, month_end, model,
       coalesce(sum(hours) FILTER (last_day(flown_on) = month_end), 0) AS month_hours,
       initial + coalesce(sum(hours) FILTER (flown_on <= month_end), 0) AS total_hours
FROM months LEFT JOIN usable USING (aircraft_id) GROUP BY aircraft_id, month_end, model, initial"""

MODEL_UTILIZATION_ROLLUP = f"""
WITH {REGISTER_CTE}, {USABLE_FLIGHTS_CTE}
SELECT ['model_month', 'model', 'month', 'fleet'][grouping(model, month_start) + 1] AS grain,
       model, month_start, count(*) AS flight_count, sum(duration) AS hours,
       count(DISTINCT aircraft_id) AS active_aircraft, hours / active_aircraft AS hours_per_aircraft
FROM (SELECT aircraft_id, model, date_trunc('month', flown_on)::DATE AS month_start, hours AS duration
      FROM usable JOIN register USING (aircraft_id))
GROUP BY CUBE (model, month_start) HAVING count(*) > 0"""

HIGHEST_TIME_AIRCRAFT = f"""
WITH {REGISTER_CTE},
totals AS (
    SELECT model, aircraft_id, round(initial + coalesce(sum(flight_duration_hours) FILTER (
               flight_duration_hours > 0 AND flight_duration_hours <= 24), 0), 6) AS total_hours
    FROM register LEFT JOIN flights USING (aircraft_id)
    WHERE initial IS NOT NULL GROUP BY model, aircraft_id, initial)
SELECT model,
       row_number() OVER (PARTITION BY model ORDER BY total_hours DESC, aircraft_id)::INT AS place,
       aircraft_id, total_hours
FROM totals QUALIFY place <= 10"""

PEAK_ROLLING_HOURS = f"""
WITH {USABLE_FLIGHTS_CTE},
periods AS (
    SELECT aircraft_id, flown_on AS period_end, round(sum(hours) OVER recent, 6) AS peak_hours,
           count(*) OVER recent AS flight_count
    FROM usable
    WINDOW recent AS (PARTITION BY aircraft_id ORDER BY flown_on
                      RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW))
SELECT * FROM periods
QUALIFY row_number() OVER (PARTITION BY aircraft_id ORDER BY peak_hours DESC, period_end) = 1"""

GROUND_SPELLS = f"""
WITH {REGISTER_CTE}, {USABLE_FLIGHTS_CTE},
calendar AS (SELECT aircraft_id, DATE '2023-07-01' + unnest(range(366))::INT AS flown_on FROM register),
idle AS (
    SELECT *, flown_on - row_number() OVER (PARTITION BY aircraft_id ORDER BY flown_on)::INT AS spell
    FROM calendar ANTI JOIN usable USING (aircraft_id, flown_on))
SELECT aircraft_id, min(flown_on) AS first_day, max(flown_on) AS last_day,
       count(*)::INT AS idle_days, max(flown_on) = DATE '2024-06-30' AS ongoing
FROM idle GROUP BY aircraft_id, spell HAVING count(*) >= 14"""
