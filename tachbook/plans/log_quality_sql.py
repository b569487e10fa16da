"""DuckDB reference queries for the flight log data quality checks."""

from tachbook.plans.common_sql import DATED_FLIGHTS_CTE

FLIGHT_DATE_REPAIR = r"""
WITH shaped AS (
    SELECT *, trim(flight_date, ' ') AS bare,
           CASE WHEN coalesce(bare, '') = '' THEN 'missing'
                WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN 'iso'
                WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN 'iso_time'
                WHEN regexp_full_match(bare, '\d\d/\d\d/\d{4}') THEN 'day_first'
                WHEN regexp_full_match(bare, '\d\d-[A-Za-z]{3}-\d\d') THEN 'month_name' END AS shape
    FROM flights),
parsed AS (
    SELECT *, CASE shape
        WHEN 'iso' THEN try_strptime(bare, '%Y-%m-%d')
        WHEN 'iso_time' THEN try_strptime(bare, '%Y-%m-%d %H:%M:%S')
        WHEN 'day_first' THEN try_strptime(bare, '%d/%m/%Y')
        WHEN 'month_name' THEN try_strptime(bare[:7] || '20' || bare[8:], '%d-%b-%Y') END AS moment
    FROM shaped)
SELECT flight_id, aircraft_id, flight_date, flight_duration_hours,
       CASE WHEN year(moment) > 0 THEN moment::DATE END AS flown_on,
       CASE WHEN flown_on IS NOT NULL OR shape = 'missing' THEN shape ELSE 'invalid' END AS date_form
FROM parsed"""

DUPLICATE_FLIGHTS = """
SELECT flight_id, count(*) AS copies,
       count(DISTINCT (aircraft_id, flight_date, flight_duration_hours)) AS versions,
       count(DISTINCT aircraft_id) AS distinct_aircraft,
       round(coalesce(sum(hours) - max(hours), 0), 6) AS excess_hours
FROM (SELECT *, if(isfinite(flight_duration_hours), flight_duration_hours, NULL) AS hours FROM flights)
WHERE flight_id IS NOT NULL GROUP BY flight_id HAVING copies > 1"""

IMPOSSIBLE_FLYING_DAYS = f"""
WITH {DATED_FLIGHTS_CTE},
numbered AS (
    SELECT aircraft_id, flown_on, hours AS duration,
           row_number() OVER (PARTITION BY flight_id, aircraft_id, flight_date, hours) AS copy_no
    FROM dated WHERE flown_on IS NOT NULL AND isfinite(hours) AND hours > 0)
SELECT aircraft_id, flown_on, count(*) AS flight_rows, round(sum(duration), 6) AS hours,
       round(sum(duration) FILTER (copy_no = 1), 6) AS hours_without_repeats
FROM numbered GROUP BY aircraft_id, flown_on HAVING hours > 24"""

DURATION_OUTLIERS = """
WITH timed AS (
    SELECT * FROM flights WHERE isfinite(flight_duration_hours) AND flight_duration_hours > 0),
medians AS (
    SELECT aircraft_id, quantile_disc(flight_duration_hours, 0.5) AS median_hours
    FROM timed GROUP BY aircraft_id HAVING count(*) >= 10)
SELECT flight_id, aircraft_id, flight_date, flight_duration_hours, median_hours,
       if(flight_duration_hours > median_hours, 'long', 'short') AS direction
FROM timed JOIN medians USING (aircraft_id)
WHERE flight_duration_hours NOT BETWEEN median_hours / 4 AND median_hours * 4"""

HOT_AIRCRAFT_KEYS = """
SELECT aircraft_id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM flights WHERE aircraft_id IS NOT NULL GROUP BY aircraft_id
QUALIFY estimated_rows * 500 >= total_rows"""
