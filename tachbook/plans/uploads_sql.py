"""DuckDB SQL equivalents of the upload jobs."""

from tachbook.plans.common_sql import (
    FLIGHT_FILE_RECORDS_CTE,
    FLIGHT_RECORDS_CTE,
    LINE_FIELDS_EXPR,
    number,
)

FLIGHT_CSV_LOAD = f"""
WITH {FLIGHT_RECORDS_CTE}
SELECT file_name, uploaded_at::DATE AS upload_day,
       flight_id, aircraft_id, flight_date, flight_duration_hours
FROM flight_records"""

FLIGHT_LINE_QUARANTINE = f"""
WITH {FLIGHT_RECORDS_CTE}
SELECT file_name, line_no, line,
       CASE WHEN len(fields) <> 4 THEN 'field_count'
            WHEN flight_id IS NULL THEN 'missing_flight_id'
            WHEN aircraft_id IS NULL THEN 'missing_aircraft_id'
            WHEN fields[4] IS NOT NULL AND flight_duration_hours IS NULL THEN 'bad_number'
       END AS reason
FROM flight_records WHERE reason IS NOT NULL"""

FLIGHT_UPLOAD_SALVAGE = rf"""
WITH files AS (
    SELECT file_name, regexp_split_to_array(content, '\r?\n') AS lines,
           lower(regexp_replace(lines[1], '^\x{{FEFF}}|"', '', 'g')) AS header,
           ['flight_id', 'aircraft_id', 'flight_date', 'flight_duration_hours'] AS usual,
           list_has_all(regexp_split_to_array(header, '[,;]'), usual) AS has_header,
           if(has_header, regexp_split_to_array(header, '[,;]'), usual) AS names,
           if(has_header AND contains(header, ';'), ';', ',') AS sep
    FROM flight_files),
split AS (
    SELECT *, list_transform(regexp_extract_all(line || sep, '("[^"]*"|[^' || sep || ']*)' || sep, 1),
                             lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')) AS fields
    FROM (SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
          FROM files)
    WHERE line_no > 1 OR NOT has_header),
bound AS (
    SELECT *, if(sep = ',' AND names[4:] = usual[4:] AND len(fields) = 5
                     AND regexp_full_match(fields[4] || ',' || fields[5], '\d+,\d+'),
                 fields[4] || ',' || fields[5], fields[list_position(names, usual[4])]) AS duration
    FROM split),
formed AS (
    SELECT *, CASE WHEN regexp_full_match(duration, '\d+,\d+') THEN 'decimal_comma'
                   WHEN regexp_full_match(duration, '\d\d?h[0-5]\d') THEN 'hours_and_minutes'
                   WHEN regexp_full_match(duration, '\d+(\.\d+)? ?h') THEN 'unit' END AS form,
           {LINE_FIELDS_EXPR} AS loaded
    FROM bound)
SELECT file_name, line_no, fields[list_position(names, usual[1])] AS flight_id,
       fields[list_position(names, usual[2])] AS aircraft_id,
       fields[list_position(names, usual[3])] AS flight_date,
       CASE form WHEN 'decimal_comma' THEN replace(duration, ',', '.')::DOUBLE
                 WHEN 'hours_and_minutes' THEN duration[:-4]::DOUBLE + duration[-2:]::DOUBLE / 60
                 WHEN 'unit' THEN rtrim(duration, ' h')::DOUBLE
                 ELSE {number("duration")} END AS flight_duration_hours,
       CASE WHEN line_no = 1 THEN 'missing_header' WHEN sep = ';' THEN 'semicolons'
            WHEN names[:4] <> usual THEN 'column_order' ELSE form END AS repair,
       if(line_no > 1, {number("loaded[4]")}, NULL) AS loaded_hours,
       if(line_no > 1, 'replace', 'insert') AS action
FROM formed
WHERE flight_id IS NOT NULL AND aircraft_id IS NOT NULL AND repair IS NOT NULL
  AND isfinite(flight_duration_hours)"""

UPLOAD_MANIFEST = rf"""
WITH {FLIGHT_RECORDS_CTE},
files AS (
    SELECT file_name, strlen(content) AS size_bytes,
           replace(regexp_replace(regexp_split_to_array(content, '\r?\n')[1], '^\x{{FEFF}}', ''),
                   '"', '') AS header
    FROM flight_files)
SELECT file_name, size_bytes,
       lower(header) = 'flight_id,aircraft_id,flight_date,flight_duration_hours'
           AND strlen(header) = length(header) AS header_ok,
       count(line_no) AS records,
       count(line_no) - count(flight_duration_hours) AS records_without_hours,
       count(DISTINCT aircraft_id) AS distinct_aircraft,
       round(coalesce(sum(flight_duration_hours) FILTER (isfinite(flight_duration_hours)), 0), 6)
           AS total_hours
FROM files LEFT JOIN flight_records USING (file_name)
GROUP BY file_name, size_bytes, header"""

LATE_FLIGHT_UPLOADS = rf"""
WITH {FLIGHT_RECORDS_CTE},
lags AS (
    SELECT string_split(file_name, '/')[2] AS feed,
           (uploaded_at::DATE - try_cast(flight_date AS DATE))::INT AS days
    FROM flight_records
    WHERE regexp_full_match(flight_date, '\d{{4}}-\d\d-\d\d') AND flight_date >= '0001')
SELECT feed, count(*) AS dated_records, count(*) FILTER (days > 7) AS late_records,
       count(*) FILTER (days < 0) AS future_records,
       quantile_disc(days, 0.5) AS median_lag_days, max(days) AS max_lag_days
FROM lags WHERE days IS NOT NULL GROUP BY feed"""

_FILE_FLIGHT_IDS_CTE = f"""{FLIGHT_RECORDS_CTE},
carried AS (
    SELECT DISTINCT file_name, flight_id FROM flight_records
    WHERE flight_id IS NOT NULL AND flight_duration_hours IS NOT NULL)"""

OVERLAPPING_UPLOADS = f"""
WITH {_FILE_FLIGHT_IDS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY file_name) AS total FROM carried)
SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS shared_flights,
       a.total AS flights_a, b.total AS flights_b,
       CASE WHEN count(*) = a.total AND count(*) = b.total THEN 'same'
            WHEN count(*) IN (a.total, b.total) THEN 'contained' ELSE 'partial' END AS relation
FROM sized a JOIN sized b ON a.flight_id = b.flight_id AND a.file_name < b.file_name
GROUP BY a.file_name, b.file_name, a.total, b.total"""

UPLOAD_RESEND_GROUPS = f"""
WITH RECURSIVE {_FILE_FLIGHT_IDS_CTE},
links AS (
    SELECT DISTINCT a.file_name AS one, b.file_name AS other
    FROM carried a JOIN carried b USING (flight_id)),
reached(file_name, origin) AS (
    SELECT file_name, file_name FROM flight_files
    UNION SELECT other, origin FROM reached JOIN links ON one = file_name),
grouped AS (SELECT file_name, min(origin) AS group_name FROM reached GROUP BY ALL),
totals AS (
    SELECT group_name, count(DISTINCT file_name) AS group_files,
           count(DISTINCT flight_id) AS group_flights
    FROM grouped LEFT JOIN carried USING (file_name) GROUP BY ALL)
SELECT file_name, group_name, group_files, group_flights FROM grouped JOIN totals USING (group_name)"""

FLIGHT_NUMBER_GAPS = rf"""
WITH {FLIGHT_FILE_RECORDS_CTE},
present AS (
    SELECT regexp_extract(flight_id, '[A-Za-z]*') AS series, regexp_extract(flight_id, '\d+')::BIGINT AS n,
           min(try_cast(flight_date AS DATE))
               FILTER (regexp_full_match(flight_date, '\d{{4}}-\d\d-\d\d') AND flight_date >= '0001') AS day
    FROM (SELECT flight_id, flight_date FROM flights UNION SELECT flight_id, flight_date FROM flight_records)
    WHERE regexp_full_match(flight_id, '[A-Za-z]*\d{{1,18}}') GROUP BY ALL)
SELECT series, n + 1 AS first_missing, lead(n) OVER up - 1 AS last_missing,
       lead(n) OVER up - n - 1 AS missing_count, day AS flown_before, lead(day) OVER up AS flown_after
FROM present WINDOW up AS (PARTITION BY series ORDER BY n) QUALIFY missing_count > 0"""
