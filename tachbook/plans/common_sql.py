"""Shared CTEs and expressions for the ``*_sql`` modules.

Those modules define each job's expected result as a DuckDB query over views named after the input
tables. The queries favor clarity over scalability, and the tests validate the Spark jobs against them.
"""

REGISTER_CTE = """
register AS (
    SELECT aircraft_id, min(model) AS model,
           max(initial_total_flight_hours) FILTER (isfinite(initial_total_flight_hours)) AS initial
    FROM aircraft WHERE aircraft_id IS NOT NULL GROUP BY aircraft_id)"""

DATED_FLIGHTS_CTE = r"""
dated AS (
    SELECT *, flight_duration_hours AS hours,
           CASE WHEN regexp_full_match(flight_date, '\d{4}-\d\d-\d\d') AND flight_date >= '0001'
                THEN try_cast(flight_date AS DATE) END AS flown_on
    FROM flights WHERE aircraft_id IS NOT NULL)"""

USABLE_FLIGHTS_CTE = f"""{DATED_FLIGHTS_CTE},
usable AS (SELECT * FROM dated WHERE flown_on IS NOT NULL AND hours > 0 AND hours <= 24)"""

FINALIZED_EVENT_TYPE = "'google.cloud.storage.object.v1.finalized'"
MARKER_REGEX = r"'\Aprocessed/([^/]+)/_SUCCESS\n?\z'"
MESSAGE_EXPR = "'Pipeline Spark terminé avec succès pour la table BigQuery ''' || table_name || '''.'"

_DERIVED_EVENT_COLUMNS = f"""
    coalesce(type = {FINALIZED_EVENT_TYPE} AND bucket = 'fleet', false) AS is_routed,
    coalesce(regexp_matches(object_name, {MARKER_REGEX}), false) AS is_marker,
    coalesce(regexp_matches(object_name, '^raw_data/[^/]+/'), false) AS is_upload,
    split_part(object_name, '/', 2) AS table_name,
    CASE WHEN coalesce(object_name, '') = '' THEN 'missing_name'
         WHEN is_marker THEN 'notify' ELSE 'ignored' END AS disposition"""

ARCHIVED_EVENTS_CTE = f"""
archived AS (
    SELECT id, type, event_time, data.bucket AS bucket, data.name AS object_name,
           data.generation AS generation, data.size AS size_bytes, {_DERIVED_EVENT_COLUMNS}
    FROM object_events)"""

DELIVERED_EVENTS_CTE = rf"""
bodies AS (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS event
    FROM event_deliveries),
delivered AS (
    SELECT *, event IS NOT NULL AS readable, (event ->> '$.id') AS id, (event ->> '$.type') AS type,
           (event ->> '$.data.bucket') AS bucket, (event ->> '$.data.name') AS object_name,
           make_timestamp(epoch_us(try_cast(regexp_extract(
               upper(event ->> '$.time'),
               '^\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$'
           ) AS TIMESTAMPTZ))) AS event_time,
           try_cast(regexp_extract(event ->> '$.data.generation', '^\d+$') AS BIGINT) AS generation,
           try_cast(regexp_extract(event ->> '$.data.size', '^\d+$') AS BIGINT) AS size_bytes,
           {_DERIVED_EVENT_COLUMNS}
    FROM bodies)"""

LINE_FIELDS_EXPR = r"""list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
                          lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), ''))"""

# Skip blank lines and the header: line 1 of an upload, or the first non-blank line of a file.
_AFTER_FIRST_LINE_FILTER = "WHERE line_no > 1 AND NOT regexp_full_match(line, ' *')"
_AFTER_FIRST_NONBLANK_FILTER = r"""WHERE regexp_matches(line, '[^\x00-\x20]')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)"""


def _build_csv_lines_sql(table: str, record_filter: str) -> str:
    return rf"""
    SELECT file_name, uploaded_at, line_no, line, {LINE_FIELDS_EXPR} AS fields
    FROM (SELECT file_name, uploaded_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
          FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM {table}))
    {record_filter}"""


def number(expr: str) -> str:
    pattern = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN|-?Inf'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN try_cast({expr} AS DOUBLE) END"


def _build_flight_records_cte(record_filter: str) -> str:
    return f"""
flight_records AS (
    SELECT *, fields[1] AS flight_id, fields[2] AS aircraft_id, fields[3] AS flight_date,
           {number("fields[4]")} AS flight_duration_hours
    FROM ({_build_csv_lines_sql("flight_files", record_filter)}))"""


def _build_aircraft_records_cte(record_filter: str) -> str:
    return f"""
aircraft_records AS (
    SELECT fields[1] AS aircraft_id, fields[2] AS model,
           {number("fields[3]")} AS initial_total_flight_hours, uploaded_at
    FROM ({_build_csv_lines_sql("aircraft_files", record_filter)}))"""


FLIGHT_RECORDS_CTE = _build_flight_records_cte(_AFTER_FIRST_LINE_FILTER)
FLIGHT_FILE_RECORDS_CTE = _build_flight_records_cte(_AFTER_FIRST_NONBLANK_FILTER)
AIRCRAFT_RECORDS_CTE = _build_aircraft_records_cte(_AFTER_FIRST_LINE_FILTER)
AIRCRAFT_FILE_RECORDS_CTE = _build_aircraft_records_cte(_AFTER_FIRST_NONBLANK_FILTER)
