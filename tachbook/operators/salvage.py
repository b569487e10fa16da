"""Lenient second-pass parsing of flight uploads to recover records lost by positional parsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from tachbook.functions.evaluation import with_pushdown_barrier
from tachbook.functions.hours import is_finite
from tachbook.functions.text import (
    ascii_upper,
    unescape_csv_field,
    split_csv_fields,
    to_number,
)
from tachbook.operators.uploads import is_simple_valid_line
from tachbook.schemas import FLIGHTS
from tachbook.sources.csv import explode_upload_lines

# Manually entered duration formats: "2,5", "2h30" and "2.5 h".
_DECIMAL_COMMA_PATTERN = r"\A(\d+),(\d+)\z"
_HOURS_AND_MINUTES_PATTERN = r"\A(\d\d?)h([0-5]\d)\z"
_UNIT_SUFFIX_PATTERN = r"\A(\d+(?:\.\d+)?) ?h\z"

_DEFAULT_COLUMN_POSITIONS = list(range(len(FLIGHTS)))


def _detect_layout(uploads: DataFrame) -> DataFrame:
    """Infer ``has_header``, ``semicolons``, ``width`` and column ``positions`` from each file's first line."""
    first_line = regexp_replace(
        substring_index("content", "\n", 1), '\\A\ufeff|["\r]', ""
    )
    header = col("header")
    has_header = col("has_header")
    header_names = split(header, "[,;]")
    positions = array(
        *(
            array_position(header_names, name.upper()).cast("int") - 1
            for name in FLIGHTS.names
        )
    )
    return (
        uploads.withColumn("header", with_pushdown_barrier(ascii_upper(first_line)))
        .withColumn("found", with_pushdown_barrier(positions))
        .withColumn("has_header", array_min("found") >= 0)
        .select(
            "file_name",
            "content",
            has_header,
            (has_header & header.contains(";")).alias("semicolons"),
            when(has_header, size(header_names)).otherwise(len(FLIGHTS)).alias("width"),
            when(has_header, col("found"))
            .otherwise(lit(_DEFAULT_COLUMN_POSITIONS))
            .alias("positions"),
        )
    )


def _fields(line: Column, uses_semicolons: Column) -> Column:
    def swap_delimiters(text: Column) -> Column:
        return translate(text, ";,", ",;")

    return when(
        uses_semicolons,
        transform(split_csv_fields(swap_delimiters(line)), swap_delimiters),
    ).otherwise(split_csv_fields(line))


def _parse_duration(text: Column) -> Column:
    """Parse a duration string into a struct of ``hours`` and the ``repair`` applied, if any."""

    def extract_number(pattern: str, group: int) -> Column:
        return regexp_extract(text, pattern, group).try_cast("double")

    def build_result(hours: Column, repair: str | None) -> Column:
        return struct(hours.alias("hours"), lit(repair).cast("string").alias("repair"))

    from_decimal_comma = regexp_replace(text, _DECIMAL_COMMA_PATTERN, "$1.$2").try_cast(
        "double"
    )
    from_hours_minutes = (
        extract_number(_HOURS_AND_MINUTES_PATTERN, 1)
        + extract_number(_HOURS_AND_MINUTES_PATTERN, 2) / 60
    )
    return (
        when(
            text.rlike(_DECIMAL_COMMA_PATTERN),
            build_result(from_decimal_comma, "decimal_comma"),
        )
        .when(
            text.rlike(_HOURS_AND_MINUTES_PATTERN),
            build_result(from_hours_minutes, "hours_and_minutes"),
        )
        .when(
            text.rlike(_UNIT_SUFFIX_PATTERN),
            build_result(extract_number(_UNIT_SUFFIX_PATTERN, 1), "unit"),
        )
        .otherwise(build_result(to_number(text), None))
    )


def salvage_records(uploads: DataFrame) -> DataFrame:
    """Return complete flight records that need a ``repair`` to parse, with their file name and line number.

    ``action`` is "replace" if the standard load produces a record for the line, with ``loaded_hours`` as its
    duration, and "insert" otherwise. Each file's layout is detected from its first line before the file is
    exploded into lines, which avoids a join.
    """
    line = col("line")
    fields = col("fields")
    positions = col("positions")
    is_first_line = col("line_no") == 1
    layout_repair = (
        when(is_first_line, "missing_header")
        .when(col("semicolons"), "semicolons")
        .when(positions != lit(_DEFAULT_COLUMN_POSITIONS), "column_order")
    )
    *text_fields, duration = (
        unescape_csv_field(get(fields, get(positions, i)))
        for i in _DEFAULT_COLUMN_POSITIONS
    )
    # An unquoted decimal comma in the last column produces an extra field.
    last_index = col("width") - 1
    merged_duration = concat(
        get(fields, last_index), lit(","), get(fields, last_index + 1)
    )
    ends_in_duration = ~col("semicolons") & (element_at(positions, -1) == last_index)
    was_split = (
        ends_in_duration
        & (size(fields) == last_index + 2)
        & merged_duration.rlike(_DECIMAL_COMMA_PATTERN)
    )
    loaded_hours = to_number(
        unescape_csv_field(get(split_csv_fields(line), _DEFAULT_COLUMN_POSITIONS[-1]))
    )
    return (
        explode_upload_lines(_detect_layout(uploads))
        .filter(col("is_record") | (is_first_line & ~col("has_header")))
        .filter(layout_repair.isNotNull() | ~is_simple_valid_line(line))
        .withColumn("fields", with_pushdown_barrier(_fields(line, col("semicolons"))))
        .withColumn(
            "duration",
            with_pushdown_barrier(when(was_split, merged_duration).otherwise(duration)),
        )
        .withColumn("reading", with_pushdown_barrier(_parse_duration(col("duration"))))
        .select(
            "file_name",
            "line_no",
            *(field.alias(name) for field, name in zip(text_fields, FLIGHTS.names)),
            col("reading.hours").alias("flight_duration_hours"),
            coalesce(layout_repair, "reading.repair").alias("repair"),
            when(~is_first_line, loaded_hours).alias("loaded_hours"),
            when(is_first_line, "insert").otherwise("replace").alias("action"),
        )
        .dropna(subset=["flight_id", "aircraft_id", "repair"])
        .filter(is_finite(col("flight_duration_hours")))
    )


def upsert_salvaged_records(loaded: DataFrame, salvaged: DataFrame) -> DataFrame:
    """Upsert the output of ``salvage_records`` into that of ``parse_uploads``, keyed by file and line."""
    join_keys = ["file_name", "line_no"]
    unchanged = loaded.join(
        salvaged.filter(col("action") == "replace"), join_keys, "left_anti"
    )
    return unchanged.select(*join_keys, *FLIGHTS.names).union(
        salvaged.select(*join_keys, *FLIGHTS.names)
    )
