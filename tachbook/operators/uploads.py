"""Data quality checks for uploaded flight files: malformed lines, control totals and late-arriving data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    octet_length,
    regexp_replace,
    size,
    when,
)

from tachbook.functions.dates import parse_iso_date
from tachbook.functions.evaluation import with_pushdown_barrier
from tachbook.functions.hours import finite_or_null, rounded_sum
from tachbook.functions.objects import path_segment
from tachbook.scaling.medians import with_median_position
from tachbook.schemas import FLIGHTS
from tachbook.sources.csv import parse_lines, explode_upload_lines, parse_uploads

_HEADER_PATTERN = r"(?i)\A" + ",".join(FLIGHTS.names) + r"\z"
_SIMPLE_VALID_LINE_PATTERN = r'\A[^,"]++,[^,"]++,[^,"]*+,\d++\.?\d*+\z'


def is_simple_valid_line(line: Column) -> Column:
    """Check for the common case without parsing: four unquoted fields with both ids and a plain number."""
    return line.rlike(_SIMPLE_VALID_LINE_PATTERN)


def find_unprocessed_files(uploads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Anti-join upload names and timestamps with ``ledger`` on its columns, without reading file content."""
    return uploads.select("file_name", "uploaded_at").join(
        ledger, ledger.columns, "left_anti"
    )


def select_uploads(uploads: DataFrame, files: DataFrame) -> DataFrame:
    """Return the uploads listed in ``files``. The timestamp filter lets the scan skip older content."""
    recent_uploads = uploads.filter(
        col("uploaded_at") >= files.agg(F.min("uploaded_at")).scalar()
    )
    return recent_uploads.join(files, ["file_name", "uploaded_at"], "left_semi")


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Parse records and add a ``reason`` for flight schema violations, null for valid records."""
    duration_text = get("fields", FLIGHTS.names.index("flight_duration_hours"))
    reason = (
        when(size("fields") != len(FLIGHTS), "field_count")
        .when(col("flight_id").isNull(), "missing_flight_id")
        .when(col("aircraft_id").isNull(), "missing_aircraft_id")
        .when(
            (duration_text != "") & col("flight_duration_hours").isNull(), "bad_number"
        )
    )
    return parse_lines(lines.filter("is_record"), FLIGHTS).withColumn("reason", reason)


def get_valid_records(uploads: DataFrame) -> DataFrame:
    """Return records that conform to the flight schema, with their ``file_name`` and ``line_no``."""
    validated = _validate_lines(explode_upload_lines(uploads))
    return validated.filter(col("reason").isNull()).select(
        *FLIGHTS.names, "file_name", "line_no"
    )


def get_invalid_lines(uploads: DataFrame) -> DataFrame:
    """Return invalid lines verbatim with their ``reason``. Only lines that fail the fast-path check are parsed."""
    validated = _validate_lines(
        explode_upload_lines(uploads).filter(~is_simple_valid_line(col("line")))
    )
    return validated.filter(col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def build_manifest(uploads: DataFrame) -> DataFrame:
    """Return the size, header check and control totals for each file, including empty files."""
    lines = explode_upload_lines(
        uploads.withColumn("size_bytes", octet_length("content").cast("bigint"))
    )
    header = regexp_replace("line", '\\A\ufeff|"', "")
    is_record = col("is_record")
    hours = col("flight_duration_hours")
    return (
        parse_lines(lines, FLIGHTS)
        .groupBy("file_name", "size_bytes")
        .agg(
            bool_or((col("line_no") == 1) & header.rlike(_HEADER_PATTERN)).alias(
                "header_ok"
            ),
            count_if(is_record).alias("records"),
            count_if(is_record & hours.isNull()).alias("records_without_hours"),
            count_distinct(when(is_record, col("aircraft_id"))).alias(
                "distinct_aircraft"
            ),
            rounded_sum(when(is_record, finite_or_null(hours))).alias("total_hours"),
        )
    )


def compute_feed_lateness(uploads: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize the lag in days between flight date and upload date for each feed.

    The median is exact. It is computed from a histogram of lag days, whose size is bounded by the date range.
    """
    lag_days = datediff(
        col("uploaded_at").cast("date"), parse_iso_date(col("flight_date"))
    )
    lag, row_count = col("lag"), col("rows")
    lag_counts = (
        parse_uploads(uploads, FLIGHTS)
        .select("file_name", with_pushdown_barrier(lag_days).alias("lag"))
        .filter(lag.isNotNull())
        .groupBy(path_segment(col("file_name"), 1).alias("feed"), "lag")
        .agg(count("*").alias("rows"))
    )
    return (
        with_median_position(lag_counts, "feed", "lag")
        .groupBy("feed")
        .agg(
            F.sum(row_count).alias("dated_records"),
            F.sum(when(lag > late_after_days, row_count).otherwise(0)).alias(
                "late_records"
            ),
            F.sum(when(lag < 0, row_count).otherwise(0)).alias("future_records"),
            F.min(when(col("middle").isNotNull(), lag)).alias("median_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )
