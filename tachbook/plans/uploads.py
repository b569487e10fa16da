"""Ingestion and data quality jobs for uploaded flight files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tachbook import outputs
from tachbook.operators import numbering, overlaps, salvage, uploads
from tachbook.schemas import FLIGHTS
from tachbook.sources.csv import parse_uploads, strip_leading_blank_lines
from tachbook.sources.tables import read_table, read_tables


def flight_csv_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Load uploads into a typed table partitioned by upload day, so downstream jobs need not reparse them.

    No records are rejected: missing or unparseable fields become null. Passing ``days`` overwrites
    only those partitions of ``landed_flights``. Returns that table: ``file_name``, ``upload_day``
    and the four flight columns.
    """
    files = read_table(spark, data_dir, "flight_files")
    upload_day = col("uploaded_at").cast("date")
    if days:
        # The range filter is redundant with isin, but it can be pushed down to the scan.
        files = files.filter(
            upload_day.between(min(days), max(days)) & upload_day.isin(list(days))
        )
    records = parse_uploads(files, FLIGHTS).withColumn("upload_day", upload_day)
    table = outputs.LANDED_FLIGHTS.at(spark, out_dir)
    # Rebalance so that small partitions are written as one file and large ones are split across tasks.
    table.replace_partitions(records.hint("rebalance", "upload_day"), days)
    return table.read()


def flight_line_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines that a permissive load would silently corrupt, with a reason for each.

    Overwrites ``accepted_records`` and ``quarantined_lines``, writing each record to one of them.
    Returns the latter: ``file_name``, ``line_no``, the raw ``line``, and the first matching ``reason``
    among field_count, missing_flight_id, missing_aircraft_id and bad_number. Dates are not validated.
    """
    files = read_table(spark, data_dir, "flight_files")
    quarantine = outputs.QUARANTINED_LINES.at(spark, out_dir)
    quarantine.replace(uploads.get_invalid_lines(files))
    outputs.ACCEPTED_RECORDS.at(spark, out_dir).replace(
        uploads.get_valid_records(files)
    )
    return quarantine.read()


def flight_upload_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover unambiguous flight records that the standard load drops or misparses.

    Columns are mapped by each file's header rather than by position, and common hand-entered duration
    formats are accepted. Returns the repaired lines with both ids and a finite duration: ``file_name``,
    ``line_no``, the four flight columns, and the first ``repair`` needed among missing_header,
    semicolons, column_order, decimal_comma (2,5), hours_and_minutes (2h30) and unit (2.5 h).

    Do not simply append these rows: the standard load parses an unquoted 2,5 as 2 hours.
    ``loaded_hours`` is the value that load produced, and ``action`` indicates whether to insert the row
    or replace the record already loaded from that line.
    """
    return salvage.salvage_records(read_table(spark, data_dir, "flight_files"))


def upload_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals and validate the header per upload, to catch empty or reordered files early.

    Returns every ``file_name`` with its ``size_bytes``, ``records``, ``records_without_hours``,
    ``distinct_aircraft`` and the ``total_hours`` of its finite durations. ``header_ok`` indicates whether
    line 1 lists the four columns in order, ignoring case, quotes and a byte order mark.
    """
    return uploads.build_manifest(read_table(spark, data_dir, "flight_files"))


def late_flight_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's reporting lag, which shows how stale the published hours are.

    ``feed`` is the second segment of the file path, and lag is the number of days from flight to upload.
    Returns one row per feed with ``dated_records``, ``late_records`` (lag over a week),
    ``future_records`` (dated after their upload), ``median_lag_days`` and ``max_lag_days``.
    """
    return uploads.compute_feed_lateness(read_table(spark, data_dir, "flight_files"))


def overlapping_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of uploads with shared flights, which the batch job would double-count.

    Only flight ids with a non-null duration are compared. Returns ``file_a`` and ``file_b`` in
    name order, their ``shared_flights``, the per-file counts ``flights_a`` and ``flights_b``, and the
    ``relation``: same, contained or partial. A file sent n times produces n(n-1)/2 rows, so for feeds
    with unbounded resends use ``upload_resend_groups``, which produces n.
    """
    return overlaps.find_overlapping_file_pairs(
        read_table(spark, data_dir, "flight_files")
    )


def upload_resend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uploads connected by shared flights, so that each group can be reloaded as a unit.

    Grouping is transitive. Returns every ``file_name`` with its ``group_name`` (the minimum file
    name in the group), ``group_files`` and distinct ``group_flights``.
    """
    return overlaps.group_overlapping_files(read_table(spark, data_dir, "flight_files"))


def flight_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight number ranges missing from both the log and the uploads, which suggest lost files.

    Only ids made of a possibly empty ASCII letter prefix (``series``) and up to 18 digits are considered.
    Returns each gap between two numbers in a series: ``first_missing``, ``last_missing``,
    ``missing_count``, and the earliest valid dates of the numbers on either side, ``flown_before`` and
    ``flown_after``.
    """
    flights, files = read_tables(spark, data_dir, "flights", "flight_files")
    uploaded_flights = parse_uploads(strip_leading_blank_lines(files), FLIGHTS).select(
        *FLIGHTS.names
    )
    return numbering.find_sequence_gaps(flights.union(uploaded_flights))
