"""Flight log data quality jobs: date repair, duplicate detection and invalid value checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tachbook import outputs
from tachbook.functions.dates import month_start
from tachbook.operators import log_quality
from tachbook.session import default_settings
from tachbook.sources.tables import read_table

# Each task writes one file per month it reads, so use large input splits to avoid small files.
_LARGE_SPLITS = {"spark.sql.files.maxPartitionBytes": "1g"}


def flight_date_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the log's date strings and write it partitioned by month, including undated rows.

    Overwrites and returns ``dated_flights``: every log row with ``flown_on`` and ``date_form``. The
    format is iso (2024-03-05), iso_time (2024-03-05 10:15:00), day_first (05/03/2024) or month_name
    (05-MAR-24), ignoring surrounding spaces. Otherwise it is missing or invalid, and the date is null.
    """
    repaired = log_quality.repair_dates(read_table(spark, data_dir, "flights"))
    table = outputs.DATED_FLIGHTS.at(spark, out_dir)
    with default_settings(spark, _LARGE_SPLITS):
        table.replace(repaired.withColumn(table.by, month_start(col("flown_on"))))
    return table.read().drop(table.by)


def duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights with exact duplicates or conflicting versions and report their excess hours.

    Returns each duplicated ``flight_id`` with ``copies`` (row count), ``versions`` (1 if all rows are
    identical), ``distinct_aircraft`` and ``excess_hours`` (sum of finite durations minus the longest).
    """
    return log_quality.repeated_flights(read_table(spark, data_dir, "flights"))


def impossible_flying_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an aircraft id logged over 24 hours and show whether duplicates are the cause.

    Includes every positive, finite duration with a valid date. Returns ``aircraft_id``, ``flown_on``,
    ``flight_rows``, ``hours`` and ``hours_without_repeats`` (the total after dropping exact duplicates).
    """
    return log_quality.find_days_over_limit(read_table(spark, data_dir, "flights"))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight duration outliers per aircraft, such as minutes entered as hours.

    The baseline is the aircraft id's exact median (the lower middle value for even counts) and requires
    at least ten positive, finite durations. Returns the log rows that differ from it by more than a
    factor of four, with ``median_hours`` and the ``direction`` (long or short).
    """
    return log_quality.find_duration_outliers(read_table(spark, data_dir, "flights"))


def hot_aircraft_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: aircraft ids with at least 0.2% of log rows, likely shared or placeholder ids.

    Returns each such ``aircraft_id`` with ``estimated_rows`` (its row count) and ``total_rows``
    (the number of rows with a non-null id). Both counts are exact.
    """
    return log_quality.find_heavy_hitter_ids(read_table(spark, data_dir, "flights"))


def flight_audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample five flights per aircraft to audit against the source logbooks.

    Sampling is uniform over each aircraft's distinct flights and deterministic for a given ``seed``.
    Returns ``aircraft_id``, ``flight_id``, the aircraft's ``population`` of flights, and the
    sampling ``weight`` for extrapolating audit findings.
    """
    return log_quality.audit_sample(read_table(spark, data_dir, "flights"), seed=seed)
