"""Jobs that reconcile the aircraft snapshot with its export and with the flight log."""

from pyspark.sql import DataFrame, SparkSession

from tachbook.operators import orphans, reconciliation
from tachbook.schemas import AIRCRAFT
from tachbook.sources.csv import parse_uploads
from tachbook.sources.tables import read_table, read_tables


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft that differ between the stored snapshot and a fresh export.

    Both sides are deduplicated by aircraft id, and hours are compared with a tolerance of 0.001. Returns
    ``aircraft_id``, the ``difference`` (only_stored, only_export, model, hours or model_and_hours),
    ``stored_model``, ``export_model``, ``stored_hours`` and ``export_hours``.
    """
    stored, export = read_tables(spark, data_dir, "aircraft", "aircraft_files")
    return reconciliation.diff_snapshots(stored, parse_uploads(export, AIRCRAFT))


def snapshot_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate aircraft ids in the snapshot, including ids that match after normalization.

    Rows are grouped by ``plain_id``, the id's ASCII letters and digits in upper case. Returns each
    group's ``snapshot_rows``, ``spellings``, ``models``, its finite ``least_hours`` and
    ``greatest_hours``, and whether the rows are ``conflicting`` in model or hours.
    """
    return reconciliation.find_key_conflicts(read_table(spark, data_dir, "aircraft"))


def hours_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged hours with the status, showing which are credited once, overcounted or dropped.

    Each log row is assigned one ``fate``: no_aircraft_id, unknown_aircraft, null_initial_hours,
    credited_once or credited_repeatedly. Returns, per category, the ``flight_rows``, their finite
    ``logged_hours``, and the ``credited_hours`` they contribute to the status.
    """
    return reconciliation.reconcile_hours(
        *read_tables(spark, data_dir, "aircraft", "flights")
    )


def orphan_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft ids missing from the snapshot, whose flights are dropped from the status.

    Returns each orphan ``aircraft_id`` with its ``flight_rows``, finite ``lost_hours``, and the
    ``first_flown_on`` and ``last_flown_on`` among its valid dates.
    """
    return orphans.find_orphan_ids(*read_tables(spark, data_dir, "aircraft", "flights"))


def orphan_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each orphan id to the closest registered aircraft id.

    Ids are normalized to uppercase ASCII letters and digits, then matched within a Levenshtein
    distance of one. Returns ``orphan_id``, the ``suggested_id`` with the fewest ``edits``
    (ties broken by lowest id), and the number of ``candidates``.
    """
    return orphans.match_orphan_ids(
        *read_tables(spark, data_dir, "aircraft", "flights")
    )


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every input column with exact statistics for comparison with the source system.

    Returns ``row_count``, ``null_count`` and ``distinct_count`` per ``table_name`` and ``column_name``.
    String columns also get ``max_length``; numeric columns get ``non_finite_count`` and the
    finite ``min_value`` and ``max_value``.
    """
    aircraft, flights = read_tables(spark, data_dir, "aircraft", "flights")
    return reconciliation.profile_columns(aircraft, "aircraft").union(
        reconciliation.profile_columns(flights, "flights")
    )
