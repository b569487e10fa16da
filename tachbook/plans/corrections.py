"""Incremental updates to the stored flight log, aircraft status and fleet register."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from tachbook import outputs
from tachbook.operators import closing, corrections, register_history
from tachbook.operators.uploads import select_uploads, find_unprocessed_files
from tachbook.periods import LAST_CLOSE
from tachbook.schemas import FLIGHTS
from tachbook.sinks.publish import write_marker
from tachbook.sinks.tables import StoredTable
from tachbook.sources.tables import read_tables
from tachbook.workspace import cached, materialize, new_run_path, scratch_space


def _merge_unprocessed_uploads(
    uploads: DataFrame, manifest: StoredTable, merge: Callable[[DataFrame], None]
) -> None:
    """Call ``merge`` on any uploads not yet in ``manifest``, then record them as processed.

    ``merge`` must be idempotent: a failure between the two steps causes the uploads to be merged again.
    """
    with scratch_space(manifest.spark):
        new_files = uploads
        if manifest.exists():
            new_files = materialize(
                find_unprocessed_files(uploads, manifest.read()), "new-files"
            )
            if new_files.isEmpty():
                return
            uploads = select_uploads(uploads, new_files)
        merge(uploads)
        manifest.append(new_files)


def upsert_flight_log(
    initial_flights: DataFrame, uploads: DataFrame, out_dir: str | None
) -> DataFrame:
    """Upsert ``uploads`` into ``merged_flights``, seeded from ``initial_flights``, and return the log.

    Subsequent merges parse only new files and append the latest record per flight, without reading the
    log. Conflicts with existing rows are resolved on read or compaction, so merge order does not matter.
    """
    spark = uploads.sparkSession
    flight_log = outputs.MERGED_FLIGHTS.at(spark, out_dir)

    def merge(new_uploads: DataFrame) -> None:
        latest_records = corrections.get_latest_flight_records(
            corrections.filter_complete_records(new_uploads)
        )
        if flight_log.exists():
            flight_log.append(latest_records)
        else:
            flight_log.replace(
                corrections.upsert_flights(
                    initial_flights, materialize(latest_records, "winners")
                )
            )

    _merge_unprocessed_uploads(uploads, outputs.MERGED_FILES.at(spark, out_dir), merge)
    return flight_log.read()


def flight_log_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded flights and corrections into the stored log, keeping the latest record per flight.

    Only records with both ids and a finite duration are merged. The latest record is chosen by upload
    time, then file name, then line number, all descending, and replaces every row for that flight.
    The first merge seeds ``merged_flights`` from the ``flights`` table; a failed merge leaves it unchanged.

    Returns the log with each row's ``source_file``, null for rows that no upload has replaced.
    """
    flight_log = upsert_flight_log(
        *read_tables(spark, data_dir, "flights", "flight_files"), out_dir
    )
    return flight_log.select(*FLIGHTS.names, "source_file")


def status_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how uploaded corrections change each aircraft's hours, including reassigned flights.

    A correction is a record selected by ``flight_log_upsert`` whose flight is already in the log.
    Returns each affected ``aircraft_id`` with its ``withdrawn_rows``, ``withdrawn_hours``,
    ``added_rows``, ``added_hours`` and ``net_hours``. Nothing is written.
    """
    return corrections.restate_hours(
        *read_tables(spark, data_dir, "flights", "flight_files")
    )


def merge_new_uploads(
    aircraft: DataFrame, uploads: DataFrame, out_dir: str
) -> DataFrame:
    """Add the hours from unprocessed files to the stored status, then write its marker.

    Each run records its files in ``applied_files`` and then writes the status under the same run id.
    If a run fails between the two writes, the next run rolls back its entries, so every file is
    applied exactly once.
    """
    spark = aircraft.sparkSession
    manifest = outputs.APPLIED_FILES.at(spark, out_dir)
    status = outputs.MERGED_STATUS.at(spark, out_dir)
    last_started_run = manifest.last_batch()
    last_committed_run = status.last_batch()
    if last_started_run > last_committed_run:
        manifest.replace(manifest.read().filter(col("run") <= last_committed_run))
    run_id = last_started_run + 1
    if status.exists():
        new_files = find_unprocessed_files(uploads, manifest.read().select("file_name"))
        manifest.append(new_files.withColumn("run", lit(run_id)), run_id)
        base_status = status.read()
        uploads = select_uploads(uploads, manifest.read().filter(col("run") == run_id))
    else:
        manifest.append(uploads.withColumn("run", lit(run_id)), run_id)
        base_status = corrections.build_initial_status(aircraft)
    status.replace(corrections.apply_uploads(base_status, uploads), run_id)
    write_marker(spark, out_dir, status.name)
    return status.read()


def status_incremental_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Merge each upload into the stored status exactly once, without re-aggregating the full log.

    ``aircraft_status_merged`` is seeded from the snapshot rows that have an id. The backlog is split by
    upload time into ``runs`` merges, so completed merges survive a later failure, and each one writes
    a marker to ``out_dir``. Returns the status with ``files_applied``, the number of uploads that
    reference the aircraft.
    """
    aircraft, uploads = read_tables(spark, data_dir, "aircraft", "flight_files")
    out_dir = out_dir or new_run_path(spark, "merged-status")
    uploaded_at = col("uploaded_at")
    cutoffs = (
        F.min(uploaded_at) + (F.max(uploaded_at) - F.min(uploaded_at)) * run / runs
        for run in range(1, runs)
    )
    for cutoff in uploads.agg(array(*cutoffs).cast("array<string>")).first()[0]:
        is_before_cutoff = uploaded_at < lit(cutoff).cast("timestamp_ntz")
        merge_new_uploads(aircraft, uploads.filter(is_before_cutoff), out_dir)
        uploads = uploads.filter(~is_before_cutoff)
    return merge_new_uploads(aircraft, uploads, out_dir)


def aircraft_register_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply register exports to the snapshot, maintaining an SCD Type 2 history for each aircraft.

    Exported records need an id and finite hours. Duplicate ids within the snapshot or a single upload
    time are collapsed to the minimum model and maximum finite hours. An export starts a new version if
    either value changes; omitting an aircraft does not close its current version. Files may arrive out
    of order or more than once.

    Returns ``register_history``: ``aircraft_id``, ``version_no`` (starting at 1), ``model``,
    ``initial_total_flight_hours``, ``valid_from`` (null for the snapshot version) and ``valid_to``
    (null for the current version).
    """
    aircraft, exports = read_tables(spark, data_dir, "aircraft", "aircraft_files")
    states = outputs.REGISTER_STATES.at(spark, out_dir)
    history = outputs.REGISTER_HISTORY.at(spark, out_dir)

    def merge(new_exports: DataFrame) -> None:
        records = register_history.parse_register_exports(new_exports)
        if not states.exists():
            records = records.unionByName(aircraft, allowMissingColumns=True)
        states.append(register_history.states_of(records))
        history.replace(register_history.build_scd2_versions(states.read()))

    _merge_unprocessed_uploads(
        exports, outputs.MERGED_EXPORTS.at(spark, out_dir), merge
    )
    return history.read()


def close_period(
    aircraft: DataFrame, flights: DataFrame, last_day: date, out_dir: str | None
) -> DataFrame:
    """Close the period ending on ``last_day``. Only the first close reads ``aircraft`` and ``flights``.

    The archive, open log and snapshot are written in that order, with the closing date's ordinal as the
    batch id. This lets an interrupted close be detected and resumed from its archived rows before another
    starts. An uninterrupted close aggregates its cached rows instead of reading them back from storage.
    """
    spark = aircraft.sparkSession
    tables = (outputs.FLIGHT_ARCHIVE, outputs.OPEN_FLIGHTS, outputs.CLOSED_SNAPSHOT)
    archive, open_log, snapshot = (table.at(spark, out_dir) for table in tables)
    totals = None
    for batch_id in (archive.last_batch(), last_day.toordinal()):
        if batch_id <= snapshot.last_batch():
            continue
        close_date = date.fromordinal(batch_id)
        fleet = snapshot.read() if snapshot.exists() else aircraft
        prior_archive = archive.read()
        is_resumed = batch_id == archive.last_batch()
        with cached(
            closing.mark_closed(
                fleet, open_log.read() if open_log.exists() else flights, close_date
            )
        ) as flagged:
            rows = flagged.withColumn(
                "closed_through", when(col("is_closed"), lit(close_date))
            )
            archive.append(rows.filter("is_closed"), batch_id)
            open_log.replace(rows.filter(~col("is_closed")), batch_id)
            remaining_rows = open_log.read() if is_resumed else rows
            totals = materialize(
                closing.aggregate_flight_totals(
                    prior_archive, remaining_rows, close_date
                ),
                "flight-tally",
            )
        snapshot.replace(closing.carry_forward_hours(fleet, totals), batch_id)
    if totals is None:
        totals = closing.aggregate_flight_totals(
            archive.read(), open_log.read(), last_day
        )
    return closing.with_flight_counts(snapshot.read(), totals)


def flight_log_period_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_day: date = LAST_CLOSE,
) -> DataFrame:
    """Archive a period's flights and carry their hours forward into the snapshot to keep the log small.

    A flight is closed if it has a valid date on or before ``last_day`` and a finite duration, and its
    aircraft has finite starting hours. All other rows remain in ``open_flights``, which together with
    ``closed_snapshot`` yields the same totals as the full log. Closing the same or an earlier date is a no-op.

    Returns ``closed_snapshot``, one row per snapshot row, with the ``archived_flights`` and
    ``open_flights`` counts for its aircraft id.
    """
    return close_period(
        *read_tables(spark, data_dir, "aircraft", "flights"), last_day, out_dir
    )
