"""Reports on job runs and storage usage, derived from storage events."""

from pyspark.sql import DataFrame, SparkSession

from tachbook.operators import runs, versions
from tachbook.operators.notifications import FLEET_ROUTE, Route
from tachbook.sources.events import read_events


def table_freshness(
    spark: SparkSession, data_dir: str, route: Route = FLEET_ROUTE
) -> DataFrame:
    """Report each output table's last completion and flag staleness, which markers alone do not show.

    Marker events are deduplicated and must have a timestamp. Returns, per ``table_name``, the number of
    ``completions``, ``last_completed_at``, the ``longest_gap_seconds`` between consecutive completions,
    and ``stale``, which is true if there was no completion in the week before the latest archived event.
    """
    return runs.compute_freshness(read_events(spark, data_dir), route=route)


def upload_to_marker_latency(
    spark: SparkSession, data_dir: str, route: Route = FLEET_ROUTE
) -> DataFrame:
    """Compute the latency from each raw upload to the next completion of its table.

    An upload is a routed event under ``raw_data/<table>/``. Returns one row per upload, with
    ``upload_id``, ``table_name`` and ``uploaded_at``; ``marker_id``, ``completed_at`` and
    ``wait_seconds`` are null if there is no subsequent marker yet.
    """
    return runs.compute_upload_latency(read_events(spark, data_dir), route)


def abandoned_staging_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect silently failed table writes from their orphaned staging files, and report their size.

    A run is a ``staging/<table>/<run>/`` directory. It is abandoned if it has undeleted files and the
    newest is over a day older than the latest archived event. Returns ``bucket``, ``table_name``,
    ``run_name``, and the ``object_count``, ``size_bytes`` and ``last_written_at`` of those files.
    """
    return runs.find_abandoned_runs(read_events(spark, data_dir))


def table_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's runs and flag overlapping runs, which may have overwritten another run's output.

    A run lasts from its first staged file until it deletes the last. Returns ``bucket``, ``table_name``,
    ``run_name``, ``started_at``, ``ended_at``, ``staged_files`` and ``staged_bytes``. ``cleanup`` is
    ``pending`` while any file remains, ``expired`` if the 30-day retention policy deleted one, and ``own``
    otherwise. ``previous_run`` is the earlier run with the latest end time, and ``idle_seconds`` is the
    gap since it ended, negative if ``overlapping``.
    """
    return runs.build_run_history(read_events(spark, data_dir))


def daily_storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily storage usage, including the bytes retained only by object versioning.

    Only versions whose creation is in the event archive are counted. Returns one row per ``bucket``,
    ``area`` (raw_data, staging, processed or other) and ``day`` with a change, containing ``written_bytes``,
    ``deleted_bytes``, and the end-of-day ``live_bytes`` and ``archived_bytes`` (overwritten versions).
    """
    return versions.compute_daily_footprint(read_events(spark, data_dir))


def retention_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit object versions against the 30-day retention policy and count live files about to expire.

    Returns, per ``bucket`` and ``area``: ``stored_versions`` and ``stored_bytes``; ``overdue_versions``
    and ``overdue_bytes`` (over 31 days old); ``expiring_live_versions`` (current versions due for
    deletion within a week); and ``oldest_written_at``.
    """
    return versions.audit_retention(read_events(spark, data_dir))
