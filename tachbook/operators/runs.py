"""Job run metrics derived from storage events: freshness, latency, abandoned files and overlaps.

Events are skewed: one table may account for a third of them, so no window spans all of a table's events.
Events are sorted within short time buckets, and only one summary row per time bucket is sorted per table.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from tachbook.functions import objects
from tachbook.functions.times import seconds_between, time_bucket_index
from tachbook.operators.notifications import (
    FLEET_ROUTE,
    Route,
    filter_marker_events,
    filter_by_route,
)
from tachbook.operators.versions import (
    RETENTION,
    latest_event_time,
    compute_version_lifetimes,
    get_object_versions,
)
from tachbook.scaling.running import with_preceding_aggregate
from tachbook.workspace import materialize

TIME_BUCKET_SIZE = timedelta(minutes=1)


def _filter_timestamped_events(events: DataFrame) -> DataFrame:
    return events.filter(col("event_time").isNotNull())


def is_upload() -> Column:
    return objects.is_in_area(col("object_name"), objects.UPLOAD_AREA)


def compute_freshness(
    events: DataFrame,
    stale_after: timedelta = timedelta(days=7),
    route: Route = FLEET_ROUTE,
) -> DataFrame:
    """Compute each table's completion count, longest gap between completions and staleness. A table is
    stale if its last completion is more than ``stale_after`` older than the latest event of any type.
    """
    event_time = col("event_time")
    time_bucket_window = Window.partitionBy("table_name", "slot").orderBy(event_time)
    table_window = Window.partitionBy("table_name").orderBy("slot")
    return (
        filter_marker_events(_filter_timestamped_events(filter_by_route(events, route)))
        .select("id", "table_name", event_time)
        .distinct()
        .withColumn("slot", time_bucket_index(event_time, TIME_BUCKET_SIZE))
        .withColumn(
            "gap", seconds_between(lag(event_time).over(time_bucket_window), event_time)
        )
        .groupBy("table_name", "slot")
        .agg(
            count("*").alias("completions"),
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
            F.max("gap").alias("gap_inside"),
        )
        .withColumn(
            "gap_before", seconds_between(lag("last").over(table_window), col("first"))
        )
        .groupBy("table_name")
        .agg(
            F.sum("completions").alias("completions"),
            F.max("last").alias("last_completed_at"),
            F.max(greatest("gap_inside", "gap_before")).alias("longest_gap_seconds"),
        )
        .withColumn(
            "stale",
            col("last_completed_at") + lit(stale_after) < latest_event_time(events),
        )
    )


def compute_upload_latency(events: DataFrame, route: Route = FLEET_ROUTE) -> DataFrame:
    """Compute the latency from each upload to its table's first marker at or after the upload time.

    This forward as-of join takes a running minimum of each table's markers in descending time order.
    """
    object_name = col("object_name")
    event_time = col("event_time")
    uploads_and_markers = (
        _filter_timestamped_events(filter_by_route(events, route))
        .filter(is_upload() | objects.is_marker(object_name))
        .select(
            "id",
            event_time,
            objects.path_segment(object_name, 1).alias("table_name"),
            objects.is_marker(object_name).alias("is_marker"),
        )
        .distinct()
    )
    with_next_marker = with_preceding_aggregate(
        materialize(uploads_and_markers, "uploads-and-markers"),
        keys=["table_name"],
        slot=-time_bucket_index(event_time, TIME_BUCKET_SIZE),
        order=[desc(event_time), desc("is_marker")],
        value=when(col("is_marker"), struct(event_time, "id")),
        best=F.min,
    )
    next_marker = col("best_before")
    return with_next_marker.filter(~col("is_marker")).select(
        col("id").alias("upload_id"),
        "table_name",
        event_time.alias("uploaded_at"),
        next_marker["id"].alias("marker_id"),
        next_marker["event_time"].alias("completed_at"),
        seconds_between(event_time, next_marker["event_time"]).alias("wait_seconds"),
    )


def _filter_staging_events(events: DataFrame) -> DataFrame:
    """Return events for files under ``staging/<table>/<run>/``."""
    return events.filter(
        objects.is_in_area(col("object_name"), objects.STAGING_AREA, depth=2)
    )


def _run_keys() -> list[Column]:
    object_name = col("object_name")
    return [
        col("bucket"),
        objects.path_segment(object_name, 1).alias("table_name"),
        objects.path_segment(object_name, 2).alias("run_name"),
    ]


def find_abandoned_runs(
    events: DataFrame, grace_period: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find runs with undeleted staged files, the latest of which is older than ``grace_period``."""
    return (
        get_object_versions(_filter_staging_events(events), "deleted")
        .filter(col("created") & ~col("removed"))
        .groupBy(*_run_keys())
        .agg(
            count("*").alias("object_count"),
            zeroifnull(F.sum("size_bytes")).alias("size_bytes"),
            F.max("written_at").alias("last_written_at"),
        )
        .filter(col("last_written_at") + lit(grace_period) < latest_event_time(events))
    )


def build_run_history(events: DataFrame, retention: timedelta = RETENTION) -> DataFrame:
    """Return each run's start, end, size and idle time since the table's earlier runs.

    A run lasts from its first staged write until its last staged file is deleted, with no maximum duration.
    Deletions at or after the ``retention`` age count as lifecycle expiry, not as cleanup by the run. To avoid
    a self-join, each run is compared only with the earlier run that has the latest end time.
    """
    written_at = col("written_at")
    deleted_at = col("deleted_at")
    has_expired = deleted_at >= written_at + lit(retention)
    last_activity_at = when(~has_expired, deleted_at).otherwise(written_at)
    cleanup_status = when(bool_or(deleted_at.isNull()), "pending").when(
        bool_or(has_expired), "expired"
    )
    runs = (
        compute_version_lifetimes(_filter_staging_events(events))
        .groupBy(*_run_keys())
        .agg(
            F.min(written_at).alias("started_at"),
            F.max(last_activity_at).alias("ended_at"),
            count("*").alias("staged_files"),
            F.sum("size_bytes").alias("staged_bytes"),
            cleanup_status.otherwise("own").alias("cleanup"),
        )
    )
    started_at = col("started_at")
    previous_run = col("best_before")
    with_previous_run = with_preceding_aggregate(
        materialize(runs, "runs"),
        keys=["bucket", "table_name"],
        slot=time_bucket_index(started_at, TIME_BUCKET_SIZE),
        order=[started_at, "run_name"],
        value=struct("ended_at", "run_name"),
    )
    idle_seconds = seconds_between(previous_run["ended_at"], started_at)
    return with_previous_run.select(
        *runs.columns,
        previous_run["run_name"].alias("previous_run"),
        idle_seconds.alias("idle_seconds"),
        coalesce(idle_seconds < 0, lit(False)).alias("overlapping"),
    )
