"""Job run monitoring from storage events: sessionization and overdue upload alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    when,
)

from tachbook import outputs
from tachbook.functions import objects
from tachbook.functions.times import time_bucket_index
from tachbook.operators.notifications import FLEET_ROUTE, Route, filter_by_route
from tachbook.operators.runs import is_upload
from tachbook.scaling.skew import skew_join
from tachbook.sources.events import stream_events
from tachbook.streaming.runner import StreamJob, deduplicate_stream, start_table_sink
from tachbook.workspace import materialize

_COUNTS = ("event_count", "upload_count", "marker_count")
_UPLOAD = ("upload_id", "table_name", "uploaded_at", "deadline")


def start_run_sessions(
    events: DataFrame,
    out_dir: str | None,
    gap: timedelta = timedelta(minutes=30),
    route: Route = FLEET_ROUTE,
    every: str | None = None,
) -> StreamJob:
    """Sessionize each table's deduplicated events into ``run_sessions``, splitting on gaps over ``gap``.

    Events in a time bucket of length ``gap`` always share a session, so each batch is pre-aggregated to
    one interval per table and bucket before sorting. Spark's ``session_window`` would need a watermark
    and would sort all events of a high-volume table in one task.
    """
    sessions = outputs.RUN_SESSIONS.at(events.sparkSession, out_dir)
    object_name = col("object_name")
    event_time = col("event_time")
    activity = (
        filter_by_route(events, route)
        .filter(
            event_time.isNotNull() & objects.is_in_area(object_name, *objects.AREAS)
        )
        .select(
            "id",
            event_time,
            objects.path_segment(object_name, 1).alias("table_name"),
            is_upload().alias("is_upload"),
            objects.is_marker(object_name).alias("is_marker"),
        )
    )

    def update_sessions(batch_df: DataFrame, batch: int) -> None:
        intervals = batch_df.groupBy(
            "table_name", time_bucket_index(event_time, gap).alias("slot")
        ).agg(
            F.min(event_time).alias("started_at"),
            F.max(event_time).alias("ended_at"),
            count("*").alias("event_count"),
            count_if("is_upload").alias("upload_count"),
            count_if("is_marker").alias("marker_count"),
        )
        new_intervals = materialize(intervals.drop("slot"), "spans")
        is_merge_candidate = (
            col("ended_at")
            >= new_intervals.agg(F.min("started_at") - lit(gap)).scalar()
        )
        existing_sessions = sessions.read(
            new_intervals.select("table_name").distinct(), lasting=is_merge_candidate
        )
        sessions.merge(
            _compute_session_changes(existing_sessions, new_intervals, gap), batch
        )

    return start_table_sink(
        deduplicate_stream(activity, activity.columns), sessions, update_sessions, every
    )


def _compute_session_changes(
    existing_sessions: DataFrame, new: DataFrame, gap: timedelta
) -> DataFrame:
    """Return sessions created, extended or merged by ``new`` intervals, and tombstones for superseded ones."""
    window = Window.partitionBy("table_name").orderBy("started_at", "is_new")
    gap_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    session_start = when(
        gap_end.isNull() | (col("started_at") > gap_end), col("started_at")
    )
    intervals = (
        existing_sessions.withColumn("is_new", lit(False))
        .unionByName(new.withColumn("is_new", lit(True)))
        .withColumn("opening", session_start)
        .withColumn(
            "opening",
            F.max("opening").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    upserts = (
        intervals.groupBy("table_name", col("opening").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            *(F.sum(count_col).alias(count_col) for count_col in _COUNTS),
            bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
    )
    tombstones = intervals.filter(
        ~col("is_new") & (col("started_at") != col("opening"))
    ).drop("opening")
    return upserts.unionByName(tombstones).withColumn("removed", ~col("is_new"))


def start_overdue_alerts(
    events: DataFrame,
    out_dir: str | None,
    sla: timedelta = timedelta(hours=6),
    route: Route = FLEET_ROUTE,
    every: str | None = None,
) -> StreamJob:
    """Track uploads that are not followed by a completion marker for their table within ``sla``.

    An alert is raised when the maximum event time seen passes the deadline, and retracted if an on-time
    marker arrives late. All state is held in two tables: ``unanswered_uploads``, and
    ``marker_timeline`` with each table's first and last marker per time bucket of length ``sla``.
    Duplicate events do not affect alerts.
    """
    spark = events.sparkSession
    timeline = outputs.MARKER_TIMELINE.at(spark, out_dir)
    pending_uploads = outputs.UNANSWERED_UPLOADS.at(spark, out_dir)
    object_name = col("object_name")
    event_time = col("event_time")
    is_monitored = route.matches() & (is_upload() | objects.is_marker(object_name))
    run_events = events.filter(event_time.isNotNull()).select(
        when(route.matches() & is_upload(), col("id")).alias("upload_id"),
        when(is_monitored, objects.is_marker(object_name)).alias("is_marker"),
        when(is_monitored, objects.path_segment(object_name, 1)).alias("table_name"),
        when(is_monitored, time_bucket_index(event_time, sla)).alias("slot"),
        event_time,
    )

    def update_alerts(batch_df: DataFrame, batch: int) -> None:
        summary = batch_df.groupBy("upload_id", "is_marker", "table_name", "slot").agg(
            F.min(event_time).alias("first"), F.max(event_time).alias("last")
        )
        new = materialize(summary, "steps")
        timeline.append(
            _build_timeline_rows(new).withColumn("batch", lit(batch)), batch
        )
        pending_uploads.merge(
            _compute_alert_changes(
                pending_uploads.read(), new, timeline.read(), batch, sla
            ),
            batch,
        )

    job = start_table_sink(run_events, pending_uploads, update_alerts, every)
    return StreamJob(
        job.query, lambda: pending_uploads.read().filter("overdue").select(*_UPLOAD)
    )


def _build_timeline_rows(new: DataFrame) -> DataFrame:
    """Return a batch's marker time buckets, plus its event time range in a row with a null ``table_name``."""
    time_range = new.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return new.filter("is_marker").unionByName(time_range, allowMissingColumns=True)


def _get_event_time_bounds(timeline: DataFrame, batch: int) -> list[Column]:
    """Return the maximum event time and the cutoff before which this batch has no effect.

    The cutoff is the earlier of the previous maximum event time and this batch's minimum event time.
    """
    previous_max_time = F.max(when(col("batch") < batch, col("last")))
    batch_min_time = F.min(when(col("batch") == batch, col("first")))
    bounds = (F.max("last"), least(previous_max_time, batch_min_time))
    bounds_df = timeline.filter(col("table_name").isNull()).agg(
        *(bound.cast("string") for bound in bounds)
    )
    return [
        lit(timestamp_str).cast("timestamp_ntz") for timestamp_str in bounds_df.first()
    ]


def _compute_alert_changes(
    pending_uploads: DataFrame,
    new: DataFrame,
    timeline: DataFrame,
    batch: int,
    sla: timedelta,
) -> DataFrame:
    """Return the uploads that this batch adds, resolves or marks as overdue."""
    max_event_time, cutoff = _get_event_time_bounds(timeline, batch)
    uploaded_at = col("uploaded_at")
    deadline = col("deadline")
    new_uploads = new.filter(~col("is_marker")).select(
        "upload_id",
        "table_name",
        col("first").alias("uploaded_at"),
        (col("first") + lit(sla)).alias("deadline"),
    )
    # The SLA window covers the end of the upload's time bucket and the start of the next, so it contains
    # a marker if and only if it contains the first or last marker of one of those two buckets.
    upload_time_bucket = time_bucket_index(uploaded_at, sla)
    candidate_uploads = (
        pending_uploads.filter(deadline >= cutoff)
        .unionByName(new_uploads, allowMissingColumns=True)
        .withColumn("slot", explode(array(upload_time_bucket, upload_time_bucket + 1)))
    )
    marker_bounds = (
        timeline.filter(col("last") >= cutoff - lit(sla))
        .groupBy("table_name", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    within_sla = col("first").between(uploaded_at, deadline) | col("last").between(
        uploaded_at, deadline
    )
    is_stored = col("was_overdue").isNotNull()
    is_removed = col("removed")
    return (
        skew_join(candidate_uploads, marker_bounds, ["table_name", "slot"], "left")
        .groupBy(*_UPLOAD)
        .agg(
            F.max("overdue").alias("was_overdue"),
            (count_if(within_sla) > 0).alias("removed"),
        )
        .withColumn("overdue", deadline < max_event_time)
        .filter(
            when(is_removed, is_stored).otherwise(
                ~col("overdue").eqNullSafe(col("was_overdue"))
            )
        )
    )


def run_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    route: Route = FLEET_ROUTE,
    every: str | None = None,
) -> DataFrame:
    """Reconstruct job runs by sessionizing storage events, and show which runs wrote a marker.

    A table's routed events form one session until a gap of more than 30 minutes; a late event can merge
    two sessions. Returns ``run_sessions``: ``table_name``, ``started_at``, ``ended_at``,
    ``event_count``, ``upload_count`` and ``marker_count``.
    """
    return start_run_sessions(
        stream_events(spark, data_dir), out_dir, route=route, every=every
    ).result()


def overdue_upload_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    route: Route = FLEET_ROUTE,
    every: str | None = None,
) -> DataFrame:
    """Alert on uploads whose table does not complete within six hours, since runs fail silently.

    Deadlines are checked against the maximum event time, and an on-time marker that arrives late retracts
    its alerts. Returns the active alerts: ``upload_id``, ``table_name``, ``uploaded_at`` and ``deadline``.
    """
    return start_overdue_alerts(
        stream_events(spark, data_dir), out_dir, route=route, every=every
    ).result()
