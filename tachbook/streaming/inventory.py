"""Streaming views of the object store: hourly event counts and the live object inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from tachbook import outputs
from tachbook.functions.objects import disposition
from tachbook.functions.times import hour_start
from tachbook.operators.notifications import FLEET_ROUTE, Route, filter_named_events
from tachbook.operators.versions import get_object_versions
from tachbook.sources.events import stream_events
from tachbook.streaming.runner import StreamJob, start_table_sink


def start_hourly_counts(
    events: DataFrame,
    out_dir: str | None,
    route: Route = FLEET_ROUTE,
    every: str | None = None,
) -> StreamJob:
    """Upsert event counts into ``hourly_counts``. State holds one row per hour and disposition."""
    table = outputs.HOURLY_COUNTS.at(events.sparkSession, out_dir)
    disposition_col = when(route.matches(), disposition(col("object_name"))).otherwise(
        "not_routed"
    )
    counts = (
        events.filter(col("event_time").isNotNull())
        .groupBy(
            hour_start(col("event_time")).alias("hour_start"),
            disposition_col.alias("disposition"),
        )
        .agg(
            count("*").alias("event_count"),
            F.sum(zeroifnull("size_bytes")).alias("size_bytes"),
        )
    )
    return start_table_sink(counts, table, table.merge, every)


def start_inventory(
    events: DataFrame, out_dir: str | None, every: str | None = None
) -> StreamJob:
    """Merge the latest version of each object into ``live_objects``.

    State is keyed by object version, so a removal that arrives before its create event is retained and
    a frequently overwritten object is distributed across tasks.
    """
    inventory = outputs.LIVE_OBJECTS.at(events.sparkSession, out_dir)
    versions = (
        get_object_versions(filter_named_events(events), "deleted", "archived")
        .filter("created")
        .drop("created")
    )

    def merge_latest_versions(batch_df: DataFrame, batch_id: int) -> None:
        latest_version = F.max(
            struct("generation", "removed", "size_bytes", "written_at")
        ).alias("newest")
        latest_per_object = batch_df.groupBy(*inventory.keys).agg(latest_version)
        inventory.merge(latest_per_object.select(*inventory.keys, "newest.*"), batch_id)

    return start_table_sink(versions, inventory, merge_latest_versions, every)


def hourly_disposition_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    route: Route = FLEET_ROUTE,
    every: str | None = None,
) -> DataFrame:
    """Count storage events by hour and disposition for live monitoring of the notifier.

    Duplicates are counted, events with a null event time are dropped, and a late event updates the hour
    it belongs to. Returns ``hourly_counts``: ``hour_start``, ``disposition`` (not_routed, missing_name,
    notify or ignored), ``event_count`` and ``size_bytes``.
    """
    return start_hourly_counts(
        stream_events(spark, data_dir), out_dir, route, every
    ).result()


def live_objects_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain an inventory of live objects from storage events, without listing buckets.

    An object is live while its latest version is neither deleted nor archived; older versions are
    never restored. Returns ``live_objects``: ``bucket``, ``object_name``, ``generation``,
    ``size_bytes`` and ``written_at``.
    """
    return start_inventory(stream_events(spark, data_dir), out_dir, every).result()
