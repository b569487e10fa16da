"""Object versions and storage usage, derived from events without listing the bucket.

A version is one generation of an object. It is live from creation until it is archived (for example
by an overwrite) or deleted. An archived version uses storage until it is deleted.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    substring_index,
    when,
    zeroifnull,
)

from tachbook.functions import objects

# Age at which the bucket's lifecycle policy deletes a version.
RETENTION = timedelta(days=30)

_VERSION_KEYS = ["bucket", "object_name", "generation"]


def latest_event_time(events: DataFrame) -> Column:
    """Return the latest event timestamp, which reports use as the current time."""
    return events.agg(F.max("event_time")).scalar()


def _is_creation() -> Column:
    return col("type") == objects.FINALIZED


def _is_change(*change_types: str) -> Column:
    return substring_index("type", ".", -1).isin(*change_types) & col("type").contains(
        "."
    )


def get_object_versions(events: DataFrame, *removal_types: str) -> DataFrame:
    """Return each version's size, write time, and ``created`` and ``removed`` flags. A version is removed
    by any event whose type ends in one of ``removal_types``. Also supports streaming DataFrames.
    """
    is_creation = _is_creation()
    return (
        events.dropna(subset=_VERSION_KEYS)
        .groupBy(*_VERSION_KEYS)
        .agg(
            bool_or(is_creation).alias("created"),
            bool_or(_is_change(*removal_types)).alias("removed"),
            F.max(when(is_creation, col("size_bytes"))).alias("size_bytes"),
            F.max(when(is_creation, col("event_time"))).alias("written_at"),
        )
    )


def compute_version_lifetimes(events: DataFrame) -> DataFrame:
    """Return each version's size and the times it was written, stopped being live and was deleted.

    Versions without a creation timestamp are excluded. Timestamps before creation are clamped to the
    creation time, and events without a timestamp can only contribute the size.
    """
    written_at = col("written_at")

    def first_event_time(condition: Column) -> Column:
        return F.min(when(condition, col("event_time")))

    def clamp_to_creation_time(timestamp: Column) -> Column:
        return when(timestamp < written_at, written_at).otherwise(timestamp)

    return (
        events.dropna(subset=_VERSION_KEYS)
        .groupBy(*_VERSION_KEYS)
        .agg(
            zeroifnull(F.max(when(_is_creation(), col("size_bytes")))).alias(
                "size_bytes"
            ),
            first_event_time(_is_creation()).alias("written_at"),
            first_event_time(_is_change("archived", "deleted")).alias("retired_at"),
            first_event_time(_is_change("deleted")).alias("deleted_at"),
        )
        .filter(written_at.isNotNull())
        .withColumns(
            {
                name: clamp_to_creation_time(col(name))
                for name in ("retired_at", "deleted_at")
            }
        )
    )


def compute_daily_footprint(events: DataFrame) -> DataFrame:
    """Compute bytes written, deleted and stored at end of day per bucket and area, for days with changes."""
    change_columns = ["written_at", "retired_at", "deleted_at"]
    written_bytes, retired_bytes, deleted_bytes = (col(name) for name in change_columns)
    cumulative_window = (
        Window.partitionBy("bucket", "area")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def sum_bytes(change: str) -> Column:
        return F.sum(
            when(col("change") == change, col("size_bytes")).otherwise(0)
        ).alias(change)

    return (
        compute_version_lifetimes(events)
        .withColumn("area", objects.area(col("object_name")))
        .unpivot(["bucket", "area", "size_bytes"], change_columns, "change", "time")
        .filter(col("time").isNotNull())
        .groupBy("bucket", "area", col("time").cast("date").alias("day"))
        .agg(*map(sum_bytes, change_columns))
        .select(
            "bucket",
            "area",
            "day",
            written_bytes.alias("written_bytes"),
            deleted_bytes.alias("deleted_bytes"),
            F.sum(written_bytes - retired_bytes)
            .over(cumulative_window)
            .alias("live_bytes"),
            F.sum(retired_bytes - deleted_bytes)
            .over(cumulative_window)
            .alias("archived_bytes"),
        )
    )


def audit_retention(
    events: DataFrame,
    retention: timedelta = RETENTION,
    grace_period: timedelta = timedelta(days=1),
    notice_period: timedelta = timedelta(days=7),
) -> DataFrame:
    """Audit stored versions per bucket and area against a policy that deletes them after ``retention``.

    A version is overdue once it is older than ``retention`` plus ``grace_period``. A live version that is
    not overdue counts as expiring if it reaches the retention age by the end of ``notice_period``.
    """
    expires_at = col("written_at") + lit(retention)
    now = col("now")
    is_overdue = expires_at + lit(grace_period) < now
    is_expiring = (
        col("retired_at").isNull()
        & ~is_overdue
        & (expires_at <= now + lit(notice_period))
    )
    return (
        compute_version_lifetimes(events)
        .filter(col("deleted_at").isNull())
        .withColumn("now", latest_event_time(events))
        .groupBy("bucket", objects.area(col("object_name")).alias("area"))
        .agg(
            count("*").alias("stored_versions"),
            F.sum("size_bytes").alias("stored_bytes"),
            count_if(is_overdue).alias("overdue_versions"),
            F.sum(when(is_overdue, col("size_bytes")).otherwise(0)).alias(
                "overdue_bytes"
            ),
            count_if(is_expiring).alias("expiring_live_versions"),
            F.min("written_at").alias("oldest_written_at"),
        )
    )
