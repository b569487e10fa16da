"""Stateless transforms from storage events to table-ready messages, for batch and streaming DataFrames."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tachbook.functions import objects
from tachbook.functions.text import is_missing
from tachbook.sources.events import decode_deliveries


@dataclass(frozen=True)
class Route:
    """The event type and bucket that an event must match to reach the notifier."""

    event_type: str
    bucket: str

    def __post_init__(self) -> None:
        if not self.event_type or not self.bucket:
            raise ValueError("A route needs an event type and a bucket")

    def matches(self) -> Column:
        return (col("type") == self.event_type) & (col("bucket") == self.bucket)


FLEET_ROUTE = Route(objects.FINALIZED, "fleet")


def filter_by_route(events: DataFrame, route: Route = FLEET_ROUTE) -> DataFrame:
    return events.filter(route.matches())


def filter_named_events(events: DataFrame) -> DataFrame:
    """Return events whose object name is neither null nor empty."""
    return events.filter(col("object_name") != "")


def filter_marker_events(events: DataFrame) -> DataFrame:
    """Return completion marker events with the ``table_name`` taken from each marker's path."""
    object_name = col("object_name")
    return events.filter(objects.is_marker(object_name)).withColumn(
        "table_name", objects.path_segment(object_name, 1)
    )


def build_notifications(
    events: DataFrame,
    route: Route = FLEET_ROUTE,
    template: str = objects.COMPLETION_MESSAGE,
) -> DataFrame:
    """Return one row per routed marker event, including duplicates, with its ``message`` and the
    encoded payload as ``value``."""
    message = objects.format_completion_message(col("table_name"), template)
    return filter_marker_events(filter_by_route(events, route)).withColumns(
        {"message": message, "value": objects.encode_payload(message)}
    )


def may_contain_marker(body: Column) -> Column:
    """Prefilter without parsing: a marker's JSON must contain ``_SUCCESS`` or a Unicode escape."""
    return body.contains("_SUCCESS") | body.contains("\\u")


def build_notifications_from_deliveries(
    deliveries: DataFrame,
    route: Route = FLEET_ROUTE,
    template: str = objects.COMPLETION_MESSAGE,
) -> DataFrame:
    """Apply ``build_notifications`` to raw deliveries, parsing only bodies that may contain a marker."""
    candidates = deliveries.filter(may_contain_marker(col("body")))
    return build_notifications(decode_deliveries(candidates), route, template)


def build_audit_log(
    events: DataFrame, route: Route = FLEET_ROUTE, scheme: str = objects.URI_SCHEME
) -> DataFrame:
    """Return the notifier's disposition and the object URI for each routed event."""
    object_name = col("object_name")
    return filter_by_route(events, route).select(
        "id",
        objects.disposition(object_name).alias("disposition"),
        objects.object_uri(col("bucket"), object_name, scheme).alias("object_uri"),
        objects.extract_marker_table(object_name).alias("table_name"),
    )


def dead_letters(deliveries: DataFrame) -> DataFrame:
    """Return unprocessable deliveries with the first validation failure and the original body."""
    reason = (
        when(is_missing(col("body")), "empty_body")
        .when(~col("readable"), "malformed")
        .when(is_missing(col("type")), "missing_type")
        .when(~col("has_data"), "missing_data")
        .when(is_missing(col("bucket")), "missing_bucket")
        .when(is_missing(col("object_name")), "missing_name")
    )
    return (
        decode_deliveries(deliveries)
        .select("delivery_id", "received_at", reason.alias("reason"), "body")
        .filter(col("reason").isNotNull())
    )


def find_near_miss_markers(events: DataFrame, route: Route = FLEET_ROUTE) -> DataFrame:
    """Return distinct events for marker-like objects that trigger no notification, with the reason."""
    object_name = col("object_name")
    bucket_reason = when(~col("bucket").eqNullSafe(route.bucket), "wrong_bucket")
    reason = coalesce(objects.invalid_marker_reason(object_name), bucket_reason)
    return (
        events.filter(
            (col("type") == route.event_type) & object_name.rlike("(?i)_SUCCESS")
        )
        .select("id", "bucket", "object_name", reason.alias("reason"))
        .filter(col("reason").isNotNull())
        .distinct()
    )
