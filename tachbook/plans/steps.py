"""Individual steps of the status update and the notifier, for debugging unexpected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tachbook.functions import objects
from tachbook.functions.hours import add_hours, zero_if_null
from tachbook.operators import notifications, status
from tachbook.schemas import AIRCRAFT, FLIGHTS, STATUS
from tachbook.sinks.messages import hex_encode_payloads
from tachbook.sinks.publish import enforce_schema
from tachbook.sources.csv import parse_uploads
from tachbook.sources.events import read_events
from tachbook.sources.tables import read_tables


def snapshot_with_recent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the snapshot to each aircraft's logged hours, which are null if there are none."""
    aircraft, flights = read_tables(spark, data_dir, "aircraft", "flights")
    return status.join_recent_hours(aircraft, status.sum_recent_hours(flights))


def credited_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged hours credited to each snapshot row, defaulting to zero."""
    recent = col("recent_flight_hours")
    return snapshot_with_recent_hours(spark, data_dir).select(
        "aircraft_id", recent, zero_if_null(recent).alias("recent_hours_cleaned")
    )


def total_hours_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial, recent and updated total hours for each snapshot row."""
    initial = col("initial_total_flight_hours")
    recent = col("recent_flight_hours")
    return snapshot_with_recent_hours(spark, data_dir).select(
        "aircraft_id",
        initial,
        recent,
        add_hours(initial, recent).alias("updated_total_flight_hours"),
    )


def projected_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the joined rows to the three published columns."""
    return status.project_status(snapshot_with_recent_hours(spark, data_dir))


def first_status_rows(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first ``rows`` status rows, sorted by all columns with nulls last."""
    return status.get_first_rows(projected_status(spark, data_dir), rows)


def checked_upload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status from uploaded files and enforce the published schema. A null id fails the job."""
    aircraft, flights = read_tables(spark, data_dir, "aircraft_files", "flight_files")
    status_df = status.update_status(
        parse_uploads(aircraft, AIRCRAFT), parse_uploads(flights, FLIGHTS)
    )
    return enforce_schema(status_df, STATUS)


def routed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived events that are routed to the notifier."""
    return notifications.filter_by_route(read_events(spark, data_dir)).select(
        "id", "type", "bucket", "object_name"
    )


def named_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived events with a non-empty object name."""
    return notifications.filter_named_events(read_events(spark, data_dir)).select(
        "id", "bucket", "object_name"
    )


def marker_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived completion marker events, regardless of event type or bucket."""
    return notifications.filter_marker_events(read_events(spark, data_dir)).select(
        "id", "bucket", "object_name"
    )


def marker_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table name for each marker event."""
    return notifications.filter_marker_events(read_events(spark, data_dir)).select(
        "id", "table_name"
    )


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notification message for each routed marker event."""
    return notifications.build_notifications(read_events(spark, data_dir)).select(
        "id", "message"
    )


def message_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hex-encoded notification payload for each routed marker event."""
    return hex_encode_payloads(
        notifications.build_notifications(read_events(spark, data_dir)), "id"
    )


def object_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object URI for each event with an object name, or null if the bucket is missing."""
    uri = objects.object_uri(col("bucket"), col("object_name"))
    return named_events(spark, data_dir).select("id", uri.alias("object_uri"))


def name_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how the notifier would handle each archived event's object name, ignoring routing."""
    disposition = objects.disposition(col("object_name"))
    return read_events(spark, data_dir).select("id", disposition.alias("disposition"))
