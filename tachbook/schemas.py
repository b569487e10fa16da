"""Explicit schemas for the inputs and the published status table. Schemas are never inferred."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

AIRCRAFT = (
    StructType()
    .add("aircraft_id", StringType())
    .add("model", StringType())
    .add("initial_total_flight_hours", DoubleType())
)

FLIGHTS = (
    StructType()
    .add("flight_id", StringType())
    .add("aircraft_id", StringType())
    .add("flight_date", StringType())
    .add("flight_duration_hours", DoubleType())
)

# A merged log adds lineage columns for uploaded rows; they are null for the log's original rows.
MERGED_LOG = (
    StructType(list(FLIGHTS))
    .add("source_file", StringType())
    .add("uploaded_at", TimestampNTZType())
    .add("line_no", LongType())
)

STATUS = (
    StructType()
    .add("aircraft_id", StringType(), nullable=False)
    .add("model", StringType())
    .add("updated_total_flight_hours", DoubleType())
)

UPLOADS = (
    StructType()
    .add("file_name", StringType())
    .add("uploaded_at", TimestampNTZType())
    .add("content", StringType())
)

OBJECT_EVENTS = (
    StructType()
    .add("id", StringType())
    .add("type", StringType())
    .add("event_time", TimestampNTZType())
    .add(
        "data",
        StructType()
        .add("bucket", StringType())
        .add("name", StringType())
        .add("generation", LongType())
        .add("size", LongType()),
    )
)

DELIVERIES = (
    StructType()
    .add("delivery_id", LongType())
    .add("received_at", TimestampNTZType())
    .add("body", StringType())
)

MAINTENANCE_CHECKS = (
    StructType()
    .add("check_id", LongType())
    .add("aircraft_id", StringType())
    .add("check_type", StringType())
    .add("done_on", DateType())
)

CHECK_INTERVALS = (
    StructType()
    .add("model", StringType())
    .add("check_type", StringType())
    .add("interval_hours", DoubleType())
)

INPUT_TABLES = {
    "aircraft": AIRCRAFT,
    "flights": FLIGHTS,
    "aircraft_files": UPLOADS,
    "flight_files": UPLOADS,
    "object_events": OBJECT_EVENTS,
    "event_deliveries": DELIVERIES,
    "maintenance_checks": MAINTENANCE_CHECKS,
    "check_intervals": CHECK_INTERVALS,
}
