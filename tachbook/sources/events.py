"""Read storage events from the archive or from raw JSON into a common flat schema.

The columns are ``id``, ``type``, ``event_time`` (UTC), ``bucket``, ``object_name``, ``generation``
and ``size_bytes``. All transformations support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    sha2,
    size,
    unix_millis,
    when,
)

from tachbook.functions.evaluation import with_pushdown_barrier
from tachbook.functions.text import to_bigint
from tachbook.functions.times import from_epoch_millis, rfc3339_to_utc
from tachbook.scaling.sizes import should_repartition, spread
from tachbook.schemas import DELIVERIES
from tachbook.sources.tables import create_stream_reader, read_table, stream_table

_ENVELOPE_DDL = """
    array<struct<id: string, type: string, time: string, seal: string,
        data: struct<bucket: string, name: string, generation: string, size: string>>>
"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def flatten_events(archive_df: DataFrame) -> DataFrame:
    return archive_df.select(
        "id",
        "type",
        "event_time",
        col("data.bucket").alias("bucket"),
        col("data.name").alias("object_name"),
        col("data.generation").alias("generation"),
        col("data.size").alias("size_bytes"),
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_events(read_table(spark, data_dir, "object_events"))


def stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_events(stream_table(spark, data_dir, "object_events"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet archive with either the ``object_events`` schema or the archive stream's flat schema."""
    archive_df = spark.read.parquet(path)
    return flatten_events(archive_df) if "data" in archive_df.columns else archive_df


def read_deliveries(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the stored deliveries, repartitioning if needed to parallelize decoding across all cores."""
    static_df = read_table(spark, data_dir, "event_deliveries")
    deliveries = (
        stream_table(spark, data_dir, "event_deliveries") if streaming else static_df
    )
    return (
        spread(deliveries, "delivery_id")
        if should_repartition(static_df)
        else deliveries
    )


def stream_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Stream Parquet files with the ``event_deliveries`` schema as they arrive in a directory."""
    return create_stream_reader(spark).schema(DELIVERIES).parquet(path)


def _lines_to_deliveries(lines: DataFrame) -> DataFrame:
    return lines.select(
        lit(None).cast("bigint").alias("delivery_id"),
        from_epoch_millis(unix_millis("_metadata.file_modification_time")).alias(
            "received_at"
        ),
        col("value").alias("body"),
    )


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines event files as deliveries with a null ``delivery_id``."""
    return _lines_to_deliveries(spark.read.text(path))


def stream_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream JSON Lines event files as they arrive in a directory; see ``read_event_lines``."""
    return _lines_to_deliveries(create_stream_reader(spark).text(path))


def _body_digest(body: Column) -> Column:
    """Return the body's SHA-256 as an unforgeable sentinel, or an empty string if it cannot close the array."""
    return when(body.contains("]"), sha2(body, 256)).otherwise("")


def _parse_in_envelope(body: Column) -> Column:
    # from_json stops after the first value, so wrap the body in an array ending in a sentinel ("seal").
    # Trailing content or a truncated body then shows up as a third element or a missing sentinel.
    envelope = concat(lit("["), body, lit(',{"seal":"'), _body_digest(body), lit('"}]'))
    return from_json(envelope, _ENVELOPE_DDL, _STRICT_JSON_OPTIONS)


def decode_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse each JSON ``body`` and add the event columns. Missing or unparsable fields are null.

    ``readable`` indicates whether the body is exactly one complete JSON object, and ``has_data``
    whether its ``data`` is an object. Malformed bodies never raise, and no rows are dropped.
    """
    parsed_df = deliveries.select(
        "*", with_pushdown_barrier(_parse_in_envelope(col("body"))).alias("json")
    )
    is_well_formed = (size("json") == 2) & (
        get("json", 1).seal == _body_digest(col("body"))
    )
    event = when(is_well_formed, get("json", 0))
    return parsed_df.withColumn("event", event).select(
        *deliveries.columns,
        col("event").isNotNull().alias("readable"),
        col("event.data").isNotNull().alias("has_data"),
        col("event.id").alias("id"),
        col("event.type").alias("type"),
        rfc3339_to_utc(col("event.time")).alias("event_time"),
        col("event.data.bucket").alias("bucket"),
        col("event.data.name").alias("object_name"),
        to_bigint(col("event.data.generation")).alias("generation"),
        to_bigint(col("event.data.size")).alias("size_bytes"),
    )
