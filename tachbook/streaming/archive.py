"""Typed archive of storage events for replays and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tachbook import outputs
from tachbook.sources.events import decode_deliveries, read_deliveries
from tachbook.streaming.runner import StreamJob, start_stream


def start_archive(
    deliveries: DataFrame, out_dir: str | None, every: str | None = None
) -> StreamJob:
    """Start a stateless stream that decodes deliveries and appends the readable ones to ``event_archive``."""
    archive = outputs.EVENT_ARCHIVE.at(deliveries.sparkSession, out_dir)
    events = decode_deliveries(deliveries).filter("readable")
    writer = archive.stream_writer(
        events.withColumn("received_on", col("received_at").cast("date"))
    )
    return StreamJob(
        start_stream(archive.spark, writer, archive.path, every), archive.read
    )


def event_archive_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Decode raw deliveries into a typed archive, so that replays and audits need not parse JSON.

    Every body that is a single complete JSON object is archived, including redeliveries; missing or
    malformed fields are null. Returns ``event_archive``: ``delivery_id``, ``received_on``, ``id``,
    ``type``, ``event_time`` in UTC, ``bucket``, ``object_name``, ``generation`` and ``size_bytes``.
    """
    return start_archive(
        read_deliveries(spark, data_dir, streaming=True), out_dir, every
    ).result()
