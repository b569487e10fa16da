"""Streaming jobs that turn raw storage events into one table-ready message per completion marker."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, uuid, when

from tachbook import outputs
from tachbook.functions.objects import COMPLETION_MESSAGE, format_completion_message
from tachbook.operators.notifications import (
    FLEET_ROUTE,
    Route,
    build_notifications_from_deliveries,
)
from tachbook.sinks.broker import ACK_TIMEOUT_SECONDS, BrokerClient, send_messages
from tachbook.sinks.messages import MessageSink, hex_encode_payloads
from tachbook.sinks.tables import NO_BATCH, StoredTable
from tachbook.sources.tables import stream_table
from tachbook.streaming.runner import (
    StreamJob,
    deduplicate_stream,
    start_stream,
    start_table_sink,
)
from tachbook.workspace import new_run_path

log = logging.getLogger(__name__)

_OUTGOING = ("delivery_id", "received_at", "id", "table_name", "value")


def start_notifier(
    deliveries: DataFrame,
    sink_dir: str,
    route: Route = FLEET_ROUTE,
    template: str = COMPLETION_MESSAGE,
    every: str | None = None,
) -> StreamJob:
    """Append one message per delivery of a marker event. The stream is stateless and needs no shuffle."""
    sink = MessageSink(deliveries.sparkSession, sink_dir)
    writer = sink.stream_writer(
        build_notifications_from_deliveries(deliveries, route, template)
    )
    return StreamJob(start_stream(sink.spark, writer, sink.path, every), sink.read)


def start_deduplicating_notifier(
    deliveries: DataFrame,
    out_dir: str | None,
    route: Route = FLEET_ROUTE,
    template: str = COMPLETION_MESSAGE,
    every: str | None = None,
) -> StreamJob:
    """Append one message per marker event to ``announcements``, deduplicating redeliveries.

    An event without an id cannot be deduplicated, so each of its deliveries produces a message.
    """
    sink = outputs.ANNOUNCEMENTS.at(deliveries.sparkSession, out_dir)
    fallback_key = coalesce(col("delivery_id").cast("string"), uuid())
    dedup_keys = [
        "id",
        "table_name",
        when(col("id").isNull(), fallback_key).alias("anonymous_delivery"),
    ]
    messages = deduplicate_stream(
        build_notifications_from_deliveries(deliveries, route), dedup_keys
    ).withColumn("message", format_completion_message(col("table_name"), template))
    return start_table_sink(messages, sink, sink.append, every)


def start_broker_notifier(
    deliveries: DataFrame,
    out_dir: str | None,
    connect: Callable[[], BrokerClient],
    topic: str,
    route: Route = FLEET_ROUTE,
    template: str = COMPLETION_MESSAGE,
    timeout: float = ACK_TIMEOUT_SECONDS,
    every: str | None = None,
) -> StreamJob:
    """Publish messages to ``topic`` with clients from ``connect``; record attempts in ``broker_attempts``.

    A message that is refused or not acknowledged within ``timeout`` seconds does not block others. It is
    logged as an error and retried on every subsequent batch and restart until it is acknowledged.
    """
    if not topic:
        raise ValueError("Publishing to a broker needs a topic")
    attempts = outputs.BROKER_ATTEMPTS.at(deliveries.sparkSession, out_dir)

    def publish(messages: DataFrame, batch_id: int = NO_BATCH) -> None:
        results = send_messages(messages, connect, topic, timeout)
        attempts.append(
            results.withColumn("pass_no", lit(attempts.writes()).cast("bigint")),
            batch_id,
        )
        for cause, count in (
            get_unacknowledged_messages(attempts).groupBy("cause").count().collect()
        ):
            log.error(
                "%d messages for %s are not acknowledged (%s)", count, topic, cause
            )

    def get_pending() -> DataFrame:
        return get_unacknowledged_messages(attempts).select(*_OUTGOING)

    if attempts.exists() and not get_pending().isEmpty():
        publish(get_pending())
    messages = build_notifications_from_deliveries(deliveries, route, template).select(
        *_OUTGOING
    )
    return start_table_sink(
        messages,
        attempts,
        lambda df, batch_id: publish(df.union(get_pending()), batch_id),
        every,
    )


def get_unacknowledged_messages(attempts: StoredTable) -> DataFrame:
    """Return the failures from the latest publish pass, which covered all pending messages."""
    latest_attempts = attempts.read_last_write()
    last_pass = latest_attempts.agg(F.max("pass_no")).scalar()
    return latest_attempts.filter(
        col("cause").isNotNull() & (col("pass_no") == last_pass)
    )


def completion_notifier_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    route: Route = FLEET_ROUTE,
    every: str | None = None,
) -> DataFrame:
    """Notify subscribers that a table is ready whenever its completion marker event is delivered.

    A redelivered event produces another message, and malformed bodies are skipped. Returns
    ``messages``: ``delivery_id``, the event's ``id``, ``table_name`` and the payload as ``value_hex``.
    """
    deliveries = stream_table(spark, data_dir, "event_deliveries")
    job = start_notifier(
        deliveries, outputs.MESSAGES.at(spark, out_dir).path, route, every=every
    )
    return hex_encode_payloads(job.result(), "delivery_id", "id", "table_name")


def notify_once_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    route: Route = FLEET_ROUTE,
    every: str | None = None,
) -> DataFrame:
    """Emit one notification per completion, even if its event is redelivered days later.

    Events are deduplicated by id and table, across restarts. Returns ``announcements``: ``id``,
    ``table_name`` and ``message``.
    """
    deliveries = stream_table(spark, data_dir, "event_deliveries")
    return start_deduplicating_notifier(
        deliveries, out_dir, route, every=every
    ).result()


def notification_broker_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    connect: Callable[[], BrokerClient],
    topic: str,
    route: Route = FLEET_ROUTE,
    every: str | None = None,
) -> DataFrame:
    """Publish each completion message to a broker, retrying until it is acknowledged.

    ``connect`` creates a ``BrokerClient`` in each task, and the acknowledgement timeout is 60 seconds.
    Returns each message's ``delivery_id``, ``id``, ``table_name`` and ``value_hex``, its ``attempts`` so
    far and whether it is ``acknowledged``.
    """
    deliveries = stream_table(spark, data_dir, "event_deliveries")
    attempts = start_broker_notifier(
        deliveries, out_dir, connect, topic, route, every=every
    ).result()
    return attempts.groupBy(
        "delivery_id", "id", "table_name", F.hex("value").alias("value_hex")
    ).agg(
        F.count("*").alias("attempts"),
        (F.count("message_id") > 0).alias("acknowledged"),
    )


def publish_failure_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    connect: Callable[[], BrokerClient],
    topic: str,
    route: Route = FLEET_ROUTE,
    every: str | None = None,
) -> DataFrame:
    """Publish to a broker and report unacknowledged messages to surface outages.

    Messages are published as in ``notification_broker_publish``. Returns one row per unacknowledged
    delivery, regardless of the retry count: ``delivery_id``, ``received_at``, ``table_name`` and
    the latest ``cause`` (refused or timed_out).
    """
    out_dir = out_dir or new_run_path(spark, "broker")
    deliveries = stream_table(spark, data_dir, "event_deliveries")
    start_broker_notifier(
        deliveries, out_dir, connect, topic, route, every=every
    ).query.awaitTermination()
    failures = get_unacknowledged_messages(outputs.BROKER_ATTEMPTS.at(spark, out_dir))
    return failures.select("delivery_id", "received_at", "table_name", "cause")
