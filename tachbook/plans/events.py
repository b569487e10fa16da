"""Batch jobs over the notifier's event history: replay, dead-letter handling and auditing."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tachbook import outputs
from tachbook.functions.objects import COMPLETION_MESSAGE
from tachbook.operators import deliveries, notifications
from tachbook.operators.notifications import FLEET_ROUTE, Route
from tachbook.sinks.messages import MessageSink, hex_encode_payloads
from tachbook.sources.events import read_deliveries, read_events

REPLAY_SPLIT = datetime(2024, 6, 1)


def _utc_literal(time: datetime) -> Column:
    naive_utc = time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time
    return lit(naive_utc.isoformat()).cast("timestamp_ntz")


def replay_events(
    events: DataFrame,
    sink: MessageSink,
    start: datetime | None = None,
    end: datetime | None = None,
    route: Route = FLEET_ROUTE,
    template: str = COMPLETION_MESSAGE,
) -> None:
    """Append notifications to the sink for events in the UTC range ``[start, end)``.

    Events with a null timestamp are treated as the latest, so adjacent ranges replay each event once.
    """
    event_time = col("event_time")
    if start:
        events = events.filter(
            (event_time >= _utc_literal(start)) | event_time.isNull()
        )
    if end:
        events = events.filter(event_time < _utc_literal(end))
    sink.append(notifications.build_notifications(events, route, template))


def notification_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: datetime = REPLAY_SPLIT,
    route: Route = FLEET_ROUTE,
) -> DataFrame:
    """Replay notifications for the full event archive, for example after a notifier outage.

    Runs in two batches, before ``split`` and from ``split`` onward, each appended atomically to
    ``messages``. Duplicate events produce duplicate messages. Returns the sink's contents: the event's
    ``id`` and ``event_time``, the ``table_name``, and the payload as ``value_hex``.
    """
    events = read_events(spark, data_dir)
    sink = outputs.MESSAGES.at(spark, out_dir)
    replay_events(events, sink, end=split, route=route)
    replay_events(events, sink, start=split, route=route)
    return hex_encode_payloads(sink.read(), "id", "event_time", "table_name")


def event_dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently append invalid deliveries to the dead-letter table for repair and replay.

    Returns ``dead_letters``: ``delivery_id``, ``received_at``, the raw ``body``, and the first matching
    ``reason``: empty_body, malformed, missing_type, missing_data, missing_bucket or missing_name.
    """
    invalid_deliveries = notifications.dead_letters(read_deliveries(spark, data_dir))
    table = outputs.DEAD_LETTERS.at(spark, out_dir)
    table.append(invalid_deliveries.join(table.read(), "delivery_id", "left_anti"))
    return table.read()


def dead_letter_recovery(
    spark: SparkSession, data_dir: str, route: Route = FLEET_ROUTE
) -> DataFrame:
    """Recover completion events that the notifier dropped because their payload was truncated.

    Malformed JSON is closed after its last complete value and reparsed. Returns the deliveries that
    parse as routed marker events: ``delivery_id``, ``received_at``, ``id``, ``table_name``, whether
    an intact delivery has ``already_announced`` the event, and the repaired ``body`` to resubmit.
    """
    return deliveries.recovered_completions(read_deliveries(spark, data_dir), route)


def event_audit_log(
    spark: SparkSession, data_dir: str, route: Route = FLEET_ROUTE
) -> DataFrame:
    """Build an audit log with the notifier's decision and the object URI for each routed event.

    Returns each routed event's ``id``, its ``disposition`` (missing_name, notify or ignored), the
    ``object_uri``, and the ``table_name`` if the event triggers a notification.
    """
    return notifications.build_audit_log(read_events(spark, data_dir), route)


def missed_markers(
    spark: SparkSession, data_dir: str, route: Route = FLEET_ROUTE
) -> DataFrame:
    """Find objects that resemble completion markers but did not trigger a notification.

    Candidates are created objects whose name contains ``_SUCCESS`` (case-insensitive). Returns one row
    per event, with ``id``, ``bucket``, ``object_name`` and the first matching ``reason``: wrong_bucket,
    wrong_case, trailing_text or wrong_path.
    """
    return notifications.find_near_miss_markers(read_events(spark, data_dir), route)


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily event delivery metrics: volume, parse failures, redeliveries and latency.

    Returns, per ``received_on``, the counts of ``deliveries``, ``unreadable`` bodies and ``redeliveries``
    of a previously seen event id. Latency is measured on first deliveries only: ``late_deliveries``
    counts those that took over ten minutes, and ``max_lag_seconds`` is the maximum latency.
    """
    return deliveries.compute_daily_health(read_deliveries(spark, data_dir))
