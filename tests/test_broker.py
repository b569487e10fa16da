"""Tests for publishing messages to a broker, using fake clients."""

import json
import time

import pytest

from tachbook.sinks import broker
from tachbook.sources.tables import stream_table
from tachbook.streaming.notifier import (
    notification_broker_publish,
    publish_failure_report,
    start_broker_notifier,
)
from tests.awkward import FINALIZED, START
from tests.support import add_rows, assert_rows_equal, make_fake_broker

UNRELIABLE_BROKER = make_fake_broker(refused=[b"refused"], silent=[b"silent"])


def add_deliveries(data_dir, *tables, first_id=0):
    def make_event_body(table):
        data = {"bucket": "fleet", "name": f"processed/{table}/_SUCCESS"}
        return json.dumps({"id": table, "type": FINALIZED, "data": data})

    add_rows(
        data_dir,
        "event_deliveries",
        [
            (delivery_id, START, make_event_body(table))
            for delivery_id, table in enumerate(tables, first_id)
        ],
    )


def test_unacknowledged_messages_time_out_concurrently(spark):
    messages_df = spark.createDataFrame(
        [(b"silent",)] * 100 + [(b"refused",), (b"fine",)], "value binary"
    )
    start_time = time.monotonic()
    outcomes = (
        broker.send_messages(messages_df.coalesce(1), UNRELIABLE_BROKER, "ready", 0.5)
        .distinct()
        .collect()
    )
    assert 0.5 <= time.monotonic() - start_time < 25
    expected = [
        (b"silent", None, "timed_out", "TimeoutError()"),
        (b"refused", None, "refused", "ConnectionError('refused')"),
        (b"fine", "4", None, None),
    ]
    assert_rows_equal(outcomes, expected)


def test_each_failed_publish_logs_error_with_topic_and_cause(caplog):
    for payload in (b"fine", b"refused", b"silent"):
        broker._publish_async(UNRELIABLE_BROKER(), "ready", payload, timeout=0)()
    logged = [(record.levelname, record.args[:2]) for record in caplog.records]
    assert logged == [
        ("ERROR", ("ready", "refused")),
        ("ERROR", ("ready", "timed_out")),
    ]


def test_retries_only_unacknowledged_messages_after_restart(spark, tmp_path):
    add_deliveries(tmp_path, "fine", "silent", "refused")
    deliveries_df = stream_table(spark, str(tmp_path), "event_deliveries")
    out_dir = f"{tmp_path}/out"
    first_run = start_broker_notifier(
        deliveries_df, out_dir, UNRELIABLE_BROKER, "ready", timeout=0.1
    )
    assert first_run.result().filter("message_id is null").count() == 2

    healthy_broker = make_fake_broker(record=tmp_path / "sent")
    for _ in range(2):
        report_df = notification_broker_publish(
            spark, str(tmp_path), out_dir, connect=healthy_broker, topic="ready"
        )
    expected = [("fine", 1, True), ("silent", 2, True), ("refused", 2, True)]
    assert_rows_equal(
        report_df.select("table_name", "attempts", "acknowledged"), expected
    )
    sent_messages = (tmp_path / "sent").read_text().splitlines()
    assert sorted(line.split("'")[1] for line in sent_messages) == ["refused", "silent"]


def test_reports_one_failure_per_delivery_until_broker_recovers(
    spark, tmp_path, caplog
):
    def run_failure_report(connect):
        return publish_failure_report(
            spark, str(tmp_path), f"{tmp_path}/out", connect=connect, topic="ready"
        )

    add_deliveries(tmp_path, "refused", "fine")
    assert_rows_equal(
        run_failure_report(UNRELIABLE_BROKER), [(0, START, "refused", "refused")]
    )
    add_deliveries(tmp_path, "refused", "later", first_id=2)
    assert_rows_equal(
        run_failure_report(UNRELIABLE_BROKER),
        [(0, START, "refused", "refused"), (2, START, "refused", "refused")],
    )
    assert "2 messages for ready are not acknowledged (refused)" in caplog.text
    assert_rows_equal(run_failure_report(make_fake_broker()), [])


def test_topic_is_required(spark, awkward_dir):
    with pytest.raises(ValueError, match="topic"):
        notification_broker_publish(
            spark, awkward_dir, connect=UNRELIABLE_BROKER, topic=""
        )
