"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import json
import random
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tachbook import outputs, storage
from tachbook.cli import main
from tachbook.operators.notifications import Route
from tachbook.schemas import FLIGHTS
from tachbook.sinks.messages import MessageSink
from tachbook.sources.csv import stream_csv
from tachbook.sources.tables import BATCH_BYTES_SETTING, read_table, stream_table
from tachbook.streaming.flights import start_flight_ingest, start_milestone_alerts
from tachbook.streaming.notifier import start_notifier
from tests import awkward
from tests.awkward import ARCHIVED, DELETED, FINALIZED, NAN, START
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    run_job,
    settings,
    get_reference_sql,
)

STREAMED_TABLES = {
    "completion_notifier_stream": "event_deliveries",
    "notify_once_stream": "event_deliveries",
    "notification_broker_publish": "event_deliveries",
    "event_archive_stream": "event_deliveries",
    "flight_ingest_stream": "flight_files",
    "running_status_stream": "flights",
    "hours_milestone_stream": "flights",
    "hourly_disposition_stream": "object_events",
    "live_objects_stream": "object_events",
    "run_sessions_stream": "object_events",
    "overdue_upload_stream": "object_events",
}
FILE_SINKS = ["completion_notifier_stream", "event_archive_stream"]
TABLE_SINKS = [job for job in STREAMED_TABLES if job not in FILE_SINKS]
ONE_FILE_PER_BATCH = {BATCH_BYTES_SETTING: "1", "spark.sql.shuffle.partitions": "2"}


@pytest.fixture
def feed(spark, tmp_path):
    """Yield a function that appends rows to a job's streaming source and resumes the job from its checkpoint."""
    add_rows(tmp_path, "aircraft", awkward.AIRCRAFT)

    def append_and_run(job: str, rows: list[tuple], files: int = 1):
        add_rows(tmp_path, STREAMED_TABLES[job], rows, files)
        return run_job(job, spark, tmp_path, tmp_path / "out")

    with settings(spark, ONE_FILE_PER_BATCH):
        yield append_and_run


def get_shuffled_rows(job: str, seed: int) -> list[tuple]:
    rows = awkward.generate_tables(seed)[STREAMED_TABLES[job]]
    return random.Random(seed).sample(rows, len(rows))


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_out_of_order_input_matches_reference_after_each_restart(feed, tmp_path, job):
    rows = get_shuffled_rows(job, seed=2)
    for new_rows, num_files in ((rows[:20], 1), (rows[20:], 3), ([], 0)):
        assert_matches_sql(
            feed(job, new_rows, num_files), get_reference_sql(job), tmp_path
        )


@pytest.mark.parametrize("job", TABLE_SINKS)
def test_table_sink_writes_exactly_once_despite_failures_before_and_after_commit(
    feed, tmp_path, job
):
    rows = get_shuffled_rows(job, seed=3)
    commit = storage.touch

    def fail_before_commit(spark, path):
        raise OSError("stopped")

    def fail_after_commit(spark, path):
        commit(spark, path)
        raise OSError("stopped")

    feed(job, rows[0::3])
    add_rows(tmp_path, STREAMED_TABLES[job], rows[1::3])
    for failing_touch in (fail_before_commit, fail_after_commit):
        with patch.object(storage, "touch", failing_touch), pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            feed(job, [], files=0)
    assert_matches_sql(feed(job, rows[2::3]), get_reference_sql(job), tmp_path)


@pytest.mark.parametrize("job", FILE_SINKS)
@pytest.mark.parametrize(
    "unwritten_logs", [["commits"], ["commits", "_spark_metadata"]]
)
def test_file_sink_replays_uncommitted_batch_without_duplicates(
    feed, tmp_path, job, unwritten_logs
):
    rows = get_shuffled_rows(job, seed=3)
    feed(job, rows[0::3])
    feed(job, rows[1::3])
    for log_name in unwritten_logs:
        [log_dir] = (tmp_path / "out").rglob(log_name)
        assert (log_dir / "1").exists()
        for entry in [*log_dir.glob("1*"), *log_dir.glob(".1*")]:
            entry.unlink()
    assert_matches_sql(feed(job, rows[2::3]), get_reference_sql(job), tmp_path)


@pytest.mark.parametrize("job", TABLE_SINKS)
def test_compaction_after_every_batch_does_not_change_results(feed, tmp_path, job):
    opened_tables, open_table = [], outputs.Output.at

    def open_with_eager_compaction(output, spark, out_dir):
        table = open_table(output, spark, out_dir)
        if table.max_changes:
            table.max_changes = 1
            opened_tables.append(table)
        return table

    with patch.object(outputs.Output, "at", open_with_eager_compaction):
        assert_matches_sql(
            feed(job, get_shuffled_rows(job, seed=4), files=3),
            get_reference_sql(job),
            tmp_path,
        )
    assert {len(table.folders()) for table in opened_tables} == {1}


def test_stream_raises_when_table_has_batches_but_no_checkpoint(spark, feed, tmp_path):
    table = outputs.HOURLY_COUNTS.at(spark, f"{tmp_path}/out")
    table.merge(table.read(), batch=0)
    with pytest.raises(RuntimeError, match="checkpoint .* is gone"):
        feed("hourly_disposition_stream", [event("a", 0)])


def event(
    object_name: str, offset_minutes: float, kind: str = FINALIZED, generation: int = 1
) -> tuple:
    data = {"bucket": "fleet", "name": object_name, "generation": generation, "size": 0}
    return (
        f"{kind} {object_name} {offset_minutes}",
        kind,
        START + timedelta(minutes=offset_minutes),
        data,
    )


def test_late_event_merges_two_sessions(feed):
    job = "run_sessions_stream"
    assert (
        feed(job, [event("raw_data/t/a", 0), event("processed/t/_SUCCESS", 60)]).count()
        == 2
    )
    merged_df = feed(job, [event("staging/t/run/a", 30), event("raw_data/t/a", 0)])
    assert_rows_equal(merged_df, [("t", START, START + timedelta(hours=1), 3, 1, 1)])


def test_overdue_alert_fires_as_event_time_advances_and_is_retracted_by_late_marker(
    feed,
):
    job = "overdue_upload_stream"
    assert feed(job, [event("raw_data/t/a", 0), event("elsewhere", 360)]).isEmpty()
    assert feed(job, [event("elsewhere", 9000, DELETED)]).count() == 1
    assert feed(job, [event("processed/t/_SUCCESS", 360)]).isEmpty()
    assert feed(job, [event("raw_data/t/a", 0), event("raw_data/t/b", 1)]).isEmpty()


def test_tombstone_applies_when_it_arrives_before_create_event(feed):
    job = "live_objects_stream"
    assert (
        feed(job, [event("a", 9, ARCHIVED, generation=2), event("a", 0)]).count() == 1
    )
    assert feed(job, [event("a", 5, generation=2)]).isEmpty()
    assert feed(job, [event("a", 0)]).isEmpty()
    assert [
        row.generation for row in feed(job, [event("a", 10, generation=3)]).collect()
    ] == [3]


def test_single_batch_can_cross_many_milestones(spark, tmp_path):
    add_rows(tmp_path, "aircraft", [("POOL", "M", 0.5), ("HUGE", "M", 1e300)])
    add_rows(
        tmp_path,
        "flights",
        [("F", "POOL", None, 24.0)] * 10_000 + [("F", "HUGE", None, 1.0)],
    )
    aircraft_df = read_table(spark, tmp_path, "aircraft")
    flights_df = stream_table(spark, tmp_path, "flights")
    alerts_df = start_milestone_alerts(
        aircraft_df, flights_df, f"{tmp_path}/out", step_hours=1
    ).result()
    stats_df = alerts_df.selectExpr(
        "count(*)", "count(distinct milestone_hours)", "max(milestone_hours)"
    )
    assert_rows_equal(stats_df, [(240_000, 240_000, 240_000)])


def test_csv_files_are_ingested_as_they_arrive(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    out_dir = f"{tmp_path}/out"
    input_dir.mkdir()
    job = start_flight_ingest(
        stream_csv(spark, str(input_dir), FLIGHTS), out_dir, every="0 seconds"
    )
    files = {
        "a": "F1,A,,NaN\nF2,A,,0\n,A,,1\n,A,,1",
        "b": "F1,A,,NaN\nF2,A,,-0.0\nF2,B,,0\n,A,,1",
    }
    try:
        for name, lines in files.items():
            (input_dir / f"_{name}").write_text(f"header\n{lines}")
            (input_dir / f"_{name}").rename(input_dir / f"{name}.csv")
            job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert_rows_equal(
        job.read(),
        [("F1", "A", None, NAN), ("F2", "A", None, 0.0), ("F2", "B", None, 0.0)],
    )
    quarantined_df = outputs.KEYLESS_RECORDS.at(spark, out_dir).read()
    assert_rows_equal(
        quarantined_df.selectExpr("right(file_name, 5)", "copies"),
        [("a.csv", 2), ("b.csv", 1)],
    )


def test_cli_notify_and_replay_share_a_sink(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    sink_dir = f"{tmp_path}/sink"
    input_dir.mkdir()
    marker_payload = json.dumps(
        {
            "id": "e",
            "type": "made",
            "data": {"bucket": "b", "name": "processed/t/_SUCCESS"},
        }
    )
    (input_dir / "events.json").write_text(
        "\n".join([marker_payload[:-2], marker_payload, "{}", marker_payload])
    )
    add_rows(tmp_path, "object_events", [event("processed/old/_SUCCESS", 0)])
    notify_args = [
        "notify",
        str(input_dir),
        sink_dir,
        "--bucket",
        "b",
        "--event-type",
        "made",
    ]
    main(notify_args)
    main(
        [
            "replay",
            f"{tmp_path}/object_events.parquet",
            sink_dir,
            "--bucket",
            "fleet",
            "--end",
            "2025-01-01",
        ]
    )
    main(notify_args)
    assert_rows_equal(
        MessageSink(spark, sink_dir).read().select("table_name"),
        [("t",), ("t",), ("old",)],
    )


@pytest.mark.parametrize(
    ("sink", "event_type", "bucket"), [("", "t", "b"), ("s", None, "b"), ("s", "t", "")]
)
def test_notifier_rejects_missing_settings_without_publishing(
    spark, awkward_dir, tmp_path, sink, event_type, bucket
):
    deliveries_df = stream_table(spark, awkward_dir, "event_deliveries")
    with pytest.raises(ValueError):
        start_notifier(
            deliveries_df, sink and f"{tmp_path}/{sink}", Route(event_type, bucket)
        )
    assert not list(tmp_path.iterdir())
