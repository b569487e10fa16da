"""Tests for stateful batch jobs: idempotent reruns, out-of-order input and failure recovery."""

from datetime import date, datetime, timedelta, timezone
from unittest.mock import patch

import pytest

from tachbook import outputs, storage
from tachbook.jobs import JOBS
from tachbook.operators.status import update_status
from tachbook.plans.corrections import (
    aircraft_register_history,
    flight_log_period_close,
)
from tachbook.plans.events import replay_events
from tachbook.plans.uploads import flight_csv_load, flight_line_quarantine
from tachbook.plans.utilization import month_end_status_backfill
from tachbook.sinks.messages import MessageSink
from tachbook.sinks.tables import StoredTable
from tachbook.sources.events import flatten_events
from tests import awkward
from tests.awkward import FINALIZED, INF, NAN, START
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    make_input_df,
    get_reference_sql,
)


@pytest.mark.parametrize(
    ("job", "growing"),
    [
        ("flight_log_upsert", "flight_files"),
        ("status_incremental_merge", "flight_files"),
        ("aircraft_register_history", "aircraft_files"),
        ("flight_csv_load", "flight_files"),
        ("flight_line_quarantine", "flight_files"),
        ("event_dead_letters", "event_deliveries"),
        ("maintenance_log_validation", "maintenance_checks"),
    ],
)
def test_incremental_runs_match_full_recompute(spark, tmp_path, job, growing):
    tables = awkward.generate_tables()
    for table_name in ("aircraft", "flights", "check_intervals"):
        add_rows(tmp_path, table_name, tables[table_name])
    for new_rows in (tables[growing][1::2], tables[growing][0::2], []):
        add_rows(tmp_path, growing, new_rows)
        result_df = JOBS[job](spark, str(tmp_path), f"{tmp_path}/out")
        assert_matches_sql(result_df, get_reference_sql(job), tmp_path)


def test_late_arriving_upload_does_not_overwrite_newer_correction(spark, tmp_path):
    for run, (file_name, age_days) in enumerate([("new.csv", 0), ("old.csv", 1)]):
        input_dir = tmp_path / str(run)
        add_rows(input_dir, "flights", [("F", "A", "d", 9.0)] * 2)
        add_rows(
            input_dir,
            "flight_files",
            [(file_name, START - timedelta(days=age_days), f"header\nF,A,,{age_days}")],
        )
        log_df = JOBS["flight_log_upsert"](spark, str(input_dir), f"{tmp_path}/out")
    assert_rows_equal(log_df, [("F", "A", None, 0.0, "new.csv")])


def test_reuploaded_file_with_same_name_is_merged_again(spark, tmp_path):
    for day in (1, 2):
        add_rows(tmp_path / str(day), "flights", [])
        add_rows(
            tmp_path / str(day),
            "flight_files",
            [("a.csv", START + timedelta(day), f"header\nF,A,,{day}")],
        )
        log_df = JOBS["flight_log_upsert"](
            spark, f"{tmp_path}/{day}", f"{tmp_path}/out"
        )
    assert_rows_equal(log_df, [("F", "A", None, 2.0, "a.csv")])


def test_repeated_upsert_is_noop_and_failed_upsert_preserves_log(spark, tmp_path):
    job = JOBS["flight_log_upsert"]
    out_dir = f"{tmp_path}/out"
    add_rows(tmp_path, "flights", [("F", "A", "d", 9.0), ("G", "A", "d", 9.0)])
    add_rows(tmp_path, "flight_files", [("a.csv", START, "header\nF,A,,1")])
    merged_rows = job(spark, str(tmp_path), out_dir).collect()
    with patch.object(StoredTable, "_write", side_effect=OSError("stopped")):
        assert_rows_equal(job(spark, str(tmp_path), out_dir), merged_rows)
        add_rows(tmp_path, "flight_files", [("b.csv", START, "header\nG,A,,2")])
        with pytest.raises(OSError):
            job(spark, str(tmp_path), out_dir)
    assert_rows_equal(
        outputs.MERGED_FLIGHTS.at(spark, out_dir).read().drop("uploaded_at", "line_no"),
        merged_rows,
    )


def test_merge_interrupted_after_ledger_write_completes_on_rerun(
    spark, awkward_dir, tmp_path
):
    job = JOBS["status_incremental_merge"]
    success_marker = tmp_path / "processed/aircraft_status_merged/_SUCCESS"
    with patch.object(
        StoredTable, "replace", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        job(spark, awkward_dir, str(tmp_path))
    assert not success_marker.exists()
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path), runs=3),
        get_reference_sql(job.__name__),
        awkward_dir,
    )
    assert success_marker.exists()


def test_late_export_is_backfilled_and_failed_merge_preserves_history(spark, tmp_path):
    days = [START + timedelta(days=offset) for offset in range(3)]

    def merge_exports(*exports):
        add_rows(tmp_path, "aircraft_files", list(exports))
        return aircraft_register_history(spark, str(tmp_path), f"{tmp_path}/out")

    add_rows(
        tmp_path, "aircraft", [("A", "Old", 1.0), ("A", None, 2.0), ("B", None, None)]
    )
    initial_history = merge_exports(
        ("last", days[2], "header\nA,Old,2\nB,,NaN\nC,New,0\n,New,5")
    ).collect()
    unchanged = [("B", 1, None, None, None, None), ("C", 1, "New", 0.0, days[2], None)]
    assert_rows_equal(initial_history, [("A", 1, "Old", 2.0, None, None), *unchanged])
    with patch.object(
        StoredTable, "replace", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        merge_exports(
            ("late", days[0], "\n \nX,header,1\nA,,2"),
            ("same", days[1], "header\nA,,1\nA,,2"),
        )
    assert_rows_equal(
        outputs.REGISTER_HISTORY.at(spark, f"{tmp_path}/out").read(), initial_history
    )
    versions = [
        (1, "Old", 2.0, None, days[0]),
        (2, None, 2.0, days[0], days[2]),
        (3, "Old", 2.0, days[2], None),
    ]
    assert_rows_equal(
        merge_exports(), [*(("A", *version) for version in versions), *unchanged]
    )


@pytest.mark.parametrize("finished_writes", [0, 1, 2])
def test_interrupted_period_close_does_not_lose_or_double_count_hours(
    spark, tmp_path, finished_writes
):
    aircraft = [("A", "M", 100.0), ("A", "M", None), ("B", "M", None), (None, "M", 5.0)]
    days = ["2024-01-31", "2024-02-29", "2024-03-31", "2024-04-01", "31/01/2024"]
    flights = [("F", "A", day, 2.0**i) for i, day in enumerate(days)]
    flights += [
        ("F", "A", days[0], None),
        ("F", "B", days[0], 1.0),
        ("F", None, days[0], 1.0),
    ]
    add_rows(tmp_path, "aircraft", aircraft)
    add_rows(tmp_path, "flights", flights)
    out_dir = f"{tmp_path}/out"
    allowed_writes = iter([storage.touch] * finished_writes)

    def close_period(day):
        return flight_log_period_close(
            spark, str(tmp_path), out_dir, date.fromisoformat(day)
        )

    close_period(days[0])
    with patch.object(
        storage, "touch", lambda *args: next(allowed_writes)(*args)
    ), pytest.raises(StopIteration):
        close_period(days[1])
    expected = [
        ("A", "M", 107.0, 3, 3),
        ("A", "M", None, 3, 3),
        ("B", "M", None, 0, 1),
        (None, "M", 5.0, 0, 0),
    ]
    for day in (days[2], days[2], days[0]):
        assert_rows_equal(close_period(day), expected)
    tables = (outputs.CLOSED_SNAPSHOT, outputs.OPEN_FLIGHTS, outputs.FLIGHT_ARCHIVE)
    snapshot_df, log_df, archive_df = (
        table.at(spark, out_dir).read() for table in tables
    )
    assert_rows_equal(log_df.union(archive_df.drop("closed_through")), flights)
    assert_rows_equal(
        update_status(snapshot_df, log_df), [("A", "M", 131.0), *aircraft[1:]]
    )


@pytest.mark.parametrize("finished_writes", [0, 1, 2])
def test_first_period_close_counts_edge_cases_consistently_on_resume_and_rerun(
    spark, tmp_path, finished_writes
):
    aircraft = [
        ("A", "M", 1.0),
        ("A", "M", 1.0),
        ("A", None, INF),
        ("B", "M", NAN),
        ("", "M", 0.0),
    ]
    flights = [
        ("F", aircraft_id, "2024-03-31", 2.0)
        for aircraft_id in ("A", "A", "B", "", "unknown", None)
    ]
    flights += [
        (None, "A", "2024-01-01", -0.5),
        ("F", "A", None, 8.0),
        ("F", "C", "2024-01-01", NAN),
        (None,) * 4,
    ]
    add_rows(
        tmp_path,
        "aircraft",
        [*aircraft, ("C", "M", 3.0), ("idle", "M", 4.0), (None, "M", 5.0)],
    )
    add_rows(tmp_path, "flights", flights, files=2)
    job_dirs = (str(tmp_path), f"{tmp_path}/out")
    allowed_writes = iter([storage.touch] * finished_writes)
    with patch.object(
        storage, "touch", lambda *args: next(allowed_writes)(*args)
    ), pytest.raises(StopIteration):
        flight_log_period_close(spark, *job_dirs)
    expected = [
        ("A", "M", 4.5, 3, 1),
        ("A", "M", 4.5, 3, 1),
        ("A", None, INF, 3, 1),
        ("B", "M", NAN, 0, 1),
    ]
    expected += [
        ("", "M", 2.0, 1, 0),
        ("C", "M", 3.0, 0, 1),
        ("idle", "M", 4.0, 0, 0),
        (None, "M", 5.0, 0, 0),
    ]
    for _ in range(2):
        assert_rows_equal(flight_log_period_close(spark, *job_dirs), expected)


def test_reloading_a_day_overwrites_only_its_partition(spark, tmp_path):
    days = [START, START + timedelta(days=1)]
    for version, reload_days in (("old", []), ("new", [days[1].date()])):
        add_rows(
            tmp_path / version,
            "flight_files",
            [(str(day), day, f"header\n{version}") for day in days],
        )
        loaded_df = flight_csv_load(
            spark, str(tmp_path / version), f"{tmp_path}/out", reload_days
        )
    assert_rows_equal(
        loaded_df.select("upload_day", "flight_id"),
        [(days[0].date(), "old"), (days[1].date(), "new")],
    )


def test_every_record_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    quarantined_df = flight_line_quarantine(spark, awkward_dir, str(tmp_path))
    accepted_df = outputs.ACCEPTED_RECORDS.at(spark, str(tmp_path)).read()
    assert accepted_df.join(quarantined_df, ["file_name", "line_no"]).isEmpty()
    assert (
        accepted_df.count() + quarantined_df.count()
        == flight_csv_load(spark, awkward_dir).count()
    )


def test_partial_backfill_leaves_other_months_unchanged(spark, tmp_path):
    add_rows(tmp_path, "aircraft", [("A", "M", 100.0)])
    add_rows(tmp_path, "flights", [])
    month_end_status_backfill(spark, str(tmp_path), f"{tmp_path}/out")
    add_rows(
        tmp_path,
        "flights",
        [("F", "A", f"2023-{month:02d}-15", 1.0) for month in range(7, 13)],
    )
    months = [date(2023, 8, 31), date(2023, 11, 1)]
    history_df = month_end_status_backfill(
        spark, str(tmp_path), f"{tmp_path}/out", months
    )
    totals = [row.total_hours for row in history_df.orderBy("month_end").collect()]
    assert totals == [100, 102, 100, 100, 105] + [100] * 7


def test_replay_uses_half_open_range_and_preserves_existing_messages(spark, tmp_path):
    data = {"bucket": "fleet", "name": "processed/t/_SUCCESS"}
    event_times = {
        "early": START,
        "noon": START + timedelta(hours=12),
        "timeless": None,
    }
    archived_events = [
        (event_id, FINALIZED, event_time, data)
        for event_id, event_time in event_times.items()
    ]
    events_df = flatten_events(make_input_df(spark, "object_events", archived_events))
    sink = MessageSink(spark, str(tmp_path))
    utc_noon_with_offset = datetime(
        2024, 3, 10, 14, tzinfo=timezone(timedelta(hours=2))
    )
    replay_events(
        events_df, sink, START, utc_noon_with_offset, template="{table} is prêt"
    )
    assert_rows_equal(
        sink.read().select("id", "value"), [("early", "t is prêt".encode())]
    )
    replay_events(events_df, sink, start=event_times["noon"])
    assert_rows_equal(sink.read().select("id"), [("early",), ("noon",), ("timeless",)])
