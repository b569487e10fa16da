"""Boundary-case tests for each report, with hand-calculated expected results. The malformed input is synthetic."""

import json
from datetime import date, timedelta

import pytest

from tests.awkward import DELETED, FINALIZED, FLIGHT_HEADER, INF, NAN, START
from tests.support import add_rows, assert_rows_equal, get_executed_plan, run_job

HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    def run_with_tables(job: str, **tables: list[tuple]):
        for name, rows in tables.items():
            add_rows(tmp_path, name, rows)
        return run_job(job, spark, tmp_path)

    return run_with_tables


def march(day: int) -> date:
    return date(2024, 3, day)


def flown(aircraft_id: str, *days_and_hours: tuple[date, float]) -> list[tuple]:
    return [("F", aircraft_id, str(day), hours) for day, hours in days_and_hours]


def make_flight_file_row(name: str, *lines: str, hours_later: int = 0) -> tuple:
    return name, START + hours_later * HOUR, "\n".join([FLIGHT_HEADER, *lines])


def event(
    name: str,
    offset: timedelta,
    event_id: str = "",
    kind: str = FINALIZED,
    bucket: str = "fleet",
) -> tuple:
    data = {"bucket": bucket, "name": name, "generation": 1, "size": 10}
    return event_id or f"{name} {offset} {kind}", kind, START + offset, data


def body(**overrides) -> str:
    marker_event = {
        "id": "e",
        "type": FINALIZED,
        "data": {"bucket": "fleet", "name": "processed/t/_SUCCESS"},
    }
    return json.dumps(marker_event | overrides)


def test_stage_counts_include_duplicates_and_nulls_and_execute_status_join(run):
    counts_df = run(
        "stage_row_counts",
        aircraft=[("A", "M", 1.0)] * 2 + [(None,) * 3],
        flights=[("F", "A", "", 1)],
    )
    assert_rows_equal(counts_df, [("aircraft", 3), ("flights", 1), ("status", 3)])
    assert "Join" in get_executed_plan(counts_df)


def test_restatement_replaces_all_rows_of_corrected_flight_and_ignores_new_flights(run):
    flights = [
        ("F1", "A", None, 2.0),
        ("F1", "A", None, 2.0),
        ("F1", "A", None, NAN),
        ("F2", "A", None, 9.0),
    ]
    files = [
        make_flight_file_row("z", "F1,A,,8"),
        make_flight_file_row(
            "a", "F1,B,,1", "F1,B,,3", "F2,A,,Inf", "F3,C,,1", hours_later=1
        ),
    ]
    expected = [("A", 3, 4.0, 0, 0.0, -4.0), ("B", 0, 0.0, 1, 3.0, 3.0)]
    assert_rows_equal(
        run("status_restatement", flights=flights, flight_files=files), expected
    )


def test_manifest_counts_bytes_and_validates_header(run):
    uppercase_header_csv = (
        "﻿" + FLIGHT_HEADER.upper() + "\r\nF,é,,1.5\nF,é,,NaN\n\nF,,,x"
    )
    files = [
        ("full", START, uppercase_header_csv),
        ("empty", START, ""),
        ("padded", START, FLIGHT_HEADER + " "),
    ]
    expected = [
        ("full", 86, True, 3, 1, 1, 1.5),
        ("empty", 0, False, 0, 0, 0, 0.0),
        ("padded", 56, False, 0, 0, 0, 0.0),
    ]
    assert_rows_equal(run("upload_manifest", flight_files=files), expected)


def test_record_is_late_if_lag_exceeds_seven_days_and_future_dated_if_negative(run):
    lines = [
        f"F,A,{day},1"
        for day in (march(2), march(3), march(10), march(11), "2024-02-30")
    ]
    assert_rows_equal(
        run(
            "late_flight_uploads",
            flight_files=[make_flight_file_row("raw/feed/a", *lines)],
        ),
        [("feed", 4, 1, 1, 0, 8)],
    )


def test_resend_groups_are_transitive_and_ignore_flights_without_hours(run):
    files = [
        make_flight_file_row("c", "1,,,1"),
        make_flight_file_row("b", "1,,,1", "2,,,1"),
        make_flight_file_row("a", "2,,,1", "3,,,1"),
    ]
    expected = [("a", "a", 3, 3), ("b", "a", 3, 3), ("c", "a", 3, 3), ("d", "d", 1, 0)]
    assert_rows_equal(
        run(
            "upload_resend_groups",
            flight_files=[*files, make_flight_file_row("d", "3,,,")],
        ),
        expected,
    )


def test_gaps_are_found_per_series_across_both_inputs_and_across_blocks(run):
    dates_by_id = {
        "F1": "2024-03-02",
        "F01": "2024-03-01",
        "F3": "soon",
        "F16383": None,
        "F16384": "2024-03-04",
    }
    dates_by_id |= dict.fromkeys(
        ["F" + "9" * 18, "F" + "9" * 19, "F2 ", "f2", "5", "6", "7", "9"]
    )
    flights = [(flight_id, None, day, None) for flight_id, day in dates_by_id.items()]
    gaps_df = run(
        "flight_number_gaps",
        flights=flights,
        flight_files=[("a", START, "\nF2\nF4,,2024-03-03")],
    )
    expected = [
        ("F", 2, 2, 1, march(1), None),
        ("F", 5, 16382, 16378, march(3), None),
        ("F", 16385, 10**18 - 2, 10**18 - 16386, march(4), None),
        ("", 8, 8, 1, None, None),
    ]
    assert_rows_equal(gaps_df, expected)


def test_gaps_use_earliest_valid_date_of_duplicates_and_ignore_unnumbered_rows(run):
    dates = [None, "2024-03-09", "2024-02-30", "2024-03-02", "2024-03-02", ""]
    flights = [
        (flight_id, "A", day, 1.0)
        for flight_id in ("F0", "F2047", "F2048", "F4095", None, "", "F")
        for day in dates
    ]
    flights += [
        ("F1", None, "2024-03-07", None),
        ("F2046", "A", "2024-03-01", 1.0),
        *[("F4097", "A", None, 1.0)] * 2,
    ]
    expected = [
        ("F", 2, 2045, 2044, march(7), march(1)),
        ("F", 2049, 4094, 2046, march(2), march(2)),
        ("F", 4096, 4096, 1, march(2), None),
    ]
    assert_rows_equal(
        run("flight_number_gaps", flights=flights, flight_files=[("empty", START, "")]),
        expected,
    )


def test_date_repair_parses_only_supported_formats(run):
    expected = [
        (" 2024-03-05 ", march(5), "iso"),
        ("2024-03-05 23:59:59", march(5), "iso_time"),
        ("05/03/2024", march(5), "day_first"),
        ("05-mAr-99", date(2099, 3, 5), "month_name"),
        ("  ", None, "missing"),
        (None, None, "missing"),
        *(
            (raw_date, None, "invalid")
            for raw_date in (
                "2024-03-05 24:00:00",
                "29/02/2023",
                "5/3/2024",
                "05-MRZ-24",
            )
        ),
    ]
    repaired_df = run(
        "flight_date_repair",
        flights=[("F", "A", raw_date, 1.0) for raw_date, _, _ in expected],
    )
    assert_rows_equal(
        repaired_df.select("flight_date", "flown_on", "date_form"), expected
    )


def test_distinguishes_exact_duplicates_from_conflicting_versions(run):
    flights = (
        [("copy", "A", None, NAN)] * 2
        + [("once", "A", None, 1.0)]
        + [(None, "A", None, 1.0)] * 2
    )
    flights += [
        ("mixed", "A", None, 1.0),
        ("mixed", "A", None, 1.0),
        ("mixed", "B", None, 5.0),
        ("mixed", None, "", INF),
    ]
    assert_rows_equal(
        run("duplicate_flights", flights=flights),
        [("copy", 2, 1, 1, 0.0), ("mixed", 4, 3, 2, 2.0)],
    )


def test_daily_total_of_exactly_24_hours_is_not_flagged(run):
    flights = flown(
        "A",
        *[(march(1), 0.1)] * 240,
        (march(2), 24.000001),
        (march(3), 13.0),
        (march(3), 13.0),
    )
    expected = [
        ("A", march(2), 1, 24.000001, 24.000001),
        ("A", march(3), 2, 26.0, 13.0),
    ]
    assert_rows_equal(run("impossible_flying_days", flights=flights), expected)


def test_outlier_requires_ten_flights_and_more_than_fourfold_deviation_from_median(run):
    durations = {
        "ten": [0.49, 0.5, 2, 2, 2, 3, 3, 3, 8, 8.01],
        "nine": [2] * 8 + [100, 0, NAN],
    }
    flights = [
        ("F", aircraft_id, None, float(hours))
        for aircraft_id, values in durations.items()
        for hours in values
    ]
    expected = [
        ("F", "ten", None, 0.49, 2.0, "short"),
        ("F", "ten", None, 8.01, 2.0, "long"),
    ]
    assert_rows_equal(run("duration_outliers", flights=flights), expected)


def test_snapshot_reconciliation_uses_hours_tolerance_and_null_safe_comparison(run):
    snapshot = [
        ("same", "M", 0.0),
        ("hours", "M", 0.0),
        ("model", None, 1.0),
        ("both", "M", 1.0),
        ("gone", "M", 1.0),
    ]
    export_csv = "header\nsame,M,0.001\nhours,M,0.0011\nmodel,M,1\nboth,N,NaN\nnew,,"
    expected = [
        ("hours", "hours", "M", "M", 0.0, 0.0011),
        ("model", "model", None, "M", 1.0, 1.0),
        ("both", "model_and_hours", "M", "N", 1.0, None),
        ("gone", "only_stored", "M", None, 1.0, None),
        ("new", "only_export", None, None, None, None),
    ]
    assert_rows_equal(
        run(
            "snapshot_reconciliation",
            aircraft=snapshot,
            aircraft_files=[("f", START, export_csv)],
        ),
        expected,
    )


def test_rows_with_same_normalized_id_conflict_only_if_values_differ(run):
    snapshot = [
        ("a-1", "M", 1.0),
        ("A1 ", None, NAN),
        ("B", "M", 1.0),
        ("B", "M", 2.0),
        ("C", "M", 1.0),
    ]
    snapshot += [("D", "M", None), ("D", "m", None), ("--", "M", 1.0), ("-", "N", 2.0)]
    expected = [
        ("A1", 2, 2, 1, 1.0, 1.0, False),
        ("B", 2, 1, 1, 1.0, 2.0, True),
        ("D", 2, 1, 2, None, None, True),
    ]
    assert_rows_equal(run("snapshot_key_conflicts", aircraft=snapshot), expected)


def test_hours_reconciliation_assigns_each_flight_to_one_category(run):
    snapshot = [("once", "M", NAN), ("once", "M", None), ("blank", "M", None)] + [
        ("twice", "M", 1.0)
    ] * 2
    aircraft_hours = [
        (None, 1.0),
        ("stranger", 2.0),
        ("blank", 4.0),
        ("once", 8.0),
        ("once", INF),
        ("twice", 16.0),
    ]
    expected = [
        ("no_aircraft_id", 1, 1.0, 0.0),
        ("unknown_aircraft", 1, 2.0, 0.0),
        ("null_initial_hours", 1, 4.0, 0.0),
        ("credited_once", 2, 8.0, 8.0),
        ("credited_repeatedly", 1, 16.0, 32.0),
    ]
    flights = [("F", aircraft_id, None, hours) for aircraft_id, hours in aircraft_hours]
    assert_rows_equal(
        run("hours_reconciliation", aircraft=snapshot, flights=flights), expected
    )


def test_orphan_detection_is_case_sensitive_and_ignores_null_snapshot_keys(run):
    flights = flown("a", (march(9), 1.0), (march(2), NAN), ("2023-02-29", 2.0)) + flown(
        "A", (march(1), 1.0)
    )
    orphans_df = run(
        "orphan_flight_keys",
        aircraft=[("A", "M", 1.0), (None, "M", 1.0)],
        flights=flights,
    )
    assert_rows_equal(orphans_df, [("a", 3, 3.0, march(2), march(9))])


def test_column_profile_counts_code_points_and_normalizes_nans_and_signed_zeros(run):
    snapshot = [
        ("\U0001f6e9é", None, NAN),
        ("", None, NAN),
        ("", None, 0.0),
        (None, None, -0.0),
        ("a", None, 7.0),
    ]
    expected = [
        ("aircraft", "aircraft_id", 5, 1, 3, 2, None, None, None),
        ("aircraft", "model", 5, 5, 0, None, None, None, None),
        ("aircraft", "initial_total_flight_hours", 5, 0, 3, None, 2, 0.0, 7.0),
        *(
            ("flights", column, 0, 0, 0, *[None] * 4)
            for column in ("flight_id", "aircraft_id", "flight_date")
        ),
        ("flights", "flight_duration_hours", 0, 0, 0, None, 0, None, None),
    ]
    assert_rows_equal(
        run("input_column_profile", aircraft=snapshot, flights=[]), expected
    )


def test_ledger_includes_only_positive_durations_up_to_24_hours(run):
    flights = flown(
        "A",
        (march(2), 24.0),
        (march(1), 1.0),
        (march(1), 1.0),
        (march(3), 24.01),
        (march(4), 0.0),
    )
    ledger_df = run(
        "daily_hours_ledger",
        aircraft=[("A", "M", 5.0), ("A", "M", 10.0)],
        flights=flights,
    )
    assert_rows_equal(
        ledger_df, [("A", march(1), 2, 2.0, 12.0), ("A", march(2), 1, 24.0, 36.0)]
    )


def test_rollup_counts_distinct_aircraft_and_keeps_null_model_group(run):
    april = date(2024, 4, 1)
    flights = (
        flown("A", (march(31), 1.0), (april, 2.0))
        + flown("B", (april, 4.0))
        + flown("C", (april, 8.0))
    )
    expected = [
        ("model_month", "M", march(1), 1, 1.0, 1, 1.0),
        ("model_month", "M", april, 1, 2.0, 1, 2.0),
        ("model_month", None, april, 1, 4.0, 1, 4.0),
        ("model", "M", None, 2, 3.0, 1, 3.0),
        ("model", None, None, 1, 4.0, 1, 4.0),
        ("month", None, march(1), 1, 1.0, 1, 1.0),
        ("month", None, april, 2, 6.0, 2, 3.0),
        ("fleet", None, None, 3, 7.0, 2, 3.5),
    ]
    fleet = [("A", "M", 0.0), ("B", None, 0.0)]
    assert_rows_equal(
        run("model_utilization_rollup", aircraft=fleet, flights=flights), expected
    )


def test_ranking_keeps_top_ten_aircraft_per_model_and_breaks_ties_by_id(run):
    fleet = [(aircraft_id, "M", 5.0) for aircraft_id in "ABCDEFGHIJK"] + [
        ("unknown", "M", None)
    ]
    expected = [
        ("M", 1, "K", 6.0),
        *(
            ("M", rank, aircraft_id, 5.0)
            for rank, aircraft_id in enumerate("ABCDEFGHI", 2)
        ),
    ]
    flights = [("F", "K", None, 1.0), ("F", "J", None, 25.0)]
    assert_rows_equal(
        run("highest_time_aircraft", aircraft=fleet, flights=flights), expected
    )


def test_rolling_peak_uses_28_day_window_and_breaks_ties_by_earliest_date(run):
    flights = flown("in", (march(1), 2.0), (march(28), 3.0)) + flown(
        "out", (march(1), 3.0), (march(29), 3.0)
    )
    assert_rows_equal(
        run("peak_rolling_hours", flights=flights),
        [("in", march(28), 5.0, 2), ("out", march(1), 3.0, 1)],
    )


def test_ground_spell_requires_at_least_14_idle_days(run):
    days = [date(2023, 6, 30), date(2023, 7, 14), date(2023, 7, 29), date(2024, 6, 16)]
    expected = [
        ("A", date(2023, 7, 15), date(2023, 7, 28), 14, False),
        ("A", date(2023, 7, 30), date(2024, 6, 15), 322, False),
        ("A", date(2024, 6, 17), date(2024, 6, 30), 14, True),
        ("never", date(2023, 7, 1), date(2024, 6, 30), 366, True),
    ]
    fleet = [("A", "M", 0.0), ("never", "M", 0.0)]
    flights = flown("A", *((day, 1.0) for day in days))
    assert_rows_equal(run("ground_spells", aircraft=fleet, flights=flights), expected)


# Four intervals between checks: 10, 10.5, 8 and 7.5 flight hours. Checks are ordered after same-day flights.
MAINTENANCE_TABLES = {
    "aircraft": [("A", "M", 0.0)],
    "flights": flown(
        "A", *zip(map(march, (1, 2, 3, 5, 7, 9)), (20.0, 4.0, 6.0, 10.5, 8.0, 7.5))
    ),
    "maintenance_checks": [(day, "A", "line", march(day)) for day in (1, 3, 5, 7, 9)],
    "check_intervals": [("M", "line", 10.0)],
}


def test_hours_equal_to_check_interval_are_not_an_overrun(run):
    assert_rows_equal(
        run("check_overruns", **MAINTENANCE_TABLES),
        [("A", "line", march(3), march(5), 10.5, 10.0)],
    )


def test_check_at_exactly_80_percent_of_interval_is_not_early(run):
    assert_rows_equal(
        run("check_interval_usage", **MAINTENANCE_TABLES),
        [("M", "line", 10.0, 4, 1, 1, 9.0, 4.5)],
    )


def test_schedule_blocks_can_reach_interval_limit_and_never_split_a_day(run):
    blocks = [(1, 1, 20.0), (2, 3, 10.0), (5, 5, 10.5), (7, 7, 8.0), (9, 9, 7.5)]
    expected = [
        ("A", block_number, march(first), march(last), hours)
        for block_number, (first, last, hours) in enumerate(blocks, 1)
    ]
    assert_rows_equal(run("minimal_check_schedule", **MAINTENANCE_TABLES), expected)


def test_maintenance_validation_applies_first_matching_rule(run):
    expected = [
        (9, "A", "line", march(1), "duplicate", 2),
        (2, "A", "line", march(1), "accepted", None),
        (5, "A", "line", march(1), "duplicate", 2),
        (3, "a", "line", None, "missing_field", None),
        (4, "", "line", march(1), "unknown_aircraft", None),
        (6, "B", "line", march(1), "no_plan", None),
        (7, "A", "Line", march(1), "unplanned_type", None),
        (8, "A", "Line", march(1), "unplanned_type", None),
    ]
    overrides = {
        "maintenance_checks": [row[:4] for row in expected],
        "aircraft": [("A", "M", 0), ("B", None, 0)],
    }
    assert_rows_equal(
        run("maintenance_log_validation", **MAINTENANCE_TABLES | overrides), expected
    )


def test_dead_letter_reports_first_matching_reason(run):
    reasons = {
        "": "empty_body",
        " ": "malformed",
        f"[{body()}]": "malformed",
        body(type="", data=None): "missing_type",
        body(data="{}"): "missing_data",
        body(data={"Bucket": "b"}): "missing_bucket",
        body(data={"bucket": "b", "more": {"name": "n"}}): "missing_name",
        body(id=None, time="soon"): None,
    }
    dead_letters_df = run(
        "event_dead_letters",
        event_deliveries=[(i, START, payload) for i, payload in enumerate(reasons)],
    )
    assert_rows_equal(
        dead_letters_df.select("body", "reason"),
        [pair for pair in reasons.items() if pair[1]],
    )


def test_payload_that_closes_json_wrapper_is_rejected_as_malformed(run):
    suffixes = [
        '],"x":[1',
        '],"complete":true} junk',
        ',{"seal":""}]',
        ',{"seal":""}',
        "]",
    ]
    payloads = [body(seal="", tags=["a]"]), *(body() + suffix for suffix in suffixes)]
    deliveries = [(i, START, payload) for i, payload in enumerate(payloads)]
    dead_letters_df = run("event_dead_letters", event_deliveries=deliveries)
    assert_rows_equal(
        dead_letters_df.select("body", "reason"),
        [(payload, "malformed") for payload in payloads[1:]],
    )
    for job in (
        "completion_notifier_stream",
        "event_archive_stream",
        "notification_broker_publish",
    ):
        assert_rows_equal(run(job).select("delivery_id"), [(0,)])
    assert run("delivery_health").first().unreadable == len(suffixes)


def test_missed_markers_report_mismatch_reason(run):
    reasons = {
        "processed/t/_SUCCESS\n": None,
        "Processed/t/_success": "wrong_case",
        "processed/t/_SUCCESS\r": "trailing_text",
        "processed/t/u/_SUCCESS": "wrong_path",
        "processed/t/done": None,
    }
    events = [event(name, HOUR) for name in reasons] * 2 + [
        event("processed/t/_SUCCESS", HOUR, bucket="other")
    ]
    expected = [
        *(pair for pair in reasons.items() if pair[1]),
        ("processed/t/_SUCCESS", "wrong_bucket"),
    ]
    assert_rows_equal(
        run("missed_markers", object_events=events).select("object_name", "reason"),
        expected,
    )


def test_delivery_is_late_after_ten_minutes_excluding_redeliveries(run):
    deliveries = [
        (1, START, body(id="on time", time="2024-03-10T00:50:00+01:00")),
        (2, START, body(id="late", time="2024-03-09T23:49:59.5Z")),
        (3, START, "{"),
        (0, START + 24 * HOUR, body(id="late", time="2024-03-09T23:49:59.5Z")),
    ]
    expected = [(march(10), 3, 1, 0, 1, 600.5), (march(11), 1, 0, 1, 0, None)]
    assert_rows_equal(run("delivery_health", event_deliveries=deliveries), expected)


def test_table_is_stale_after_more_than_168_hours(run):
    events = [
        event("processed/fresh/_SUCCESS", hours * HOUR) for hours in (-5, -5, -2, 0)
    ]
    events += [
        event("processed/stale/_SUCCESS", -TICK),
        event("anything", 168 * HOUR, kind=DELETED),
    ]
    expected = [
        ("fresh", 3, START, 3 * 3600.0, False),
        ("stale", 1, START - TICK, None, True),
    ]
    assert_rows_equal(run("table_freshness", object_events=events), expected)


def test_upload_matches_first_marker_at_or_after_upload_time(run):
    events = [
        event("processed/t/_SUCCESS", HOUR, marker_id) for marker_id in ("m2", "m1")
    ]
    upload_offsets = {"before": 0 * HOUR, "with": HOUR, "after": HOUR + TICK}
    events += [
        event("raw_data/t/a", offset, upload_id)
        for upload_id, offset in upload_offsets.items()
    ]
    latency_df = run("upload_to_marker_latency", object_events=events).select(
        "upload_id", "marker_id", "wait_seconds"
    )
    assert_rows_equal(
        latency_df,
        [("before", "m1", 3600.0), ("with", "m1", 0.0), ("after", None, None)],
    )


def test_staging_run_is_abandoned_when_latest_remaining_file_is_over_24_hours_old(run):
    events = [event("staging/t/recent/a", 0 * HOUR), event("staging/t/old/a", -TICK)]
    events += [
        event("staging/t/old/b", HOUR),
        event("staging/t/old/b", 24 * HOUR, kind=DELETED),
    ]
    expected = [("fleet", "t", "old", 1, 10, START - TICK)]
    assert_rows_equal(run("abandoned_staging_runs", object_events=events), expected)
