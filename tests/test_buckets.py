"""Tests for the object version and run history reports, using hand-computed expected results."""

from datetime import timedelta

from tachbook.operators.runs import build_run_history
from tachbook.operators.versions import (
    compute_daily_footprint,
    compute_version_lifetimes,
    audit_retention,
)
from tachbook.sources.events import flatten_events
from tests.awkward import ARCHIVED, DELETED, FINALIZED, START
from tests.support import assert_rows_equal, make_input_df

DAY = timedelta(days=1)
MINUTE = timedelta(minutes=1)


def events(spark, *changes):
    """Build flattened events from (name, generation, type, offset from START) tuples, with size equal to generation."""
    rows = [
        (
            str(i),
            event_type,
            START + offset,
            {"bucket": "b", "name": name, "generation": size, "size": size},
        )
        for i, (name, size, event_type, offset) in enumerate(changes)
    ]
    return flatten_events(make_input_df(spark, "object_events", rows * 2))


def test_daily_footprint_includes_overwritten_version_until_deleted(spark):
    events_df = events(
        spark,
        ("raw_data/t/a", 10, FINALIZED, 0 * DAY),
        ("raw_data/t/a", 25, FINALIZED, 1 * DAY),
        ("raw_data/t/a", 10, ARCHIVED, 1 * DAY),
        ("raw_data/t/a", 10, DELETED, 30 * DAY),
        ("raw_data/t/a", 25, DELETED, 31 * DAY),
        ("raw_data/t/from_before_the_archive", 7, DELETED, 2 * DAY),
    )
    daily_sizes = [
        (0, 10, 0, 10, 0),
        (1, 25, 0, 25, 10),
        (30, 0, 10, 25, 0),
        (31, 0, 25, 0, 0),
    ]
    expected = [
        ("b", "raw_data", (START + day * DAY).date(), *sizes)
        for day, *sizes in daily_sizes
    ]
    assert_rows_equal(compute_daily_footprint(events_df), expected)


def test_version_lifetimes_use_size_from_event_with_null_timestamp(spark):
    version = {"bucket": "b", "name": "a", "generation": 1}
    rows = [
        ("timed", FINALIZED, START, version),
        ("sized", FINALIZED, None, version | {"size": 5}),
    ]
    lifetimes_df = compute_version_lifetimes(
        flatten_events(make_input_df(spark, "object_events", rows))
    )
    assert_rows_equal(lifetimes_df, [("b", "a", 1, 5, START, None, None)])


def test_retention_audit_reports_versions_past_grace_period_and_expiring_live_versions(
    spark,
):
    events_df = events(
        spark,
        ("overdue", 1, FINALIZED, -31 * DAY - MINUTE),
        ("within the grace", 2, FINALIZED, -31 * DAY),
        ("due in a week", 4, FINALIZED, -23 * DAY),
        ("replaced", 8, FINALIZED, -25 * DAY),
        ("replaced", 8, ARCHIVED, -24 * DAY),
        ("deleted", 16, FINALIZED, -50 * DAY),
        ("deleted", 16, DELETED, -20 * DAY),
        ("newest", 32, FINALIZED, 0 * DAY),
    )
    assert_rows_equal(
        audit_retention(events_df),
        [("b", "other", 5, 47, 1, 1, 2, START - 31 * DAY - MINUTE)],
    )


def test_run_history_flags_overlaps_with_long_run_but_not_failed_run(spark):
    spans = {
        "long": (0, 100),
        "inside": (5, 7),
        "across": (90, 120),
        "next": (120, 121),
    }
    spans["failed"] = (-9, 30 * 24 * 60)
    changes = [
        (f"staging/t/{run}/part", 1, event_type, minute * MINUTE)
        for run, span in spans.items()
        for event_type, minute in zip((FINALIZED, DELETED), span)
    ]
    history_df = build_run_history(
        events(spark, *changes, ("staging/other/elsewhere/part", 1, FINALIZED, MINUTE))
    )
    expected = [
        ("failed", None, None, False),
        ("long", "failed", 9 * 60.0, False),
        ("inside", "long", -95 * 60.0, True),
        ("across", "long", -10 * 60.0, True),
        ("next", "across", 0.0, False),
        ("elsewhere", None, None, False),
    ]
    assert_rows_equal(
        history_df.select("run_name", "previous_run", "idle_seconds", "overlapping"),
        expected,
    )


def test_run_end_time_handles_long_runs_and_ignores_file_expiry(spark):
    hour = 60 * MINUTE
    file_spans = {
        "slow/a": (0 * hour, 7 * hour),
        "slow/forgotten": (hour / 2, hour / 2 + 30 * DAY),
        "inside/a": (1 * hour, 2 * hour),
        "weeks/a": (8 * hour, 8 * hour + 30 * DAY - MINUTE),
    }
    changes = [
        (f"staging/t/{name}", 1, event_type, offset)
        for name, span in file_spans.items()
        for event_type, offset in zip((FINALIZED, DELETED), span)
    ]
    history_df = build_run_history(
        events(spark, *changes, ("staging/t/open/a", 1, FINALIZED, 9 * DAY))
    )
    expected = [
        ("slow", START + 7 * hour, "expired", False),
        ("inside", START + 2 * hour, "own", True),
        ("weeks", START + file_spans["weeks/a"][1], "own", False),
        ("open", START + 9 * DAY, "pending", True),
    ]
    assert_rows_equal(
        history_df.select("run_name", "ended_at", "cleanup", "overlapping"), expected
    )
