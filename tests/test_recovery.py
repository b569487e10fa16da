"""Tests for recovering flights, hours and completion events from synthetic malformed input."""

import json

from tachbook.operators.deliveries import recovered_completions
from tachbook.operators.notifications import build_notifications_from_deliveries
from tachbook.operators.orphans import attribute_orphan_hours
from tachbook.operators.salvage import upsert_salvaged_records, salvage_records
from tachbook.schemas import FLIGHTS
from tachbook.sources.csv import parse_uploads
from tests.awkward import FINALIZED, FLIGHT_HEADER, START
from tests.support import assert_rows_equal, make_input_df


def recover_records(spark, *contents):
    uploads = [(str(i), START, content) for i, content in enumerate(contents)]
    return salvage_records(make_input_df(spark, "flight_files", uploads)).drop(
        "file_name"
    )


def test_each_file_is_parsed_using_its_own_header(spark):
    recovered_df = recover_records(
        spark,
        "F1,A,d,1.5\nF2,A,d,2.5",
        '﻿FLIGHT_ID;AIRCRAFT_ID;FLIGHT_DATE;FLIGHT_DURATION_HOURS\r\nF3;"A;B";d,e;3,5\r\nF4;;d;1',
        "aircraft_id,flight_id,flight_duration_hours,flight_date\nA,F5,4.5,d\nA,F6,NaN,d",
        "",
    )
    expected = [
        (1, "F1", "A", "d", 1.5, "missing_header", None, "insert"),
        (2, "F3", "A;B", "d,e", 3.5, "semicolons", None, "replace"),
        (2, "F5", "A", "d", 4.5, "column_order", None, "replace"),
    ]
    assert_rows_equal(recovered_df, expected)


def test_salvage_repairs_known_duration_formats_and_skips_ambiguous_values(spark):
    durations = [
        '"1,25"',
        "2,75",
        "2h30",
        "3.5 h",
        "1.5",
        "2h75",
        "n/a",
        "1,2,3",
        "1.5,20",
        "",
    ]
    recovered_df = recover_records(
        spark, "\n".join([FLIGHT_HEADER, *(f"F,A,,{text}" for text in durations)])
    )
    expected = [
        (1.25, "decimal_comma"),
        (2.75, "decimal_comma"),
        (2.5, "hours_and_minutes"),
        (3.5, "unit"),
    ]
    assert_rows_equal(recovered_df.select("flight_duration_hours", "repair"), expected)


def test_upserting_salvaged_records_keeps_one_row_per_line(spark):
    uploads_df = make_input_df(
        spark,
        "flight_files",
        [("f", START, 'F1,A,,1\nF2,A,,2,75\nF3,A,,"3,5"\nF4,A,,4')],
    )
    salvaged_df = salvage_records(uploads_df)
    expected = [("F1", None, "insert"), ("F2", 2.0, "replace"), ("F3", None, "replace")]
    assert_rows_equal(
        salvaged_df.select("flight_id", "loaded_hours", "action"), expected
    )
    merged_df = upsert_salvaged_records(parse_uploads(uploads_df, FLIGHTS), salvaged_df)
    assert_rows_equal(
        merged_df.select("line_no", "flight_duration_hours"),
        [(1, 1.0), (2, 2.75), (3, 3.5), (4, 4.0)],
    )


def test_fifth_column_declared_in_header_is_not_parsed_as_decimals(spark):
    assert_rows_equal(
        recover_records(spark, f"{FLIGHT_HEADER},passengers\nF,A,d,2,150"), []
    )


def make_marker_payload(event_id: str, table_name: str) -> str:
    data = {
        "note": {"text": 'a "}" : "{'},
        "bucket": "fleet",
        "name": f"processed/{table_name}/_SUCCESS",
    }
    return json.dumps({"id": event_id, "type": FINALIZED, "data": data | {"size": "0"}})


def test_truncated_payload_is_recovered_only_when_object_name_is_complete(spark):
    body = make_marker_payload("e", "t")
    non_marker_body = make_marker_payload("e", "t").replace("_SUCCESS", "_SUCCESS.tmp")
    truncated_rows = [(length, START, body[:length]) for length in range(len(body))]
    truncated_rows += [
        (-length, START, non_marker_body[:length])
        for length in range(1, len(non_marker_body))
    ]
    recovered_df = recovered_completions(
        make_input_df(spark, "event_deliveries", truncated_rows)
    )
    name_end = body.index('_SUCCESS"') + len('_SUCCESS"')
    expected = [(length, "e", "t") for length in range(name_end, len(body))]
    assert_rows_equal(recovered_df.select("delivery_id", "id", "table_name"), expected)
    notifications_df = build_notifications_from_deliveries(
        recovered_df.select("delivery_id", "received_at", "body")
    )
    assert_rows_equal(
        notifications_df.select("delivery_id", "id", "table_name"), expected
    )


def test_recovered_event_with_intact_delivery_is_flagged_already_announced(spark):
    bodies = [
        make_marker_payload("told", "t"),
        make_marker_payload("told", "t")[:-1],
        make_marker_payload("lost", "t")[:-1],
    ]
    deliveries_df = make_input_df(
        spark, "event_deliveries", [(i, START, body) for i, body in enumerate(bodies)]
    )
    recovered_df = recovered_completions(deliveries_df).select(
        "id", "already_announced"
    )
    assert_rows_equal(recovered_df, [("told", True), ("lost", False)])


def test_orphan_hours_are_attributed_only_to_unambiguous_matches(spark):
    aircraft = [("QA-NORTH", "M", 100.0), ("QB-1", "M", 0.0), ("QB-2", "M", None)]
    flight_hours = [
        ("QA-NORTH", 1.0),
        ("qa-north ", 2.0),
        ("QA-NRTH", 4.0),
        ("QA-NRTH", 90.0),
        ("QB-3", 8.0),
    ]
    flights_df = make_input_df(
        spark,
        "flights",
        [("F", aircraft_id, None, hours) for aircraft_id, hours in flight_hours],
    )
    unchanged = [("QB-1", "M", 0, 0, 0.0, 0.0), ("QB-2", "M", 0, 0, 0.0, None)]
    expected = [("QA-NORTH", "M", 2, 2, 6.0, 107.0), *unchanged]
    assert_rows_equal(
        attribute_orphan_hours(make_input_df(spark, "aircraft", aircraft), flights_df),
        expected,
    )
