"""Tests for the business rules of the aircraft status update."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tachbook import outputs
from tachbook.operators.status import (
    apply_recent_hours,
    preview_run,
    sum_recent_hours,
    update_status,
)
from tachbook.plans.status import validated_aircraft_status
from tachbook.schemas import AIRCRAFT
from tests import support
from tests.awkward import INF, NAN
from tests.support import add_rows, assert_rows_equal, make_input_df


def make_flights_df(spark, *flight_hours):
    return make_input_df(
        spark,
        "flights",
        [("F", aircraft_id, "any text", hours) for aircraft_id, hours in flight_hours],
    )


def test_hours_are_summed_per_id_with_null_ids_as_one_group(spark):
    flight_hours = [
        ("A", 5.5),
        ("B", 3.0),
        ("A", 6.1),
        ("A", None),
        ("C", None),
        (None, 1),
        (None, 2),
    ]
    flights_df = make_flights_df(spark, *flight_hours)
    assert_rows_equal(
        sum_recent_hours(flights_df),
        [("A", 11.6), ("B", 3.0), ("C", None), (None, 3.0)],
    )


def test_recent_hours_are_added_and_idle_aircraft_are_unchanged(spark):
    aircraft_df = make_input_df(
        spark,
        "aircraft",
        [("A", "Wide", 1000.0), ("B", "Narrow", 2000.0), ("C", None, 3000.0)],
    )
    recent_hours_df = spark.createDataFrame(
        [("A", 50.5), ("B", 100.0)], ["aircraft_id", "recent_flight_hours"]
    )
    status_df = apply_recent_hours(aircraft_df, recent_hours_df)
    assert status_df.columns == ["aircraft_id", "model", "updated_total_flight_hours"]
    assert_rows_equal(
        status_df, [("A", "Wide", 1050.5), ("B", "Narrow", 2100.0), ("C", None, 3000.0)]
    )


@pytest.mark.parametrize(
    ("snapshot", "flown", "totals"),
    [
        pytest.param([("A", 10.0)], [("A", None)], [10.0], id="only null durations"),
        pytest.param([("A", None)], [("A", 4.0)], [None], id="unknown initial hours"),
        pytest.param(
            [(None, 1.0)], [(None, 4.0), ("B", 4.0)], [1.0], id="null and unknown ids"
        ),
        pytest.param(
            [("a1", 0.0), ("A1", 0.0), ("A1 ", 0.0)],
            [("A1", 2.0)],
            [0.0, 2.0, 0.0],
            id="spelling",
        ),
        pytest.param(
            [("A", 1.0), ("A", 2.0)], [("A", 3.0), ("A", 3.0)], [7.0, 8.0], id="repeats"
        ),
        pytest.param(
            [("A", 10.0), ("B", 10.0)],
            [("A", -3.0), ("B", NAN)],
            [7.0, NAN],
            id="negative, NaN",
        ),
        pytest.param(
            [("A", 1.0), ("B", 1.0)],
            [("A", INF), ("B", INF), ("B", -INF)],
            [INF, NAN],
            id="Inf",
        ),
    ],
)
def test_update_status_does_not_clean_or_deduplicate_inputs(
    spark, snapshot, flown, totals
):
    aircraft_df = make_input_df(
        spark,
        "aircraft",
        [(aircraft_id, "M", hours) for aircraft_id, hours in snapshot],
    )
    expected = [
        (aircraft_id, "M", total) for (aircraft_id, _), total in zip(snapshot, totals)
    ]
    assert_rows_equal(
        update_status(aircraft_df, make_flights_df(spark, *flown)), expected
    )


_ENTRIES = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "", None]),
        st.sampled_from([None, 0.25, 3.0, -1.5, NAN, INF]),
    ),
    max_size=8,
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(snapshot=_ENTRIES, first=_ENTRIES, second=_ENTRIES)
def test_two_incremental_updates_match_single_full_update(
    spark, snapshot, first, second
):
    aircraft_df = make_input_df(
        spark,
        "aircraft",
        [(aircraft_id, "M", hours) for aircraft_id, hours in snapshot],
    )
    intermediate_df = update_status(aircraft_df, make_flights_df(spark, *first)).toDF(
        *AIRCRAFT.names
    )
    expected = update_status(
        aircraft_df, make_flights_df(spark, *second, *first).repartition(3)
    ).collect()
    assert len(expected) == len(snapshot)
    assert_rows_equal(
        update_status(intermediate_df, make_flights_df(spark, *second)), expected
    )


def test_preview_shows_every_stage_untruncated_with_the_schema(spark, capsys):
    model = "long " * 100
    aircraft_df = make_input_df(
        spark, "aircraft", [(f"A{i:02d}", model, 1.0) for i in range(30)]
    )
    preview = preview_run(
        aircraft_df, make_flights_df(spark, *((f"A{i:02d}", 1.0) for i in range(30)))
    )
    stages = (preview.aircraft, preview.flights, preview.recent_hours, preview.status)
    assert [stage.count() for stage in stages] == [5, 5, 5, 10]
    preview.show()
    stdout = capsys.readouterr().out
    assert stdout.count(model) == 15
    assert "updated_total_flight_hours: double" in stdout


def test_validation_quarantines_each_rejected_row_with_its_reason(spark, tmp_path):
    rejected = [
        ("F1", "A", "d", 3.0, "repeat"),
        ("F1", "B", "d", 3.0, "repeat"),
        ("F1", "A", "d", 2.0, "repeat"),
        ("F1", "A", "d", 30.0, "implausible_duration"),
        ("F2", "A", "d", NAN, "implausible_duration"),
        ("F3", "A", "d", None, "missing_duration"),
        ("F4", None, "d", 1.0, "missing_aircraft_id"),
        (None, "A", "d", 1.0, "missing_flight_id"),
    ]
    add_rows(tmp_path, "aircraft", [("A", "M", 10.0), ("B", "M", None)])
    add_rows(
        tmp_path,
        "flights",
        [("F1", "A", "d", 3.0), *(row[:4] for row in rejected * 2)],
        files=2,
    )
    for _ in range(2):
        status_df = validated_aircraft_status(spark, str(tmp_path), f"{tmp_path}/out")
    assert_rows_equal(status_df, [("A", "M", 1, 12, 13.0), ("B", "M", 0, 2, None)])
    quarantine_table = outputs.REJECTED_FLIGHTS.at(spark, f"{tmp_path}/out")
    assert_rows_equal(quarantine_table.read(), [(*row, 2) for row in rejected])


@pytest.mark.parametrize(
    "size", [{}, support.LARGE_INPUT_SETTINGS], ids=["plain", "salted"]
)
def test_validation_accepts_empty_string_ids_and_counts_duplicates_across_files(
    spark, tmp_path, size
):
    flights = [
        ("", "", None, 24.0),
        ("F", "A", None, 1.5),
        ("F", "A", "d", 1.5),
        ("F", "A", "d", INF),
        (None,) * 4,
    ]
    add_rows(
        tmp_path,
        "aircraft",
        [("A", "M", 10.0), ("A", None, NAN), ("", "M", 0.0), (None, "M", 1.0)],
    )
    add_rows(tmp_path, "flights", flights * 3, files=3)
    with support.settings(spark, size):
        status_df = validated_aircraft_status(spark, str(tmp_path), f"{tmp_path}/out")
        assert_rows_equal(status_df, [("A", "M", 1, 8, 11.5), ("", "M", 1, 2, 24.0)])
    rejections = [
        ("repeat", 2),
        ("repeat", 2),
        ("repeat", 3),
        ("implausible_duration", 3),
        ("missing_flight_id", 3),
    ]
    quarantine_table = outputs.REJECTED_FLIGHTS.at(spark, f"{tmp_path}/out")
    assert_rows_equal(
        quarantine_table.read(),
        [row + rejection for row, rejection in zip(flights, rejections)],
    )
