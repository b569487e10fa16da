"""Tests that a single-row update neither reads nor rewrites existing output, by temporarily corrupting its files."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyarrow import parquet as pq

from tests.awkward import START
from tests.support import (
    LARGE_INPUT_SETTINGS,
    add_rows,
    assert_rows_equal,
    run_job,
    settings,
)

AIRCRAFT_ROWS = [(f"A{i}", "M", 990.0) for i in range(2000)]
FLIGHT_ROWS = [(f"F{i}", f"A{i}", None, 5.0) for i in range(2000)]


@contextmanager
def unreadable(folder: Path) -> Iterator[None]:
    original_contents = {
        file: file.read_bytes() for file in folder.rglob("part-*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def count_stored_rows(folder: Path) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    )


def change(
    spark, tmp_path, job: str, table: str, initial_rows: list[tuple], new_row: tuple
):
    """Run a job, append one input row and rerun it. Return the rerun's result and the number of rows it wrote."""
    out = tmp_path / "out"
    for name, rows in {
        "aircraft": AIRCRAFT_ROWS,
        "flights": FLIGHT_ROWS,
        table: initial_rows,
    }.items():
        add_rows(tmp_path, name, rows)
    run_job(job, spark, tmp_path, out)
    initial_count = count_stored_rows(out)
    add_rows(tmp_path, table, [new_row])
    with unreadable(
        out / "merged_flights" if table == "flight_files" else out
    ), settings(spark, LARGE_INPUT_SETTINGS):
        result_df = run_job(job, spark, tmp_path, out)
    return result_df, count_stored_rows(out) - initial_count


def test_new_flight_writes_one_running_status_row(spark, tmp_path):
    df, rows_written = change(
        spark,
        tmp_path,
        "running_status_stream",
        "flights",
        FLIGHT_ROWS,
        ("G", "A7", None, 2.0),
    )
    assert rows_written == 1
    assert_rows_equal(
        df.filter("aircraft_id in ('A7', 'A8')"),
        [("A7", "M", 2, 997.0), ("A8", "M", 1, 995.0)],
    )


def test_flight_exactly_reaching_milestone_writes_one_alert(spark, tmp_path):
    df, rows_written = change(
        spark,
        tmp_path,
        "hours_milestone_stream",
        "flights",
        FLIGHT_ROWS,
        ("G", "A7", None, 5.0),
    )
    assert rows_written == 1
    assert_rows_equal(df, [("A7", 1000, "M")])


def test_upserting_one_correction_writes_one_flight_row_and_one_file_entry(
    spark, tmp_path
):
    initial_upload = ("a", START, "header\nF1,A1,,1\nF2,A2,,1")
    correction = ("b", START, "header\nF2,A2,,2")
    df, rows_written = change(
        spark,
        tmp_path,
        "flight_log_upsert",
        "flight_files",
        [initial_upload],
        correction,
    )
    assert (rows_written, df.count()) == (2, len(FLIGHT_ROWS))
    assert_rows_equal(
        df.dropna(subset="source_file"),
        [("F1", "A1", None, 1.0, "a"), ("F2", "A2", None, 2.0, "b")],
    )
