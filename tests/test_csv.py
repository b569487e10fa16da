"""Tests for permissive CSV parsing. The malformed lines are synthetic."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from tachbook.schemas import AIRCRAFT, FLIGHTS
from tachbook.sources.csv import (
    LINES_PER_BLOCK,
    read_csv,
    explode_upload_lines,
    parse_uploads,
)
from tests import awkward
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_rows_equal,
    make_input_df,
    settings,
)

PARSE_CASES = [
    (",b,2", (None, "b", 2.0)),
    ("k1,c,abc", ("k1", "c", None)),
    ("k2,d", ("k2", "d", None)),
    ("k3,e,5,extra", ("k3", "e", 5.0)),
    ('k4,"h,i","1,5"', ("k4", "h,i", None)),
    ('"k5","",""', ("k5", None, None)),
    (" k6 , m ,  1.5e1 ", (" k6 ", " m ", 15.0)),
    ('k7,"the ""long"" one",-Inf', ("k7", 'the "long" one', float("-inf"))),
    ('k8,"ends in \\",2d', ("k8", "ends in \\", None)),
    ("#k9,NULL,NaN", ("#k9", "NULL", float("nan"))),
]


def from_file(spark, tmp_path, content):
    (tmp_path / "input.csv").write_bytes(content.encode())
    return read_csv(spark, str(tmp_path / "input.csv"), AIRCRAFT)


def from_upload(spark, tmp_path, content):
    uploads_df = make_input_df(
        spark, "aircraft_files", [("input.csv", awkward.START, content)]
    )
    return parse_uploads(uploads_df, AIRCRAFT).select(*AIRCRAFT.names)


@pytest.mark.parametrize("read", [from_file, from_upload])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_fields_map_by_position_and_malformed_values_become_null(
    spark, tmp_path, read, line_end
):
    content = line_end.join(["x,y,z", "", "   ", *(line for line, _ in PARSE_CASES)])
    assert_rows_equal(
        read(spark, tmp_path, content), [record for _, record in PARSE_CASES]
    )


def test_only_file_reader_skips_tab_only_lines_and_blank_lines_before_header(
    spark, tmp_path
):
    content = "\nheader\n\t\nk,m,1\n"
    assert_rows_equal(from_file(spark, tmp_path, content), [("k", "m", 1.0)])
    expected = [("header", None, None), ("\t", None, None), ("k", "m", 1.0)]
    assert_rows_equal(from_upload(spark, tmp_path, content), expected)


@pytest.mark.parametrize("read", [from_file, from_upload])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_bare_carriage_returns_unicode_noncharacters_and_wide_rows(
    spark, tmp_path, read, line_end
):
    lines = [
        "header",
        "a,one\rtwo,1",
        "b,wide,2" + ",x" * 21_000,
        "\ufffec,\uffff,3",
        "d,last,4",
    ]
    expected = [
        ("a", "one\rtwo", 1.0),
        ("b", "wide", 2.0),
        ("\ufffec", "\uffff", 3.0),
        ("d", "last", 4.0),
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        assert_rows_equal(read(spark, tmp_path, line_end.join(lines)), expected)


def test_split_files_match_parsed_uploads_except_for_tab_only_lines(spark, tmp_path):
    uploads = awkward.generate_tables()["flight_files"]
    for i, (_, _, content) in enumerate(uploads):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    parsed_df = parse_uploads(
        make_input_df(spark, "flight_files", uploads), FLIGHTS
    ).select(*FLIGHTS.names)
    expected = [
        record for record in parsed_df.collect() if record != ("\t", None, None, None)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert_rows_equal(read_csv(spark, str(tmp_path), FLIGHTS), expected)


def test_bulk_upload_is_parsed_in_parallel_and_preserves_line_numbers(spark):
    count = 12 * LINES_PER_BLOCK + 1
    content = "\r\n".join(f"F{line_no},A,,1" for line_no in range(1, count + 1))
    with settings(spark, LARGE_INPUT_SETTINGS):
        parsed_df = parse_uploads(
            make_input_df(spark, "flight_files", [("bulk", awkward.START, content)]),
            FLIGHTS,
        )
        rows = parsed_df.select(
            "flight_id", "line_no", spark_partition_id().alias("task")
        ).collect()
    assert sorted(row.line_no for row in rows) == list(range(2, count + 1))
    assert all(row.flight_id == f"F{row.line_no}" for row in rows)
    assert len({row.task for row in rows}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("read", [from_file, from_upload])
def test_lines_exceeding_parser_buffer_are_not_truncated(spark, tmp_path, read):
    models = ["m" * length + " " for length in (*range(16_370, 16_390), 300_000)]
    content = "\n".join(
        ["header", *(f"k,{model}" for model in models), f'k,"{models[-1]},",1']
    )
    expected = [*(("k", model, None) for model in models), ("k", f"{models[-1]},", 1.0)]
    assert_rows_equal(read(spark, tmp_path, content), expected)


@pytest.mark.parametrize("count", [2 * LINES_PER_BLOCK, 2 * LINES_PER_BLOCK + 1])
def test_blank_lines_at_block_boundaries_preserve_line_numbers(spark, count):
    lines = [
        "" if line_no % LINES_PER_BLOCK in (0, 1) else "x" * 40
        for line_no in range(1, count + 1)
    ]
    with settings(spark, LARGE_INPUT_SETTINGS):
        df = explode_upload_lines(
            make_input_df(
                spark, "flight_files", [("bulk", awkward.START, "\n".join(lines))]
            )
        )
        assert_rows_equal(df.select("line_no", "line"), list(enumerate(lines, 1)))


def test_missing_path_raises_analysis_exception(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, str(tmp_path / "absent.csv"), FLIGHTS)
