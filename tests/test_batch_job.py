"""End-to-end tests for the batch job: CSV input, table output, success marker, failures and notifications."""

import json
import uuid
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.readwriter import DataFrameWriter, DataFrameWriterV2

from tachbook import storage
from tachbook.cli import main
from tachbook.operators.status import sum_recent_hours
from tachbook.plans.batch_job import StatusJob, publish_and_announce, run_status_job
from tachbook.plans.status import publish_with_quarantine
from tachbook.schemas import FLIGHTS, STATUS
from tachbook.sinks.messages import MessageSink
from tachbook.sinks.publish import enforce_schema
from tachbook.sources.csv import read_csv
from tests.awkward import AIRCRAFT_HEADER, FLIGHT_HEADER
from tests.support import LARGE_INPUT_SETTINGS, assert_rows_equal, settings

AIRCRAFT_CSV = f"{AIRCRAFT_HEADER}\nQ1,Wide,1500.5\nQ2,Narrow,870.0\nQ3,Narrow,915.7\n"
FLIGHTS_CSV = f"{FLIGHT_HEADER}\nF1,Q1,2024-04-18,5.5\nF2,Q2,2024-04-18,3.0\nF3,Q1,oops,6.1\nF4,,2024-04-19,1.0\n"
EXPECTED_PUBLISHED_ROWS = [
    ("Q1", "Wide", 1512.1),
    ("Q2", "Narrow", 873.0),
    ("Q3", "Narrow", 915.7),
]


@pytest.fixture
def job(tmp_path) -> StatusJob:
    (tmp_path / "aircraft.csv").write_text(AIRCRAFT_CSV)
    (tmp_path / "flights.csv").write_text(FLIGHTS_CSV)
    input_paths = (f"{tmp_path}/aircraft.csv", f"{tmp_path}/flights.csv")
    bucket = f"{tmp_path}/the team's bucket"
    return StatusJob(
        *input_paths, bucket, "spark_catalog", f"d{uuid.uuid4().hex}", "status"
    )


def get_success_marker_path(job: StatusJob) -> Path:
    return Path(job.staging_root, "processed", "status", "_SUCCESS")


@pytest.mark.parametrize(
    "session_settings", [{}, LARGE_INPUT_SETTINGS], ids=["small", "as if large"]
)
def test_run_publishes_table_reports_counts_and_writes_marker(
    spark, job, session_settings
):
    with settings(spark, session_settings):
        report = run_status_job(spark, job)
    assert (report.aircraft_rows, report.flight_rows, report.status_rows) == (3, 4, 3)
    assert_rows_equal(
        spark.table(f"{job.catalog}.{job.dataset}.status"), EXPECTED_PUBLISHED_ROWS
    )
    assert Path(report.marker) == get_success_marker_path(job)
    assert get_success_marker_path(job).stat().st_size == 0


def test_rerun_is_idempotent_and_overwrites_table(spark, job):
    run_status_job(spark, job)
    assert_rows_equal(
        spark.table(run_status_job(spark, job).table), EXPECTED_PUBLISHED_ROWS
    )
    Path(job.aircraft_path).write_text(f"{AIRCRAFT_HEADER}\nQ2,Narrow,1.0\n")
    assert_rows_equal(
        spark.table(run_status_job(spark, job).table), [("Q2", "Narrow", 4.0)]
    )


@pytest.mark.parametrize(
    ("snapshot", "log", "counts"),
    [
        (AIRCRAFT_CSV, FLIGHT_HEADER, (3, 0, 3)),
        (AIRCRAFT_CSV, "", (3, 0, 3)),
        (AIRCRAFT_CSV, f"{FLIGHT_HEADER}\nF1,,,1.0", (3, 1, 3)),
        (AIRCRAFT_HEADER, FLIGHTS_CSV, (0, 4, 0)),
        ("", FLIGHTS_CSV, (0, 4, 0)),
    ],
)
def test_reports_row_counts_when_an_input_has_no_joinable_rows(
    spark, job, snapshot, log, counts
):
    Path(job.aircraft_path).write_text(snapshot)
    Path(job.flights_path).write_text(log)
    report = run_status_job(spark, job)
    assert (report.aircraft_rows, report.flight_rows, report.status_rows) == counts


def test_null_key_fails_first_run_without_creating_table_or_marker(spark, job):
    Path(job.aircraft_path).write_text(AIRCRAFT_CSV + ",Wide,1.0\n")
    with pytest.raises(Exception, match="Required column aircraft_id is null"):
        run_status_job(spark, job)
    assert not spark.catalog.tableExists(job.target(spark).identifier)
    assert not get_success_marker_path(job).exists()


def test_failed_run_preserves_existing_table_and_marker(spark, job):
    table = run_status_job(spark, job).table
    marker_mtime_ns = get_success_marker_path(job).stat().st_mtime_ns
    Path(job.aircraft_path).write_text(AIRCRAFT_CSV + ",Wide,1.0\n")
    with pytest.raises(Exception, match="Required column"):
        run_status_job(spark, job)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_status_job(spark, replace(job, flights_path=f"{job.flights_path}.absent"))
    assert_rows_equal(spark.table(table), EXPECTED_PUBLISHED_ROWS)
    assert get_success_marker_path(job).stat().st_mtime_ns == marker_mtime_ns


def test_marker_write_failure_only_logs_warning(spark, job, caplog):
    report = run_status_job(spark, replace(job, marker_root=job.aircraft_path))
    assert report.marker is None
    assert "Could not write the completion marker" in caplog.text
    assert_rows_equal(spark.table(report.table), EXPECTED_PUBLISHED_ROWS)


@pytest.mark.parametrize(
    ("columns", "file_format"),
    [
        (["id"], "parquet"),
        (["'A' aircraft_id", "'M' model", "1d updated_total_flight_hours"], "json"),
    ],
)
def test_does_not_overwrite_table_with_different_schema_or_format(
    spark, job, columns, file_format
):
    spark.sql(f"CREATE DATABASE {job.dataset}")
    spark.range(2).selectExpr(*columns).write.saveAsTable(
        f"{job.dataset}.status", file_format
    )
    with pytest.raises(ValueError):
        run_status_job(spark, job)
    assert spark.table(f"{job.dataset}.status").count() == 2
    assert not get_success_marker_path(job).exists()


def test_connector_overwrites_table_only_with_complete_output(spark, job, tmp_path):
    job = replace(
        job,
        catalog="outside",
        connector="orc",
        options={"path": f"{tmp_path}/warehouse"},
    )
    for _ in range(2):
        assert run_status_job(spark, job).table == f"outside.{job.dataset}.status"
    Path(job.aircraft_path).write_text(AIRCRAFT_CSV + ",Wide,1.0\n")
    with pytest.raises(Exception, match="Required column"):
        run_status_job(spark, job)
    assert_rows_equal(job.target(spark).read(), EXPECTED_PUBLISHED_ROWS)


def test_connector_receives_table_and_staging_root_options(spark, job):
    with patch.object(DataFrameWriter, "save") as mock_save:
        run_status_job(
            spark, replace(job, connector="warehouse", staging_option="stageAt")
        )
    table = f"{job.catalog}.{job.dataset}.status"
    mock_save.assert_called_once_with(
        format="warehouse", mode="overwrite", table=table, stageAt=job.staging_root
    )


def test_end_to_end_from_csv_to_notification(spark, job, tmp_path):
    fleet = [
        ("A001", "Boeing 737", 15250.5, 15263.6),
        ("A002", "Airbus A320", 8700.0, 8706.2),
        ("A003", "Boeing 777", 21030.2, 21042.0),
        ("A004", "Airbus A320", 9150.7, 9150.7),
    ]
    flights = [
        ("A001", 5.5),
        ("A002", 3.0),
        ("A001", 6.1),
        ("A003", 11.8),
        ("A002", 3.2),
        ("A001", 1.5),
    ]
    aircraft_lines = [
        f"{aircraft_id},{model},{hours}" for aircraft_id, model, hours, _ in fleet
    ]
    flight_lines = [
        f"F{i},{aircraft_id},2025-04-19,{hours}"
        for i, (aircraft_id, hours) in enumerate(flights)
    ]
    Path(job.aircraft_path).write_text("\n".join([AIRCRAFT_HEADER, *aircraft_lines]))
    Path(job.flights_path).write_text("\n".join([FLIGHT_HEADER, *flight_lines]))
    recent_hours_df = sum_recent_hours(read_csv(spark, job.flights_path, FLIGHTS))
    assert_rows_equal(recent_hours_df, [("A001", 13.1), ("A002", 6.2), ("A003", 11.8)])
    [message] = publish_and_announce(spark, job, f"{tmp_path}/notifier").collect()
    assert_rows_equal(
        job.target(spark).read(),
        [(aircraft_id, model, total) for aircraft_id, model, _, total in fleet],
    )
    assert (
        message.value.decode()
        == "Pipeline Spark terminé avec succès pour la table BigQuery 'status'."
    )


def test_run_lists_only_its_own_output_files(spark, job, tmp_path):
    for _ in range(3):
        run_status_job(spark, job)
    with patch.object(storage, "walk", wraps=storage.walk) as mock_walk:
        publish_and_announce(spark, job, f"{tmp_path}/notifier")
    commit_dir, commit_marker, success_marker = (
        call.args[2] for call in mock_walk.call_args_list
    )
    assert (
        "/commit=0000000003_" in commit_dir
        and "/0000000003_" in commit_marker
        and success_marker.endswith("_SUCCESS")
    )


def test_external_catalog_receives_complete_output(spark, job):
    with patch.object(
        DataFrameWriterV2, "createOrReplace", autospec=True
    ) as mock_create_or_replace:
        run_status_job(spark, replace(job, catalog="warehouse"))
    [writer] = mock_create_or_replace.call_args.args
    assert_rows_equal(writer._df, EXPECTED_PUBLISHED_ROWS)
    assert get_success_marker_path(job).exists()


@pytest.mark.parametrize(
    "change",
    [{"table": ""}, {"table": "a/b"}, {"dataset": ".."}, {"staging_root": None}],
)
def test_rejects_invalid_job_config(spark, job, change):
    with pytest.raises(ValueError):
        run_status_job(spark, replace(job, **change))


@pytest.mark.parametrize(
    "columns",
    [
        "aircraft_id string, model string",
        "aircraft_id string, model string, updated_total_flight_hours string",
        "aircraft_id string, model string, updated_total_flight_hours double, extra int",
    ],
)
def test_enforce_schema_rejects_mismatched_columns_or_types(spark, columns):
    with pytest.raises(ValueError, match="Expected struct"):
        enforce_schema(spark.createDataFrame([], columns), STATUS)


def test_publish_overwrites_both_quarantine_and_status(spark, tmp_path):
    def publish(*rows):
        return publish_with_quarantine(
            spark.createDataFrame(rows, STATUS.toNullable()), str(tmp_path)
        )

    first_run_df = publish(("A", "M", 1.0), (None, "M", 2.0))
    assert_rows_equal(
        first_run_df, [("published", "A", "M", 1.0), ("quarantined", None, "M", 2.0)]
    )
    assert_rows_equal(publish(("", None, None)), [("published", "", None, None)])
    assert (tmp_path / "processed" / "aircraft_status_updated" / "_SUCCESS").exists()


def test_notifies_exactly_once_per_successful_run(spark, job, tmp_path):
    notifier_dir = f"{tmp_path}/notifier"
    for _ in range(2):
        [message] = publish_and_announce(spark, job, notifier_dir).collect()
        assert message.value.decode().endswith(" 'status'.")
    Path(job.aircraft_path).write_text(AIRCRAFT_CSV + ",Wide,1.0\n")
    with pytest.raises(Exception, match="Required column"):
        publish_and_announce(spark, job, notifier_dir)
    assert MessageSink(spark, f"{notifier_dir}/messages").read().count() == 2
    assert (
        spark.read.text(f"{notifier_dir}/inbox")
        .filter("value like '%.parquet%'")
        .count()
        >= 2
    )


def test_cli_requires_six_positional_arguments(spark, job, tmp_path, capsys):
    arguments = [
        job.aircraft_path,
        job.flights_path,
        job.staging_root,
        job.catalog,
        job.dataset,
        job.table,
    ]
    with pytest.raises(SystemExit) as exc_info:
        main(["update-status", *arguments[:5]])
    assert exc_info.value.code != 0
    main(["update-status", *arguments])
    assert json.loads(capsys.readouterr().out)["status_rows"] == 3
    main(["update-status", *arguments, "--announce", f"{tmp_path}/notifier"])
    assert capsys.readouterr().out.endswith(" 'status'.\n")
