"""Tests for running jobs and reading their output tables through the CLI."""

import json
import re
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from tachbook import outputs
from tachbook.cli import main
from tachbook.jobs import JOBS
from tachbook.sinks import broker
from tests.awkward import FINALIZED, START
from tests.support import add_rows, assert_rows_equal, make_fake_broker


def test_list_prints_all_jobs_and_tables_and_readme_covers_all_jobs(capsys):
    main(["list"])
    listed_names = re.findall(r"^  (\w+): \w", capsys.readouterr().out, re.MULTILINE)
    assert listed_names == [*JOBS, *outputs.OUTPUTS]
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [job for job in JOBS if f"`{job}`" not in readme] == []


def test_describe_prints_columns_and_options(capsys):
    main(["describe", "checks_due"])
    stdout = capsys.readouterr().out
    assert "hours_left" in stdout
    assert stdout.endswith("Options: --as-of --save\n")


def test_run_rejects_unsupported_option():
    with pytest.raises(SystemExit, match="recent_hours takes no --as-of"):
        main(["run", "recent_hours", "anywhere", "--as-of", "2024-01-31"])


def test_bucket_option_filters_events(spark, tmp_path):
    events = [
        (name, FINALIZED, START, {"bucket": name, "name": "a"})
        for name in ("fleet", "mine")
    ]
    add_rows(tmp_path, "object_events", events)
    main(
        [
            "run",
            "event_audit_log",
            str(tmp_path),
            "--bucket",
            "mine",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/saved"),
        [("mine", "ignored", "gs://mine/a", None)],
    )


def test_show_exports_table_and_superseded_lists_obsolete_directories(
    spark, tmp_path, capsys
):
    add_rows(tmp_path, "aircraft", [("A", "M", 1.0)])
    add_rows(tmp_path, "flights", [("F", "A", "2024-02-10", 2.0)])
    out_dir = f"{tmp_path}/out"
    for month in ("2024-01-01", "2024-02-01", "2024-02-01"):
        main(
            [
                "run",
                "month_end_status_backfill",
                str(tmp_path),
                "--out-dir",
                out_dir,
                "--months",
                month,
            ]
        )
    main(["show", "status_history", out_dir, "--save", f"{tmp_path}/saved"])
    saved_df = spark.read.parquet(f"{tmp_path}/saved").select(
        "month_end", "total_hours"
    )
    assert_rows_equal(saved_df, [(date(2024, 1, 31), 1.0), (date(2024, 2, 29), 3.0)])
    capsys.readouterr()
    main(["superseded", out_dir])
    [superseded_dir] = capsys.readouterr().out.splitlines()
    assert superseded_dir.startswith(f"{out_dir}/status_history/commit=0000000001_")


def test_ingest_deduplicates_resent_csv_rows(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name in ("first.csv", "resent.csv"):
        (tmp_path / "inbox" / name).write_text("header\nF,A,d,1.5\n")
        main(["ingest", f"{tmp_path}/inbox", f"{tmp_path}/out"])
    assert_rows_equal(
        outputs.INGESTED_FLIGHTS.at(spark, f"{tmp_path}/out").read(),
        [("F", "A", "d", 1.5)],
    )


def test_notify_loads_broker_by_import_path_and_resends_unacknowledged_messages(
    spark, tmp_path
):
    (tmp_path / "inbox").mkdir()
    event = {
        "id": "e",
        "type": FINALIZED,
        "data": {"bucket": "b", "name": "processed/t/_SUCCESS"},
    }
    (tmp_path / "inbox" / "events.json").write_text(json.dumps(event))
    arguments = [
        "notify",
        f"{tmp_path}/inbox",
        f"{tmp_path}/out",
        "--bucket",
        "b",
        "--template",
        "{table}!",
    ]
    arguments += ["--broker", "tachbook.sinks.broker:connect", "--topic", "ready"]
    with patch.object(broker, "connect", make_fake_broker(refused=[b"t"]), create=True):
        with pytest.raises(
            SystemExit, match="1 messages for ready are not acknowledged"
        ):
            main(arguments)
    with patch.object(
        broker, "connect", make_fake_broker(record=tmp_path / "sent"), create=True
    ):
        main(arguments)
    assert (tmp_path / "sent").read_text() == "ready t!\n"


def test_publishing_job_requires_broker_option():
    with pytest.raises(SystemExit, match="publish_failure_report needs --broker"):
        main(["run", "publish_failure_report", "anywhere", "--topic", "ready"])
