"""Tests for the physical plan properties that jobs rely on to scale to large inputs."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from tachbook.jobs import JOBS
from tachbook.operators.notifications import build_notifications_from_deliveries
from tachbook.schemas import FLIGHTS
from tachbook.sources.tables import read_table
from tachbook.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_space,
    get_shared_root,
)
from tests.support import LARGE_INPUT_SETTINGS, add_rows, get_executed_plan, settings

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan_of(spark, sample_dir):
    with settings(spark, NO_BROADCAST):
        yield lambda job: get_executed_plan(JOBS[job](spark, sample_dir))


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the final physical plan, with shuffle statistics, of each DataFrame the test writes to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.collect()
        writer._df.explain("formatted")
        plan_trees, *node_details = capsys.readouterr().out.strip().split("\n\n")
        final_plan = plan_trees.split("\n+- == Initial Plan ==")[0]
        plans.append(
            "\n".join(
                [
                    final_plan,
                    *(node for node in node_details if node.split()[0] in final_plan),
                ]
            )
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def shuffled_rows(plan: str) -> float:
    return sum(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)\)", plan)))


def test_aircraft_status_scans_two_flight_columns_once_and_shuffles_twice(plan_of):
    plan = plan_of("updated_aircraft_status")
    assert (plan.count("FileScan"), count_shuffles(plan)) == (2, 2)
    assert "ReadSchema: struct<aircraft_id:string,flight_duration_hours:double>" in plan
    assert "PushedFilters: [IsNotNull(aircraft_id)]" in plan
    assert "partial_sum" in plan


def test_notifier_parses_json_once_without_shuffling(spark, sample_dir):
    plan = get_executed_plan(
        build_notifications_from_deliveries(
            read_table(spark, sample_dir, "event_deliveries")
        )
    )
    assert (plan.count("from_json("), count_shuffles(plan)) == (1, 0)


def test_event_scan_pushes_down_bucket_filter_and_prunes_nested_columns(plan_of):
    plan = plan_of("event_audit_log")
    assert "EqualTo(data.bucket,fleet)" in plan
    assert "data:struct<bucket:string,name:string>>" in plan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("highest_time_aircraft"))


def test_hot_keys_are_sampled_per_salt_bucket_before_shuffle_by_aircraft(
    spark, plan_of
):
    with settings(spark, LARGE_INPUT_SETTINGS):
        plan = plan_of("flight_audit_sample")
    _, upstream_plan = re.split(r"hashpartitioning\(aircraft_id#\d+, \d+\)", plan)
    salted_stage, _ = re.split(
        r"hashpartitioning\(aircraft_id#\d+, lot#\d+, \d+\)", upstream_plan
    )
    assert re.search(r"Filter .*place#\d+ <= 5", salted_stage)


@pytest.mark.parametrize(
    "job", ["flight_audit_sample", "duration_outliers", "duplicate_flights"]
)
def test_flights_without_hot_keys_are_shuffled_once(plan_of, job):
    assert count_shuffles(plan_of(job)) == 1


@pytest.mark.parametrize("days", [1, 28])
def test_unordered_flight_numbers_are_aggregated_before_shuffle(
    spark, tmp_path, written_plans, days
):
    numbers = [i * 7919 % 10_000 for i in range(10_000) if i != 1] + [5] * 2500
    flights = [
        (f"F{number}", "A", f"2024-02-{i % days + 1:02d}", 1.0)
        for i, number in enumerate(numbers)
    ]
    add_rows(tmp_path, "flights", flights, files=3)
    add_rows(tmp_path, "flight_files", [])
    [gap] = JOBS["flight_number_gaps"](spark, str(tmp_path)).collect()
    assert (gap.first_missing, gap.last_missing) == (7919, 7919)
    assert 0 < sum(map(shuffled_rows, written_plans)) < len(flights) / 10


def test_period_close_does_not_reread_written_flights(
    spark, sample_dir, tmp_path, written_plans
):
    with settings(spark, NO_BROADCAST):
        result_plan = get_executed_plan(
            JOBS["flight_log_period_close"](spark, sample_dir, str(tmp_path))
        )
    assert "/closed_snapshot/" in result_plan and "/flights.parquet" not in result_plan
    assert not re.findall(
        "/flight_archive/|/open_flights/", "".join([*written_plans, result_plan])
    )
    assert all(
        "InMemoryRelation" in plan
        for plan in written_plans
        if "/flights.parquet" in plan
    )


@pytest.mark.parametrize(
    ("size", "added"),
    [({}, []), (LARGE_INPUT_SETTINGS, ["salt"])],
    ids=["plain", "salted"],
)
def test_validation_shuffles_flights_once_without_validation_columns(
    spark, awkward_dir, written_plans, size, added
):
    with settings(spark, size):
        JOBS["validated_aircraft_status"](spark, awkward_dir)
    [columns] = re.findall(
        r"Exchange\nInput (.*)\nArguments: hashpartitioning\(flight_id",
        written_plans[0],
    )
    assert re.findall(r"(\w+)#", columns) == [*FLIGHTS.names, *added]


@pytest.mark.parametrize(
    "job",
    [
        "checks_due",
        "check_overruns",
        "minimal_check_schedule",
        "ground_spells",
        "status_restatement",
    ],
)
def test_scans_flights_once_without_python_udfs_cross_joins_or_single_partition(
    plan_of, job
):
    plan = plan_of(job)
    assert plan.count("/flights.parquet") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "job",
    [
        "status_restatement",
        "upload_manifest",
        "delivery_health",
        "logbook_anomaly_ranking",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, capsys, job):
    result_df = JOBS[job](spark, sample_dir)
    result_df.collect()
    result_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize(
    ("job", "key"),
    [("orphan_key_matches", "pattern"), ("overlapping_uploads", "block")],
)
def test_exploded_join_side_is_not_broadcast_despite_small_size_estimate(
    spark, sample_dir, job, key
):
    plan = get_executed_plan(JOBS[job](spark, sample_dir))
    assert re.findall(rf"(\w+Join) \[[^]]*{key}#", plan) == ["SortMergeJoin"]


def test_get_shared_root_raises_on_cluster_without_shared_directory():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_root(mock_spark)


def test_materialize_writes_under_shared_root_and_only_scratch_files_are_removed(spark):
    def materialize_to_file() -> Path:
        [file] = materialize(spark.range(3).coalesce(1), "numbers").inputFiles()
        return Path(file.removeprefix("file://"))

    root = Path(get_shared_root(spark).removeprefix("file:"))
    file_before = materialize_to_file()
    with scratch_space(spark):
        scratch_file = materialize_to_file()
        assert scratch_file.exists()
    file_after = materialize_to_file()
    assert all(
        file.is_relative_to(root) for file in (file_before, scratch_file, file_after)
    )
    assert [file.exists() for file in (file_before, scratch_file, file_after)] == [
        True,
        False,
        True,
    ]
