"""Tests that compare each job with its reference SQL on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tachbook.jobs import JOBS
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    run_job,
    settings,
    get_reference_sql,
)

SETTINGS_BY_DATASET = {
    "sample": {},
    "awkward": LARGE_INPUT_SETTINGS
    | {"spark.sql.session.timeZone": "America/New_York"},
    "empty": {},
}
# Estimation jobs have no reference SQL, so here they are only checked for empty output on empty input.
CASES = [
    (tables, job)
    for tables in SETTINGS_BY_DATASET
    for job in JOBS
    if get_reference_sql(job) or tables == "empty"
]


def check(spark, tables: str, job: str, data_dir: str) -> None:
    with settings(spark, SETTINGS_BY_DATASET[tables]):
        result_df = run_job(job, spark, data_dir)
        if get_reference_sql(job):
            rows = assert_matches_sql(result_df, get_reference_sql(job), data_dir)
            assert rows or tables != "awkward", "the awkward rows must exercise the job"
        else:
            assert result_df.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir, empty_dir):
    """Yield a future per selected case. Cases run concurrently because one small job leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_cases = [test.callspec.params["case"] for test in module_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (tables, job): pool.submit(
            check, spark.newSession(), tables, job, data_dirs[tables]
        )
        for tables, job in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_output_matches_reference_sql(checks, case):
    checks[case].result()
