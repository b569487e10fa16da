"""Tests that salted, iterative, cached and stateful jobs recover from lost shuffle output (simulated executor loss)."""

import pytest

from tachbook.jobs import JOBS
from tests.support import assert_matches_sql, get_reference_sql


@pytest.mark.parametrize(
    "job",
    [
        "validated_aircraft_status",
        "flight_log_upsert",
        "upload_resend_groups",
        "flight_ingest_stream",
        "running_status_stream",
        "hours_milestone_stream",
    ],
)
def test_job_output_matches_reference_sql_after_shuffle_loss(
    lossy_spark, awkward_dir, job
):
    assert_matches_sql(
        JOBS[job](lossy_spark, awkward_dir), get_reference_sql(job), awkward_dir
    )
