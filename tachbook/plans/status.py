"""Jobs that compute, inspect and publish the aircraft status."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tachbook import outputs
from tachbook.operators import orphans, validation
from tachbook.operators.status import (
    count_rows_by_stage,
    preview_run,
    sum_recent_hours,
    update_status,
)
from tachbook.sinks.publish import enforce_schema, publish
from tachbook.sources.tables import read_table, read_tables
from tachbook.workspace import cached, new_run_path

log = logging.getLogger(__name__)


def recent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum hours per aircraft id over the full log, including ids missing from the snapshot.

    No date filter is applied. Rows with a null id form one group, and the sum is null if all of an
    id's durations are null. Returns ``aircraft_id`` and ``recent_flight_hours``.
    """
    return sum_recent_hours(read_table(spark, data_dir, "flights"))


def updated_aircraft_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each aircraft's logged hours to its initial hours in the snapshot.

    Inputs are not validated: a duplicated aircraft is credited on each row, null initial hours give
    a null total, and flights with ids missing from the snapshot are dropped. Returns one row per
    snapshot row, with ``aircraft_id``, ``model`` and ``updated_total_flight_hours``.
    """
    return update_status(*read_tables(spark, data_dir, "aircraft", "flights"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the status update's two inputs and its output.

    Returns a ``row_count`` for each ``stage``: aircraft, flights and status. The aircraft and status
    counts match unless the update dropped or duplicated rows.
    """
    return count_rows_by_stage(*read_tables(spark, data_dir, "aircraft", "flights"))


def status_preview(
    spark: SparkSession, data_dir: str, show_stages: bool = False
) -> DataFrame:
    """Return the first ten status rows to preview a run before publishing.

    Rows are ordered by id, model and total, nulls last. The schema is logged, and ``show_stages``
    also prints five untruncated rows of each input and of the per-aircraft totals.
    """
    preview = preview_run(*read_tables(spark, data_dir, "aircraft", "flights"))
    log.info("Status schema: %s", preview.status.schema.simpleString())
    if show_stages:
        preview.show()
    return preview.status


def publish_with_quarantine(status: DataFrame, out_dir: str) -> DataFrame:
    """Publish status rows with a non-null ``aircraft_id`` and quarantine the rest.

    Overwrites both tables, then writes the completion marker. Returns the stored rows of both,
    labeled by ``destination``.
    """
    spark = status.sparkSession
    target = outputs.STATUS.at(spark, out_dir)
    quarantine = outputs.STATUS_QUARANTINE.at(spark, out_dir)
    has_null_key = col("aircraft_id").isNull()
    with cached(enforce_schema(status, quarantine.schema)) as conformed:
        quarantine.replace(conformed.filter(has_null_key))
        publish(conformed.filter(~has_null_key), target, out_dir)
    published = target.read().select(lit("published").alias("destination"), "*")
    return published.union(quarantine.read().select(lit("quarantined"), "*"))


def status_publish_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the status, quarantining rows with null ids that would otherwise fail the run.

    Overwrites ``aircraft_status_updated`` with the rows that have an id and ``status_quarantine`` with
    the rest, then writes the completion marker in ``out_dir``. Returns the rows of both tables with
    their ``destination``: published or quarantined.
    """
    status = updated_aircraft_status(spark, data_dir)
    return publish_with_quarantine(status, out_dir or new_run_path(spark, "status"))


def validated_aircraft_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute one status row per aircraft from validated, deduplicated flights.

    A row is valid if it has both ids and a plausible duration. Deduplication keeps the longest valid
    duration per flight, breaking ties by lowest aircraft id. Overwrites ``rejected_flights`` with all
    other rows, each with its ``reason`` and the number of rejected ``copies``.

    Returns every registered aircraft with its ``model``, ``counted_flights``, ``rejected_rows`` and
    ``updated_total_flight_hours``.
    """
    aircraft, flights = read_tables(spark, data_dir, "aircraft", "flights")
    validation_summary = validation.summarize_validation(flights)
    outputs.REJECTED_FLIGHTS.at(spark, out_dir).replace(
        validation_summary.filter(col("reason").isNotNull())
    )
    return validation.build_validated_status(aircraft, validation_summary)


def recovered_aircraft_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status including hours logged under mistyped ids, which the standard update drops.

    An orphan id is mapped to a registered id only if it has exactly one candidate in
    ``orphan_key_matches``. All plausible durations are included, regardless of date.

    Returns every registered aircraft with its ``model``, the ``recovered_ids``, ``recovered_flights``
    and ``recovered_hours`` attributed to it, and its ``total_hours`` including the recovered hours.
    """
    return orphans.attribute_orphan_hours(
        *read_tables(spark, data_dir, "aircraft", "flights")
    )
