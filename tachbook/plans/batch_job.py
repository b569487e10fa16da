"""Batch job that publishes the status table from two CSV inputs, with a success marker and notification."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tachbook.operators.notifications import FLEET_ROUTE, Route
from tachbook.operators.status import preview_run, update_status
from tachbook.scaling.counting import RowCounter
from tachbook.schemas import AIRCRAFT, FLIGHTS, STATUS
from tachbook.session import default_settings
from tachbook.sinks.messages import MessageSink
from tachbook.sinks.publish import STAGING_OPTION, CatalogTable, marker_name, publish
from tachbook.sources.csv import read_csv
from tachbook.sources.events import stream_event_lines
from tachbook.sources.listing import build_creation_events
from tachbook.streaming.notifier import start_notifier

log = logging.getLogger(__name__)

# Most uploads are a few kilobytes, and the default open cost would pack only 32 files into each task.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "256k"}


@dataclass(frozen=True)
class StatusJob:
    """Input and output configuration for the status job.

    ``staging_root`` holds the table's files and, unless ``marker_root`` is set, the success
    marker. See ``CatalogTable`` for ``connector``, ``options`` and ``staging_option``.
    """

    aircraft_path: str
    flights_path: str
    staging_root: str
    catalog: str
    dataset: str
    table: str
    marker_root: str | None = None
    connector: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    staging_option: str = STAGING_OPTION

    def __post_init__(self) -> None:
        paths = (self.aircraft_path, self.flights_path, self.staging_root)
        if not all((*paths, self.catalog, self.dataset, self.table)):
            raise ValueError(
                "Both inputs, the staging root, catalog, dataset and table are required"
            )

    def target(self, spark: SparkSession) -> CatalogTable:
        identifier_parts = (self.catalog, self.dataset, self.table)
        connector_args = (self.connector, self.options, self.staging_option)
        return CatalogTable(
            spark, self.staging_root, *identifier_parts, STATUS, *connector_args
        )


@dataclass(frozen=True)
class RunReport:
    """Row counts and outputs of a run. ``marker`` is None if the marker could not be written."""

    aircraft_rows: int
    flight_rows: int
    status_rows: int
    table: str
    marker: str | None


def run_status_job(
    spark: SparkSession, job: StatusJob, preview: bool = False
) -> RunReport:
    """Overwrite the status table in a single write that scans each input once, then write its marker.

    The job is idempotent because it never reads its own output. Any failure before the marker write
    raises and leaves the existing table intact. ``preview`` first prints a few rows from each stage.
    """
    aircraft = read_csv(spark, job.aircraft_path, AIRCRAFT)
    flights = read_csv(spark, job.flights_path, FLIGHTS)
    if preview:
        preview_run(aircraft, flights).show()
    aircraft_counter = RowCounter(aircraft)
    flight_counter = RowCounter(flights.select("aircraft_id", "flight_duration_hours"))
    status_counter = RowCounter(
        update_status(aircraft_counter.rows, flight_counter.rows)
    )
    table = job.target(spark)
    with default_settings(spark, _SMALL_FILES_CONF):
        marker = publish(
            status_counter.rows, table, job.marker_root or job.staging_root
        )
        report = RunReport(
            aircraft_counter.count(),
            flight_counter.count(),
            status_counter.count(),
            table.identifier,
            marker,
        )
    log.info("Published %s", report)
    return report


def publish_and_announce(
    spark: SparkSession, job: StatusJob, notifier_dir: str, route: Route = FLEET_ROUTE
) -> DataFrame:
    """Run the job and then the notifier, on a file system that does not emit storage events.

    An event is generated in ``<notifier_dir>/inbox`` for each file the run leaves in the marker's
    bucket. Returns the messages this call appended to ``<notifier_dir>/messages``: one, or none
    if the marker could not be written.
    """
    report = run_status_job(spark, job)
    written_paths = job.target(spark).last_write() + (
        [marker_name(job.table)] if report.marker else []
    )
    inbox = f"{notifier_dir}/inbox"
    sink = MessageSink(spark, f"{notifier_dir}/messages")
    root = job.marker_root or job.staging_root
    build_creation_events(
        spark, root, written_paths, route.event_type, route.bucket
    ).write.mode("append").text(inbox)
    existing_messages = sink.read()
    start_notifier(
        stream_event_lines(spark, inbox), sink.path, route
    ).query.awaitTermination()
    return sink.read().exceptAll(existing_messages)
