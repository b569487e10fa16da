"""Registry of the jobs' output tables, with their schemas and storage layouts.

Each table is stored in a directory named after it under ``out_dir``, so all jobs can share one
``out_dir``. To read a table without running its job::

    outputs.RUNNING_STATUS.at(spark, out_dir).read()
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

from tachbook import schemas
from tachbook.operators.corrections import settle_log
from tachbook.operators.register_history import states_of
from tachbook.sinks.archive import EventArchive
from tachbook.sinks.messages import MessageSink
from tachbook.sinks.running_status import RunningStatus
from tachbook.sinks.tables import KeyedTable, PartitionedTable, StoredTable
from tachbook.workspace import new_run_path

log = logging.getLogger(__name__)

Table = TypeVar("Table")


@dataclass(frozen=True)
class Output(Generic[Table]):
    name: str
    holds: str
    open: Callable[[SparkSession, str], Table]

    def at(self, spark: SparkSession, out_dir: str | None) -> Table:
        """Open the table under ``out_dir``, or under a new path in shared cluster storage if it is None."""
        if out_dir is None:
            out_dir = new_run_path(spark, self.name)
            log.info("Keeping %s in %s", self.name, out_dir)
        if not out_dir:
            raise ValueError(f"The folder for {self.name} must not be blank")
        return self.open(spark, f"{out_dir.rstrip('/')}/{self.name}")


OUTPUTS: dict[str, Output] = {}


def _register_output(
    name: str, description: str, table_factory: Callable[..., Table], **options
) -> Output[Table]:
    OUTPUTS[name] = Output(name, description, partial(table_factory, **options))
    return OUTPUTS[name]


_FLIGHT_DDL = "flight_id string, aircraft_id string, flight_date string, flight_duration_hours double"
_STATUS_DDL = "aircraft_id string, model string, updated_total_flight_hours double"
_FILE_DDL = "file_name string, uploaded_at timestamp_ntz"
_CHECK_DDL = "check_id bigint, aircraft_id string, check_type string, done_on date"

# Aircraft status

STATUS = _register_output(
    "aircraft_status_updated",
    "The published status.",
    StoredTable,
    schema=schemas.STATUS,
)
STATUS_QUARANTINE = _register_output(
    "status_quarantine",
    "Status rows that lack an aircraft id.",
    StoredTable,
    schema=_STATUS_DDL,
)
REJECTED_FLIGHTS = _register_output(
    "rejected_flights",
    "Log rows that the validated status does not count, with the reason.",
    StoredTable,
    schema=f"{_FLIGHT_DDL}, reason string, copies bigint",
)
MERGED_STATUS = _register_output(
    "aircraft_status_merged",
    "The status that uploads are added to run by run.",
    StoredTable,
    schema=f"{_STATUS_DDL}, files_applied bigint",
)
APPLIED_FILES = _register_output(
    "applied_files",
    "The uploads that each run of the merged status set out to add.",
    StoredTable,
    schema=f"{_FILE_DDL}, run int",
)
STATUS_HISTORY = _register_output(
    "status_history",
    "The status at each month's end.",
    PartitionedTable,
    schema="aircraft_id string, month_end date, model string, month_hours double, total_hours double",
    by="month_end",
)
RUNNING_STATUS = _register_output(
    "running_status", "The status that the flight stream keeps current.", RunningStatus
)
MILESTONE_STARTS = _register_output(
    "milestone_starts",
    "The starting hours that milestones are counted from.",
    StoredTable,
    schema="aircraft_id string, model string, initial_hours double",
)
MILESTONE_ALERTS = _register_output(
    "milestone_alerts",
    "One alert for each milestone that an aircraft reached.",
    StoredTable,
    schema="aircraft_id string, milestone_hours bigint, model string",
)

# Fleet and maintenance

CLOSED_SNAPSHOT = _register_output(
    "closed_snapshot",
    "The snapshot with the hours of closed periods.",
    StoredTable,
    schema=schemas.AIRCRAFT,
)
REGISTER_HISTORY = _register_output(
    "register_history",
    "Each aircraft's model and starting hours, with the time in which they held.",
    StoredTable,
    schema="""aircraft_id string, version_no int, model string, initial_total_flight_hours double,
              valid_from timestamp_ntz, valid_to timestamp_ntz""",
)
REGISTER_STATES = _register_output(
    "register_states",
    "What each export said of each aircraft, from which a late one can be fitted in.",
    StoredTable,
    schema="aircraft_id string, valid_from timestamp_ntz, model string, initial_total_flight_hours double",
    fold=states_of,
)
MERGED_EXPORTS = _register_output(
    "merged_exports",
    "The exports in the register history.",
    StoredTable,
    schema=_FILE_DDL,
)
ACCEPTED_CHECKS = _register_output(
    "accepted_checks",
    "Workshop entries that fit the fleet and its plan.",
    StoredTable,
    schema=_CHECK_DDL,
)
QUARANTINED_CHECKS = _register_output(
    "quarantined_checks",
    "All other workshop entries, with the reason.",
    StoredTable,
    schema=f"{_CHECK_DDL}, verdict string, duplicate_of bigint",
)

# Flights

LANDED_FLIGHTS = _register_output(
    "landed_flights",
    "Every uploaded record, typed, with its file.",
    PartitionedTable,
    schema=f"file_name string, upload_day date, {_FLIGHT_DDL}",
    by="upload_day",
)
ACCEPTED_RECORDS = _register_output(
    "accepted_records",
    "Uploaded records that meet the flight schema.",
    StoredTable,
    schema=f"{_FLIGHT_DDL}, file_name string, line_no bigint",
)
QUARANTINED_LINES = _register_output(
    "quarantined_lines",
    "Uploaded lines that break the flight schema, verbatim.",
    StoredTable,
    schema="file_name string, line_no bigint, line string, reason string",
)
MERGED_FLIGHTS = _register_output(
    "merged_flights",
    "The flight log with uploads and corrections merged in.",
    StoredTable,
    schema=schemas.MERGED_LOG,
    fold=settle_log,
)
MERGED_FILES = _register_output(
    "merged_files", "The uploads in the merged log.", StoredTable, schema=_FILE_DDL
)
FLIGHT_ARCHIVE = _register_output(
    "flight_archive",
    "The flights of closed periods, with the last day of the close that took them.",
    StoredTable,
    schema=f"{_FLIGHT_DDL}, closed_through date",
)
OPEN_FLIGHTS = _register_output(
    "open_flights",
    "The log rows that no close has taken.",
    StoredTable,
    schema=_FLIGHT_DDL,
)
DATED_FLIGHTS = _register_output(
    "dated_flights",
    "The flight log with real dates.",
    PartitionedTable,
    schema=f"{_FLIGHT_DDL}, flown_on date, date_form string, flown_month date",
    by="flown_month",
)
INGESTED_FLIGHTS = _register_output(
    "ingested_flights",
    "Each distinct record of the upload stream.",
    StoredTable,
    schema=_FLIGHT_DDL,
)
KEYLESS_RECORDS = _register_output(
    "keyless_records",
    "Records of the upload stream that lack a flight id or an aircraft id.",
    StoredTable,
    schema=f"{_FLIGHT_DDL}, file_name string, copies bigint",
)
DAILY_SKETCHES = _register_output(
    "daily_sketches",
    "For each day, a HyperLogLog sketch of the aircraft that flew.",
    StoredTable,
    schema="flown_on date, flight_count bigint, sketch binary",
)
LEARNED_DURATIONS = _register_output(
    "learned_durations",
    "Each aircraft's typical flight duration; the row without an id is the fleet's.",
    StoredTable,
    schema="aircraft_id string, typical_hours double",
)

# Storage events

MESSAGES = _register_output(
    "messages", "One message for each delivery of a marker event.", MessageSink
)
ANNOUNCEMENTS = _register_output(
    "announcements",
    "One message for each marker event.",
    StoredTable,
    schema="id string, table_name string, message string",
)
BROKER_ATTEMPTS = _register_output(
    "broker_attempts",
    "Every attempt to hand a message to the broker, with its outcome.",
    StoredTable,
    schema="""delivery_id bigint, received_at timestamp_ntz, id string, table_name string, value binary,
              pass_no bigint, message_id string, cause string, error string""",
)
DEAD_LETTERS = _register_output(
    "dead_letters",
    "Deliveries that the notifier cannot use.",
    StoredTable,
    schema="delivery_id bigint, received_at timestamp_ntz, reason string, body string",
)
EVENT_ARCHIVE = _register_output(
    "event_archive", "Every readable delivery, decoded.", EventArchive
)
HOURLY_COUNTS = _register_output(
    "hourly_counts",
    "Events and bytes per hour and disposition.",
    KeyedTable,
    schema="hour_start timestamp_ntz, disposition string, event_count bigint, size_bytes bigint",
    keys=["hour_start", "disposition"],
)
LIVE_OBJECTS = _register_output(
    "live_objects",
    "The objects that exist now.",
    KeyedTable,
    schema="""bucket string, object_name string, generation bigint,
              size_bytes bigint, written_at timestamp_ntz""",
    keys=["bucket", "object_name"],
    version="generation",
)
RUN_SESSIONS = _register_output(
    "run_sessions",
    "Each table's bursts of storage activity.",
    KeyedTable,
    schema="""table_name string, started_at timestamp_ntz, ended_at timestamp_ntz,
              event_count bigint, upload_count bigint, marker_count bigint""",
    keys=["table_name", "started_at"],
)
UNANSWERED_UPLOADS = _register_output(
    "unanswered_uploads",
    "Uploads that no marker has followed in time; the overdue ones are the alerts.",
    KeyedTable,
    schema="""upload_id string, table_name string, uploaded_at timestamp_ntz,
              deadline timestamp_ntz, overdue boolean""",
    keys=["upload_id", "table_name", "uploaded_at", "deadline"],
)
MARKER_TIMELINE = _register_output(
    "marker_timeline",
    "Each table's first and last marker per slot of time; a row without a table spans a whole batch.",
    StoredTable,
    schema="table_name string, slot bigint, first timestamp_ntz, last timestamp_ntz, batch int",
)
