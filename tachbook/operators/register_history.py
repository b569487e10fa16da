"""SCD Type 2 history of the fleet register, built from a snapshot and subsequent exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lag, lead, row_number, struct

from tachbook.functions.hours import finite_or_null, is_finite
from tachbook.schemas import AIRCRAFT
from tachbook.sources.csv import parse_uploads, strip_leading_blank_lines

_HOURS_COLUMN = "initial_total_flight_hours"


def parse_register_exports(exports: DataFrame) -> DataFrame:
    """Parse exports, keeping records with finite hours and using the upload time as ``valid_from``."""
    records = parse_uploads(strip_leading_blank_lines(exports), AIRCRAFT).filter(
        is_finite(col(_HOURS_COLUMN))
    )
    return records.select(*AIRCRAFT.names, col("uploaded_at").alias("valid_from"))


def states_of(entries: DataFrame) -> DataFrame:
    """Deduplicate entries to one state per aircraft and ``valid_from``. The input may include existing states."""
    return (
        entries.filter(col("aircraft_id").isNotNull())
        .groupBy("aircraft_id", "valid_from")
        .agg(
            F.min("model").alias("model"),
            F.max(finite_or_null(col(_HOURS_COLUMN))).alias(_HOURS_COLUMN),
        )
    )


def build_scd2_versions(states: DataFrame) -> DataFrame:
    """Build a numbered version for each state change, with ``valid_to`` set to the next version's start.

    Duplicate ids do not inflate the window, as each id has at most one state per upload at this point.
    """
    history_window = Window.partitionBy("aircraft_id").orderBy(
        asc_nulls_first("valid_from")
    )
    state = struct("model", _HOURS_COLUMN)
    return (
        states.withColumn(
            "is_change", ~state.eqNullSafe(lag(state).over(history_window))
        )
        .filter("is_change")
        .select(
            "aircraft_id",
            row_number().over(history_window).alias("version_no"),
            "model",
            _HOURS_COLUMN,
            "valid_from",
            lead("valid_from").over(history_window).alias("valid_to"),
        )
    )
