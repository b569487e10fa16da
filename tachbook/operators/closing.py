"""Period close: select the flights to archive and add their hours to the snapshot."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tachbook.functions.dates import parse_iso_date
from tachbook.functions.hours import add_hours, is_finite
from tachbook.operators.fleet import get_registered_ids
from tachbook.operators.status import join_recent_hours, sum_recent_hours
from tachbook.scaling.skew import skew_join, adaptive_skew_join

_INITIAL_HOURS_COLUMN = "initial_total_flight_hours"


def mark_closed(aircraft: DataFrame, flights: DataFrame, last_day: date) -> DataFrame:
    """Add ``is_closed``: true for flights up to ``last_day`` whose duration and aircraft total are finite."""
    eligible_aircraft = get_registered_ids(
        aircraft.filter(is_finite(col(_INITIAL_HOURS_COLUMN)))
    ).withColumn("has_total", lit(True))
    is_due = (parse_iso_date(col("flight_date")) <= last_day) & is_finite(
        col("flight_duration_hours")
    )
    is_closed = coalesce(is_due & col("has_total"), lit(False))
    joined = skew_join(flights, eligible_aircraft, ["aircraft_id"], "left")
    return joined.select(*flights.columns, is_closed.alias("is_closed"))


def aggregate_flight_totals(
    archive: DataFrame, other_flights: DataFrame, last_day: date
) -> DataFrame:
    """Aggregate flight counts and closed hours per aircraft in a single pass.

    Returns ``archived_flights``, ``open_flights`` and ``recent_flight_hours``, the hours closed in the period
    ending on ``last_day`` (null if none). ``other_flights`` are open unless ``closed_through`` is set.
    """
    flights = archive.unionByName(other_flights, allowMissingColumns=True)
    closed_through = col("closed_through")
    closed_hours = when(closed_through == last_day, col("flight_duration_hours"))
    return sum_recent_hours(
        flights.withColumn("flight_duration_hours", closed_hours),
        count(closed_through).alias("archived_flights"),
        count_if(closed_through.isNull()).alias("open_flights"),
    )


def carry_forward_hours(aircraft: DataFrame, flight_totals: DataFrame) -> DataFrame:
    """Add the closed hours from ``aggregate_flight_totals`` to each finite total in the snapshot."""
    hours = col(_INITIAL_HOURS_COLUMN)
    updated_hours = when(
        is_finite(hours), add_hours(hours, col("recent_flight_hours"))
    ).otherwise(hours)
    return (
        join_recent_hours(aircraft, flight_totals)
        .withColumn(_INITIAL_HOURS_COLUMN, updated_hours)
        .select(*aircraft.columns)
    )


def with_flight_counts(aircraft: DataFrame, flight_totals: DataFrame) -> DataFrame:
    """Add ``archived_flights`` and ``open_flights`` to each snapshot row; both are 0 for a null id."""
    count_cols = ["archived_flights", "open_flights"]
    return adaptive_skew_join(
        aircraft, flight_totals.select("aircraft_id", *count_cols), "aircraft_id"
    ).fillna(0, count_cols)
