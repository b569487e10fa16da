"""Cleaned views of the aircraft snapshot and flight log, used by the reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tachbook.functions.dates import parse_iso_date, month_start
from tachbook.functions.evaluation import with_pushdown_barrier
from tachbook.functions.hours import finite_or_null, is_plausible_duration


def register(aircraft: DataFrame) -> DataFrame:
    """Return one row per non-null id, with its minimum ``model`` and maximum finite ``initial_hours``."""
    return (
        aircraft.filter(col("aircraft_id").isNotNull())
        .groupBy("aircraft_id")
        .agg(
            F.min("model").alias("model"),
            F.max(finite_or_null(col("initial_total_flight_hours"))).alias(
                "initial_hours"
            ),
        )
    )


def get_registered_ids(aircraft: DataFrame) -> DataFrame:
    return aircraft.select("aircraft_id").dropna().distinct()


def dated_flights(flights: DataFrame) -> DataFrame:
    """Return flights with a non-null aircraft id and a valid yyyy-MM-dd date, parsed into ``flown_on``."""
    return (
        flights.filter(col("aircraft_id").isNotNull())
        .withColumn(
            "flown_on", with_pushdown_barrier(parse_iso_date(col("flight_date")))
        )
        .filter(col("flown_on").isNotNull())
    )


def filter_valid_flights(
    flights: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Return ``aircraft_id``, ``flown_on`` and ``hours`` for dated flights with a plausible duration.

    Duplicates are kept. The optional bounds are inclusive and are compared as ISO date strings,
    which sort chronologically, so that predicate pushdown can skip row groups.
    """
    predicate = is_plausible_duration(col("flight_duration_hours"))
    if first_day:
        predicate &= col("flight_date") >= first_day.isoformat()
    if last_day:
        predicate &= col("flight_date") <= last_day.isoformat()
    return dated_flights(flights.filter(predicate)).select(
        "aircraft_id", "flown_on", col("flight_duration_hours").alias("hours")
    )


def daily_hours(valid_flights: DataFrame) -> DataFrame:
    """Aggregate ``flight_count`` and ``hours`` per aircraft and day.

    This limits skew: an aircraft has at most one row per day, regardless of its flight count. All
    per-aircraft time windows and joins build on this or on ``monthly_hours``.
    """
    return valid_flights.groupBy("aircraft_id", "flown_on").agg(
        count("*").alias("flight_count"), F.sum("hours").alias("hours")
    )


def monthly_hours(valid_flights: DataFrame) -> DataFrame:
    """Aggregate ``flight_count``, ``hours`` and ``last_flown_on`` per aircraft and month."""
    return valid_flights.groupBy(
        "aircraft_id", month_start(col("flown_on")).alias("month_start")
    ).agg(
        count("*").alias("flight_count"),
        F.sum("hours").alias("hours"),
        F.max("flown_on").alias("last_flown_on"),
    )
