"""Impute missing flight durations.

An aircraft's typical duration is the geometric mean of its flight durations, which is close to the
median because durations are right-skewed. Estimates for aircraft with few flights are shrunk towards
the aircraft model's mean, and model means towards the fleet mean.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    least,
    lit,
    log,
    rint,
    when,
    zeroifnull,
)

from tachbook.functions.dates import parse_iso_date
from tachbook.functions.hours import HOURS_PER_DAY, is_plausible_duration
from tachbook.operators.fleet import register, filter_valid_flights
from tachbook.scaling.skew import skew_join
from tachbook.workspace import materialize

_DEFAULT_DURATION_HOURS = 2.0
# Log durations are summed as fixed-point integers in this unit, so the fit is independent of summation order.
_LOG_UNIT = 1e-4


def _smoothed_log_mean(log_sum: Column, flight_count: Column, prior: Column) -> Column:
    """Return the mean log duration, with ``prior`` weighted as one extra flight."""
    return (zeroifnull(log_sum) * _LOG_UNIT + prior) / (zeroifnull(flight_count) + 1)


def fit_durations(
    aircraft: DataFrame, flights: DataFrame, cutoff_date: date
) -> DataFrame:
    """Estimate ``typical_hours`` per aircraft from the valid flights before ``cutoff_date``.

    The single row with a null ``aircraft_id`` holds the fleet-wide fallback for unknown aircraft.
    """
    log_sum = col("logs")
    flight_count = col("flights")
    fixed_point_log = rint(log("hours") / _LOG_UNIT).cast("bigint")
    per_aircraft = (
        filter_valid_flights(flights, last_day=cutoff_date - timedelta(days=1))
        .groupBy("aircraft_id")
        .agg(F.sum(fixed_point_log).alias("logs"), count("*").alias("flights"))
    )
    aircraft_models = register(aircraft).select("aircraft_id", "model")
    duration_stats = materialize(
        per_aircraft.join(aircraft_models, "aircraft_id", "full"), "durations"
    )
    fleet_mean = duration_stats.agg(
        _smoothed_log_mean(
            F.sum(log_sum), F.sum(flight_count), lit(math.log(_DEFAULT_DURATION_HOURS))
        ).alias("mean")
    )
    per_model = duration_stats.groupBy("model").agg(
        F.sum(log_sum).alias("model_logs"), F.sum(flight_count).alias("model_flights")
    )
    model_mean = _smoothed_log_mean(
        col("model_logs"), col("model_flights"), fleet_mean.scalar()
    )
    return (
        skew_join(duration_stats, per_model, ["model"], "left")
        .select(
            "aircraft_id",
            _smoothed_log_mean(log_sum, flight_count, model_mean).alias("mean"),
        )
        .unionByName(fleet_mean, allowMissingColumns=True)
        .select(
            "aircraft_id", least(exp("mean"), lit(HOURS_PER_DAY)).alias("typical_hours")
        )
    )


def estimate_durations(flights: DataFrame, fitted_durations: DataFrame) -> DataFrame:
    """Add ``estimated_hours`` to ``flights`` using the output of ``fit_durations``."""
    fallback_hours = (
        fitted_durations.filter(col("aircraft_id").isNull())
        .agg(F.max("typical_hours"))
        .scalar()
    )
    return skew_join(flights, fitted_durations, ["aircraft_id"], "left").select(
        *flights.columns,
        coalesce("typical_hours", fallback_hours).alias("estimated_hours")
    )


def select_flights_to_estimate(flights: DataFrame, holdout_from: date) -> DataFrame:
    """Select flights with a null duration (``role`` missing) and valid flights on or after
    ``holdout_from`` (``role`` holdout), which are used to evaluate the estimates."""
    hours = col("flight_duration_hours")
    is_valid = col("aircraft_id").isNotNull() & is_plausible_duration(hours)
    is_holdout = is_valid & (parse_iso_date(col("flight_date")) >= holdout_from)
    # The string comparison is implied by the date comparison, but can be pushed down to the scan.
    pushdown_filter = hours.isNull() | (col("flight_date") >= holdout_from.isoformat())
    return flights.filter(pushdown_filter & (hours.isNull() | is_holdout)).withColumn(
        "role", when(hours.isNull(), "missing").otherwise("holdout")
    )
