"""Forecast monthly flight hours and maintenance check due dates."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    date_add,
    exp,
    get,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tachbook.functions.hours import zero_if_null, round_hours
from tachbook.operators.fleet import (
    monthly_hours,
    get_registered_ids,
    filter_valid_flights,
)
from tachbook.operators.habits import outlook, seasonal_factor
from tachbook.operators.maintenance import hours_to_next_check
from tachbook.periods import add_months, days_in_month, months_from
from tachbook.workspace import materialize

# Variance per hour flown, in units of flight duration. Accounts for clustered flights and varying durations.
_DISPERSION = 1.5
# Relative drift in an aircraft's usage level, which more history cannot reduce.
_LEVEL_DRIFT = 0.15


def build_monthly_history(
    fleet: DataFrame, flights: DataFrame, last_day: date
) -> DataFrame:
    """Compute ``monthly_hours`` for the aircraft in ``fleet`` over the full log up to ``last_day``."""
    valid_flights = filter_valid_flights(flights, last_day=last_day)
    return materialize(
        monthly_hours(valid_flights).join(fleet, "aircraft_id"), "monthly-hours"
    )


def relative_variance(hours: Column) -> Column:
    """Return the relative variance of actual hours around the ``hours`` predicted by a usage profile."""
    return (
        _DISPERSION * (col("hours_per_flight") / hours + 1 / col("flights"))
        + _LEVEL_DRIFT**2
    )


def forecast_months(
    aircraft: DataFrame, flights: DataFrame, months: Sequence[date], as_of: date
) -> DataFrame:
    """Forecast each registered aircraft's hours for each of ``months`` (given as month start dates).

    Each forecast uses only earlier flights. Months that are complete by ``as_of`` also include
    ``actual_hours`` for backtesting.
    """
    fleet = get_registered_ids(aircraft)
    history = build_monthly_history(fleet, flights, as_of)

    def forecast_month(month: date) -> DataFrame:
        usage_profiles, seasonality = outlook(
            history, min(month, add_months(as_of + timedelta(days=1), 0))
        )
        daily_rate = (
            col("daily_hours")
            * col("in_service")
            * seasonal_factor(seasonality, lit(month))
        )
        actuals = history.filter(col("month_start") == month).select(
            "aircraft_id", "hours"
        )
        is_complete = add_months(month, 1) <= as_of + timedelta(days=1)
        return (
            fleet.join(usage_profiles, "aircraft_id", "left")
            .join(actuals, "aircraft_id", "left")
            .select(
                "aircraft_id",
                lit(month).alias("month_start"),
                round_hours(zero_if_null(daily_rate * days_in_month(month))).alias(
                    "forecast_hours"
                ),
                when(lit(is_complete), zero_if_null(col("hours"))).alias(
                    "actual_hours"
                ),
            )
        )

    return reduce(DataFrame.union, map(forecast_month, months))


def forecast_due_dates(
    aircraft: DataFrame,
    flights: DataFrame,
    checks: DataFrame,
    intervals: DataFrame,
    as_of: date,
    confidence: float = 0.8,
) -> DataFrame:
    """Forecast the due date of each planned check from the aircraft's remaining flight hours.

    The usage rate is fitted on the months that are complete by ``as_of``. ``earliest_due_on`` and
    ``latest_due_on`` form an approximate prediction interval at the given ``confidence``, assuming the
    aircraft stays in service. ``outlook`` is ``overdue`` (all dates are ``as_of``), ``idle`` (no longer
    flying or no usage rate yet; dates are null), ``distant`` (not due before ``date.max``, to which
    later dates are clamped) or ``forecast``.
    """
    forecast_start = as_of + timedelta(days=1)
    month = add_months(forecast_start, 0)
    elapsed_days = forecast_start.day - 1
    history = build_monthly_history(get_registered_ids(aircraft), flights, as_of)
    usage_profiles, seasonality = outlook(history, month)
    in_service = col("in_service") >= 0.5
    if elapsed_days:
        month_to_date = history.filter(col("month_start") == month).select(
            "aircraft_id", "flight_count"
        )
        usage_profiles = usage_profiles.join(month_to_date, "aircraft_id", "left")
        in_service |= col("flight_count").isNotNull()
    month_starts = months_from(month, 12)
    month_hours = [
        col("daily_hours")
        * days_in_month(start)
        * seasonal_factor(seasonality, lit(start))
        for start in month_starts
    ]
    usage_profiles = usage_profiles.filter(in_service).select(
        "aircraft_id",
        "flights",
        "hours_per_flight",
        array(*month_hours).alias("month_hours"),
    )

    # The check falls due during a flight, on average halfway through it.
    hours_needed = greatest("hours_left", lit(0.0)) + col("hours_per_flight") / 2
    log_stddev = sqrt(log1p(relative_variance(hours_needed)))
    margin = exp(NormalDist().inv_cdf((1 + confidence) / 2) * log_stddev)

    # The projection starts on the first of the month, so offset it by the expected hours for the elapsed days.
    elapsed_hours = get("month_hours", 0) * (elapsed_days / days_in_month(month))
    has_date = col("overdue") | col("month_hours").isNotNull()

    def to_due_date(hours: Column) -> Column:
        days = when(col("overdue"), 0).otherwise(
            _days_to_fly(elapsed_hours + hours, month_starts) - elapsed_days
        )
        clamped_days = ceil(least(days, lit((date.max - as_of).days))).cast("int")
        return when(has_date, date_add(lit(as_of), clamped_days))

    due_status = (
        when(col("overdue"), "overdue")
        .when(col("month_hours").isNull(), "idle")
        .when(get("dates", 1) == date.max, "distant")
        .otherwise("forecast")
    )
    return (
        hours_to_next_check(aircraft, flights, checks, intervals, as_of)
        .join(usage_profiles, "aircraft_id", "left")
        .withColumn(
            "dates",
            transform(
                array(hours_needed / margin, hours_needed, hours_needed * margin),
                to_due_date,
            ),
        )
        .select(
            "aircraft_id",
            "check_type",
            "hours_left",
            due_status.alias("outlook"),
            get("dates", 0).alias("earliest_due_on"),
            get("dates", 1).alias("due_on"),
            get("dates", 2).alias("latest_due_on"),
        )
    )


def _days_to_fly(hours: Column, month_starts: Sequence[date]) -> Column:
    """Return the days needed to fly ``hours``, repeating the twelve ``month_hours`` for ``month_starts`` yearly."""
    days_per_month = [days_in_month(start) for start in month_starts]
    annual_hours = aggregate("month_hours", lit(0.0), lambda acc, x: acc + x)

    def to_struct(days: Column, flight_hours: Column) -> Column:
        return struct(days.alias("days"), flight_hours.alias("hours"))

    def accumulate_month(acc: Column, month: Column) -> Column:
        hours_flown = least(acc["hours"], month["hours"])
        return to_struct(
            acc["days"] + month["days"] * hours_flown / month["hours"],
            acc["hours"] - hours_flown,
        )

    months = zip_with(lit(days_per_month), "month_hours", to_struct)
    remainder = hours % annual_hours
    return aggregate(
        months,
        to_struct((hours - remainder) / annual_hours * sum(days_per_month), remainder),
        accumulate_month,
    )["days"]
