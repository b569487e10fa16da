"""Workshop maintenance operators: check log validation and workload forecasting."""

import operator
from collections import Counter
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    date_add,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from tachbook.functions.dates import month_start
from tachbook.functions.hours import zero_if_null, round_hours
from tachbook.operators.fleet import daily_hours, register, filter_valid_flights
from tachbook.operators.forecasts import relative_variance
from tachbook.operators.habits import (
    Seasonality,
    outlook,
    seasonal_factor,
    compute_retention_rate,
)
from tachbook.operators.maintenance import get_planned_checks
from tachbook.periods import add_months
from tachbook.scaling.skew import find_hot_keys, skew_join
from tachbook.workspace import materialize

ACCEPTED = "accepted"

# Above this standard deviation (in check intervals), the expected check count no longer depends on it.
# With this cap, multiples more than _NEAR_MULTIPLES from the mean have a probability of effectively 0 or 1.
_MAX_SPREAD = 0.5
_NEAR_MULTIPLES = 3
# A logistic curve with this slope approximates the standard normal CDF to within 0.01.
_LOGISTIC_SLOPE = 1.702


def validate_check_entries(
    checks: DataFrame, aircraft: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Add a ``verdict`` to each check entry and, for duplicates, the original's id as ``duplicate_of``."""
    dedup_keys = ["aircraft_id", "check_type", "done_on"]
    plans = intervals.groupBy("model").agg(collect_set("check_type").alias("planned"))
    fleet = (
        register(aircraft)
        .join(plans, "model", "left")
        .withColumn("is_registered", lit(True))
    )
    first_ids = checks.groupBy(*dedup_keys).agg(F.min("check_id").alias("first_id"))
    verdict = (
        when(reduce(operator.or_, map(isnull, dedup_keys)), "missing_field")
        .when(col("is_registered").isNull(), "unknown_aircraft")
        .when(col("planned").isNull(), "no_plan")
        .when(~array_contains("planned", col("check_type")), "unplanned_type")
        .when(col("first_id") < col("check_id"), "duplicate")
        .otherwise(ACCEPTED)
    )
    hot_keys = find_hot_keys(checks, ["aircraft_id"])
    joined = skew_join(
        skew_join(checks, first_ids, dedup_keys, "left"),
        fleet,
        ["aircraft_id"],
        "left",
        hot_keys,
    )
    duplicate_of = when(verdict == "duplicate", col("first_id"))
    return joined.select(
        *checks.columns, verdict.alias("verdict"), duplicate_of.alias("duplicate_of")
    )


def forecast_load(
    aircraft: DataFrame,
    flights: DataFrame,
    checks: DataFrame,
    intervals: DataFrame,
    origins: Sequence[date],
    as_of: date,
    weeks: int = 13,
) -> DataFrame:
    """Forecast the weekly checks due per model and check type for ``weeks`` weeks from each origin.

    Each forecast origin is the first day of a month, and its forecast uses only earlier data. Weeks
    that have ended by ``as_of`` also include ``actual_checks`` for backtesting.
    """
    planned = materialize(
        get_planned_checks(aircraft, intervals.filter(col("interval_hours") > 0)),
        "planned",
    )
    flown_hours = daily_hours(filter_valid_flights(flights, last_day=as_of)).join(
        planned, "aircraft_id", "left_semi"
    )
    daily = materialize(flown_hours, "daily-hours")

    def forecast_from(origin: date) -> DataFrame:
        week_start = date_add(lit(origin), 7 * col("week"))
        is_week_complete = date_add(week_start, 6) <= as_of
        return (
            intervals.withColumn("week", explode(sequence(lit(0), lit(weeks - 1))))
            .join(
                _count_due_checks(planned, daily, checks, origin, weeks),
                ["model", "check_type", "week"],
                "left",
            )
            .select(
                week_start.alias("week_start"),
                "model",
                "check_type",
                round_hours(greatest("expected", lit(0.0))).alias("expected_checks"),
                when(is_week_complete, zeroifnull("actual")).alias("actual_checks"),
            )
        )

    return reduce(DataFrame.union, map(forecast_from, origins))


def _count_due_checks(
    planned: DataFrame, daily: DataFrame, checks: DataFrame, origin: date, weeks: int
) -> DataFrame:
    """Count ``expected`` and ``actual`` checks per model, type and week. Overdue checks count once, in week 0."""
    monthly = daily.groupBy(
        "aircraft_id", month_start(col("flown_on")).alias("month_start")
    ).agg(
        F.sum("flight_count").alias("flight_count"),
        F.sum("hours").alias("hours"),
        F.max("flown_on").alias("last_flown_on"),
    )
    usage_profiles, seasonality = outlook(monthly, origin)
    # Use the in-service probability for the month at the midpoint of the forecast horizon.
    in_service_prob = col("in_service") * compute_retention_rate(
        monthly, origin, 1 + weeks // 9
    )
    interval = col("interval_hours")
    start_hours = col("start")
    forecast_hours = col("ahead")

    def count_intervals(hours: Column) -> Column:
        return floor(round_hours(hours) / interval)

    backlog = least(count_intervals(start_hours), lit(1))
    stddev = forecast_hours * sqrt(relative_variance(forecast_hours)) / interval
    upcoming = _expected_multiples(
        (start_hours + forecast_hours) / interval - count_intervals(start_hours), stddev
    )
    week_window = Window.partitionBy("model", "check_type").orderBy("week")
    return (
        _compute_hours_since_check(planned, daily, checks, origin, weeks)
        .join(
            usage_profiles.withColumn(
                "pace", _expected_cumulative_hours(seasonality, origin, weeks)
            ),
            "aircraft_id",
            "left",
        )
        .select("*", posexplode("by_week_end").alias("week", "meter"))
        .withColumn("ahead", get("pace", "week"))
        .groupBy("model", "check_type", "week")
        .agg(
            F.sum(backlog + zero_if_null(in_service_prob * upcoming)).alias("expected"),
            F.sum(
                backlog + count_intervals(col("meter")) - count_intervals(start_hours)
            ).alias("actual"),
        )
        .withColumns(
            {
                name: col(name) - lag(name, 1, 0).over(week_window)
                for name in ("expected", "actual")
            }
        )
    )


def _compute_hours_since_check(
    planned: DataFrame, daily: DataFrame, checks: DataFrame, origin: date, weeks: int
) -> DataFrame:
    """Sum hours flown since each planned check was last done before ``origin``, as of the origin and each week end."""
    latest_checks = (
        checks.filter(col("done_on") < origin)
        .groupBy("aircraft_id", "check_type")
        .agg(F.max("done_on").alias("done_on"))
    )
    is_after_check = col("done_on").isNull() | (col("flown_on") > col("done_on"))

    def sum_hours_before(week: int) -> Column:
        is_in_range = is_after_check & (
            col("flown_on") < origin + timedelta(weeks=week)
        )
        return zero_if_null(F.sum(when(is_in_range, col("hours"))))

    return (
        planned.join(latest_checks, ["aircraft_id", "check_type"], "left")
        .join(daily, "aircraft_id", "left")
        .groupBy(*planned.columns)
        .agg(
            sum_hours_before(0).alias("start"),
            array(*map(sum_hours_before, range(1, weeks + 1))).alias("by_week_end"),
        )
    )


def _expected_cumulative_hours(
    seasonality: Seasonality, origin: date, weeks: int
) -> Column:
    """Return an array of an in-service aircraft's expected cumulative hours at the end of each week."""

    def sum_seasonal_factors(days: int) -> Column:
        days_per_month = Counter(
            add_months(origin + timedelta(days=day), 0) for day in range(days)
        )
        return sum(
            count * seasonal_factor(seasonality, lit(month))
            for month, count in days_per_month.items()
        )

    return array(
        *(
            col("daily_hours") * sum_seasonal_factors(7 * week)
            for week in range(1, weeks + 1)
        )
    )


def _expected_multiples(mean: Column, stddev: Column) -> Column:
    """Return the expected number of positive integers at or below an approximately normal variable."""
    certain_count = greatest(floor(mean) - _NEAR_MULTIPLES, lit(0))
    slope = _LOGISTIC_SLOPE / least(stddev, lit(_MAX_SPREAD))
    offsets = range(1, 2 * _NEAR_MULTIPLES + 1)
    return certain_count + sum(
        1 / (1 + exp((certain_count + offset - mean) * slope)) for offset in offsets
    )
