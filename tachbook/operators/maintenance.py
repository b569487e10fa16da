"""Compare flight hours with the maintenance plan. Checks are assumed to occur after same-day flights."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_first,
    avg,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tachbook.functions.hours import zero_if_null, round_hours
from tachbook.operators.fleet import daily_hours, register, filter_valid_flights
from tachbook.periods import YEAR_END


def get_planned_checks(aircraft: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return ``model``, ``check_type`` and ``interval_hours`` for each registered aircraft with a plan.

    The intervals table does not grow with the fleet. Spark auto-broadcasts it based on its size.
    """
    return (
        register(aircraft)
        .join(intervals, "model")
        .select("aircraft_id", "model", "check_type", "interval_hours")
    )


def hours_to_next_check(
    aircraft: DataFrame,
    flights: DataFrame,
    checks: DataFrame,
    intervals: DataFrame,
    as_of: date = YEAR_END,
) -> DataFrame:
    """Return hours flown since the last check and hours remaining, per aircraft and planned check type."""
    latest_checks = (
        checks.filter(col("done_on") <= as_of)
        .groupBy("aircraft_id", "check_type")
        .agg(F.max("done_on").alias("last_done_on"))
    )
    is_after_check = col("last_done_on").isNull() | (
        col("flown_on") > col("last_done_on")
    )
    hours_since = zero_if_null(F.sum(when(is_after_check, col("hours"))))
    return (
        get_planned_checks(aircraft, intervals)
        .join(latest_checks, ["aircraft_id", "check_type"], "left")
        .join(
            daily_hours(filter_valid_flights(flights, last_day=as_of)),
            "aircraft_id",
            "left",
        )
        .groupBy("aircraft_id", "check_type", "last_done_on")
        .agg(
            round_hours(hours_since).alias("hours_since"),
            round_hours(F.max("interval_hours") - hours_since).alias("hours_left"),
        )
        .withColumn("overdue", col("hours_left") < 0)
    )


def hours_between_checks(
    aircraft: DataFrame, flights: DataFrame, checks: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return the ``hours_between`` consecutive planned checks of the same type, with the planned interval.

    Checks are unioned with daily flight hours to get the aircraft's cumulative hours at each check,
    which replaces a range join with two windows over one partitioning. Each aircraft contributes at most
    one row per day and planned check type, plus one per flying day.
    """
    planned_checks = checks.join(intervals, "check_type", "left_semi")
    check_days = (
        planned_checks.select("aircraft_id", "check_type", col("done_on").alias("day"))
        .dropna()
        .distinct()
    )
    flight_days = daily_hours(filter_valid_flights(flights)).withColumnRenamed(
        "flown_on", "day"
    )
    cumulative_window = (
        Window.partitionBy("aircraft_id")
        .orderBy("day", asc_nulls_first("check_type"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    check_type_window = Window.partitionBy("aircraft_id", "check_type").orderBy("day")
    return (
        flight_days.unionByName(check_days, allowMissingColumns=True)
        .withColumn("meter", zero_if_null(F.sum("hours").over(cumulative_window)))
        .filter(col("check_type").isNotNull())
        .select(
            "aircraft_id",
            "check_type",
            lag("day").over(check_type_window).alias("previous_done_on"),
            col("day").alias("done_on"),
            (col("meter") - lag("meter").over(check_type_window)).alias(
                "hours_between"
            ),
        )
        .filter(col("previous_done_on").isNotNull())
        .withColumn("hours_between", round_hours(col("hours_between")))
        .join(get_planned_checks(aircraft, intervals), ["aircraft_id", "check_type"])
    )


def find_interval_overruns(check_pairs: DataFrame) -> DataFrame:
    """Return the ``hours_between_checks`` rows whose flight hours exceed the planned interval."""
    hours_flown = col("hours_between")
    return check_pairs.filter(
        (hours_flown > 0) & (hours_flown > col("interval_hours"))
    ).drop("model")


def summarize_interval_usage(
    check_pairs: DataFrame, early_threshold: float = 0.8
) -> DataFrame:
    """Summarize interval utilization from ``hours_between_checks`` by model and check type.

    A check is early if the fraction of its interval flown is below ``early_threshold``.
    """
    hours_flown = col("hours_between")
    interval_hours = col("interval_hours")
    return check_pairs.groupBy("model", "check_type", interval_hours).agg(
        count("*").alias("checks"),
        count_if(hours_flown < interval_hours * early_threshold).alias("early_checks"),
        count_if(hours_flown > interval_hours).alias("late_checks"),
        avg(hours_flown).alias("mean_hours_between"),
        round_hours(F.sum(greatest(interval_hours - hours_flown, lit(0.0)))).alias(
            "unused_hours"
        ),
    )


def plan_minimum_checks(
    aircraft: DataFrame,
    flights: DataFrame,
    intervals: DataFrame,
    check_type: str = "line",
) -> DataFrame:
    """Greedily pack each aircraft's flying days, in order, into as few blocks as its interval allows.

    Each block boundary depends on the previous one, so this is a fold over the aircraft's
    days. The array has one element per flying day, regardless of the number of flights.
    """
    plans = get_planned_checks(
        aircraft, intervals.filter(col("check_type") == check_type)
    )

    def make_block(first_day: Column, last_day: Column, hours: Column) -> Column:
        return struct(
            first_day.alias("first"), last_day.alias("last"), hours.alias("hours")
        )

    def make_state(closed: Column, current: Column) -> Column:
        return struct(closed.alias("closed"), current.alias("current"))

    def add_day(state: Column, day: Column) -> Column:
        closed = state["closed"]
        current = state["current"]
        hours = current["hours"] + day["hours"]
        extended = make_state(closed, make_block(current["first"], day["last"], hours))
        exceeds_interval = round_hours(hours) > col("interval_hours")
        return when(
            exceeds_interval, make_state(array_append(closed, current), day)
        ).otherwise(extended)

    days = col("days")
    empty_blocks = array().cast("array<struct<first: date, last: date, hours: double>>")
    blocks = aggregate(
        F.slice(days, 2, size(days)),
        make_state(empty_blocks, get(days, 0)),
        add_day,
        lambda state: array_append(state["closed"], state["current"]),
    )
    day_block = make_block(col("flown_on"), col("flown_on"), col("hours"))
    return (
        daily_hours(filter_valid_flights(flights))
        .groupBy("aircraft_id")
        .agg(sort_array(collect_list(day_block)).alias("days"))
        .join(plans, "aircraft_id")
        .select("aircraft_id", posexplode(blocks).alias("position", "block"))
        .select(
            "aircraft_id",
            (col("position") + 1).alias("block_no"),
            col("block.first").alias("first_flown_on"),
            col("block.last").alias("last_flown_on"),
            round_hours(col("block.hours")).alias("block_hours"),
        )
    )
