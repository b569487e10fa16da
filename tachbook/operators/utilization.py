"""Fleet utilization reports: daily ledgers, monthly history, rankings, and peak and idle periods.

Hours come from valid flights: those with an aircraft id, a valid date and a duration of at most a day.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    get,
    greatest,
    grouping,
    grouping_id,
    lag,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    row_number,
    sort_array,
    struct,
    try_element_at,
    unix_date,
    when,
)

from tachbook.functions.dates import month_start
from tachbook.functions.hours import (
    add_hours,
    is_plausible_duration,
    zero_if_null,
    round_hours,
)
from tachbook.operators.fleet import (
    daily_hours,
    monthly_hours,
    register,
    get_registered_ids,
    filter_valid_flights,
)
from tachbook.operators.status import sum_recent_hours
from tachbook.periods import YEAR_END, YEAR_START, add_months


def build_daily_ledger(aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute hours per flight date and a running total for each registered aircraft."""
    cumulative_window = (
        Window.partitionBy("aircraft_id")
        .orderBy("flown_on")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily_hours(filter_valid_flights(flights))
        .withColumn("flown_so_far", F.sum("hours").over(cumulative_window))
        .join(register(aircraft), "aircraft_id")
        .select(
            "aircraft_id",
            "flown_on",
            "flight_count",
            col("hours").alias("day_hours"),
            (col("initial_hours") + col("flown_so_far")).alias("total_hours"),
        )
    )


def compute_month_end_status(
    aircraft: DataFrame, flights: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute monthly hours and the month-end total per registered aircraft for each of ``months``.

    A month can be specified by any date within it.
    """
    month_starts = sorted({month.replace(day=1) for month in months})
    last_day = add_months(month_starts[-1], 1) - timedelta(days=1)
    # Group all earlier flights into the month before the first to bound the size of each aircraft's map.
    month_bucket = greatest(
        month_start(col("flown_on")), lit(add_months(month_starts[0], -1))
    )
    hours_by_month = (
        filter_valid_flights(flights, last_day=last_day)
        .groupBy("aircraft_id", month_bucket.alias("month"))
        .agg(F.sum("hours").alias("hours"))
        .groupBy("aircraft_id")
        .agg(
            map_from_entries(sort_array(collect_list(struct("month", "hours")))).alias(
                "flown"
            )
        )
    )
    month = col("month")
    hours_through_month = map_values(
        map_filter("flown", lambda flight_month, _: flight_month <= month)
    )
    cumulative_hours = aggregate(
        hours_through_month, lit(0.0), lambda acc, hours: acc + hours
    )
    return (
        register(aircraft)
        .join(hours_by_month, "aircraft_id", "left")
        .withColumn("month", explode(lit(month_starts)))
        .select(
            "aircraft_id",
            F.last_day(month).alias("month_end"),
            "model",
            zero_if_null(try_element_at("flown", month)).alias("month_hours"),
            add_hours(col("initial_hours"), cumulative_hours).alias("total_hours"),
        )
    )


def build_utilization_rollup(aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """Aggregate flights, hours and active aircraft at the model-month, model, month and fleet grains.

    Each aircraft has one model and one row per month, so no distinct count is needed: monthly grains
    count all rows, and totals across months count only each aircraft's first month.
    """
    grains = lit(["model_month", "model", "month", "fleet"])
    aircraft_window = Window.partitionBy("aircraft_id").orderBy("month_start")
    active_count = when(
        grouping("month_start") == 1, count_if("is_first_month")
    ).otherwise(count("*"))
    return (
        monthly_hours(filter_valid_flights(flights))
        .withColumn("is_first_month", row_number().over(aircraft_window) == 1)
        .join(register(aircraft), "aircraft_id")
        .cube("model", "month_start")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("flight_count").alias("flight_count"),
            F.sum("hours").alias("hours"),
            active_count.alias("active_aircraft"),
        )
        .select(
            "grain", "model", "month_start", "flight_count", "hours", "active_aircraft"
        )
        .withColumn("hours_per_aircraft", col("hours") / col("active_aircraft"))
    )


def rank_aircraft_by_hours(
    aircraft: DataFrame, flights: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` aircraft per model by total hours, regardless of flight date.

    Spark limits each task to ``top_n`` rows per model before shuffling by model.
    """
    recent_hours = sum_recent_hours(
        flights.filter(is_plausible_duration(col("flight_duration_hours")))
    )
    total_hours = round_hours(
        add_hours(col("initial_hours"), col("recent_flight_hours"))
    )
    rank_window = Window.partitionBy("model").orderBy(
        desc("total_hours"), "aircraft_id"
    )
    return (
        register(aircraft)
        .filter(col("initial_hours").isNotNull())
        .join(recent_hours, "aircraft_id", "left")
        .withColumn("total_hours", total_hours)
        .select(
            "model",
            row_number().over(rank_window).alias("place"),
            "aircraft_id",
            "total_hours",
        )
        .filter(col("place") <= top_n)
    )


def find_peak_periods(flights: DataFrame, window_days: int = 28) -> DataFrame:
    """Find the ``window_days``-day period with the most hours per aircraft id, taking the earliest on a tie."""
    rolling_window = (
        Window.partitionBy("aircraft_id")
        .orderBy("day")
        .rangeBetween(1 - window_days, 0)
    )
    return (
        daily_hours(filter_valid_flights(flights))
        .withColumn("day", unix_date("flown_on"))
        .select(
            "aircraft_id",
            struct(
                round_hours(F.sum("hours").over(rolling_window)).alias("peak_hours"),
                (-col("day")).alias("earliness"),
                col("flown_on").alias("period_end"),
                F.sum("flight_count").over(rolling_window).alias("flight_count"),
            ).alias("period"),
        )
        .groupBy("aircraft_id")
        .agg(F.max("period").alias("peak"))
        .select(
            "aircraft_id", "peak.period_end", "peak.peak_hours", "peak.flight_count"
        )
    )


def find_idle_periods(
    aircraft: DataFrame,
    flights: DataFrame,
    first_day: date = YEAR_START,
    last_day: date = YEAR_END,
    min_days: int = 14,
) -> DataFrame:
    """Find gaps of at least ``min_days`` days without flights for each registered aircraft in the date range.

    Such a gap cannot occur between two flights in a time bucket of ``min_days + 1`` days, so only each
    bucket's first and last flight dates are shuffled.
    """
    time_bucket = floor(unix_date("flown_on") / (min_days + 1))
    active_ranges = (
        filter_valid_flights(flights, first_day, last_day)
        .groupBy("aircraft_id", time_bucket.alias("slot"))
        .agg(
            F.min("flown_on").alias("first_flown_on"),
            F.max("flown_on").alias("last_flown_on"),
        )
    )
    registered_ids = get_registered_ids(aircraft)
    # A sentinel flight date just after the range closes each aircraft's last gap, even if it never flew.
    sentinel_rows = registered_ids.withColumn(
        "first_flown_on", lit(last_day + timedelta(days=1))
    )
    previous_flight_date = lag("last_flown_on").over(
        Window.partitionBy("aircraft_id").orderBy("first_flown_on")
    )
    return (
        active_ranges.unionByName(sentinel_rows, allowMissingColumns=True)
        .select(
            "aircraft_id",
            coalesce(previous_flight_date + 1, lit(first_day)).alias("first_day"),
            (col("first_flown_on") - 1).alias("last_day"),
        )
        .withColumn("idle_days", datediff("last_day", "first_day") + 1)
        .withColumn("ongoing", col("last_day") == last_day)
        .filter(col("idle_days") >= min_days)
        .join(registered_ids, "aircraft_id")
    )
