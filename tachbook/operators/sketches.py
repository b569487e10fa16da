"""Approximate distinct aircraft counts and duration quantiles using bounded-size sketches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from tachbook.functions.hours import is_plausible_duration
from tachbook.operators.fleet import register, filter_valid_flights
from tachbook.scaling.skew import skew_join

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def daily_sketches(flights: DataFrame) -> DataFrame:
    """Compute each day's exact ``flight_count`` and a mergeable HyperLogLog ``sketch`` of aircraft ids."""
    # Hash the ids because sketches ignore empty strings, which are valid ids.
    sketch = hll_sketch_agg(xxhash64("aircraft_id"), _HLL_LG_CONFIG_K)
    return (
        filter_valid_flights(flights)
        .groupBy("flown_on")
        .agg(count("*").alias("flight_count"), sketch.alias("sketch"))
    )


def estimate_distinct_aircraft(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row with the estimated distinct ``aircraft`` count for an inclusive date range."""
    return sketches.filter(col("flown_on").between(first_day, last_day)).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft")
    )


def active_aircraft(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct aircraft for each flight date and for the trailing ``window_days`` days."""
    is_current_day = col("offset") == 0
    return (
        sketches.withColumn("offset", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy((col("flown_on") + col("offset")).alias("flown_on"))
        .agg(
            F.max(when(is_current_day, col("flight_count"))).alias("flight_count"),
            F.max(when(is_current_day, hll_sketch_estimate("sketch"))).alias(
                "day_aircraft"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("trailing_aircraft"),
        )
        .filter(col("flight_count").isNotNull())
    )


def estimate_duration_quantiles(aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of plausible flight durations per model."""
    hours = col("flight_duration_hours")
    plausible_flights = flights.filter(
        col("aircraft_id").isNotNull() & is_plausible_duration(hours)
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        hours, [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        skew_join(
            plausible_flights.select("aircraft_id", hours),
            register(aircraft),
            ["aircraft_id"],
        )
        .groupBy("model")
        .agg(count("*").alias("flight_count"), quantiles.alias("quantiles"))
        .select(
            "model",
            "flight_count",
            *(
                get("quantiles", i).alias(f"p{percentile}_hours")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
