"""Flight log data quality checks: duplicates, impossible daily totals, duration outliers and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)

from tachbook.functions.dates import date_form, parse_date_by_format
from tachbook.functions.hours import (
    HOURS_PER_DAY,
    finite_or_null,
    is_positive,
    zero_if_null,
    round_hours,
)
from tachbook.operators.fleet import dated_flights
from tachbook.scaling.medians import with_group_median
from tachbook.scaling.sampling import sample_distinct
from tachbook.scaling.sizes import get_default_parallelism, get_shuffle_partitions
from tachbook.scaling.skew import drop_small_groups, find_duplicate_candidates
from tachbook.schemas import FLIGHTS


def repair_dates(flights: DataFrame) -> DataFrame:
    """Add the parsed ``flown_on`` date and ``date_form``: the detected format, ``missing`` or ``invalid``."""
    raw_date = col("flight_date")
    date_format = col("layout")
    format_label = when(
        col("flown_on").isNotNull() | (date_format == "missing"), date_format
    ).otherwise("invalid")
    return (
        flights.withColumn("layout", date_form(raw_date))
        .withColumn("flown_on", parse_date_by_format(raw_date, date_format))
        .select(*flights.columns, "flown_on", format_label.alias("date_form"))
    )


def repeated_flights(flights: DataFrame) -> DataFrame:
    """Return duplicate flight ids with their number of distinct versions and overcounted hours."""
    hours = finite_or_null(col("flight_duration_hours"))
    return (
        find_duplicate_candidates(
            flights.filter(col("flight_id").isNotNull()), "flight_id"
        )
        .groupBy(*FLIGHTS.names)
        .agg(count("*").alias("rows"))
        .groupBy("flight_id")
        .agg(
            F.sum("rows").alias("copies"),
            count("*").alias("versions"),
            count_distinct("aircraft_id").alias("distinct_aircraft"),
            round_hours(zero_if_null(F.sum(hours * col("rows")) - F.max(hours))).alias(
                "excess_hours"
            ),
        )
        .filter(col("copies") > 1)
    )


def find_days_over_limit(
    flights: DataFrame, limit_hours: float = HOURS_PER_DAY
) -> DataFrame:
    """Return days on which an aircraft id exceeded ``limit_hours``, with raw and deduplicated totals.

    Date parsing and deduplication run only on the few days whose raw total exceeds the limit.
    """
    hours = col("flight_duration_hours")
    group_keys = ["aircraft_id", "flight_date"]
    valid_flights = flights.dropna(subset=group_keys).filter(is_positive(hours))
    return (
        dated_flights(
            drop_small_groups(
                valid_flights, group_keys, F.sum(hours), at_most=limit_hours
            )
        )
        .groupBy("aircraft_id", "flown_on", "flight_id", hours)
        .agg(count("*").alias("rows"))
        .groupBy("aircraft_id", "flown_on")
        .agg(
            F.sum("rows").alias("flight_rows"),
            round_hours(F.sum(hours * col("rows"))).alias("hours"),
            round_hours(F.sum(hours)).alias("hours_without_repeats"),
        )
        .filter(col("hours") > limit_hours)
    )


def find_duration_outliers(
    flights: DataFrame, factor: float = 4.0, min_flights: int = 10
) -> DataFrame:
    """Return flights more than ``factor`` times longer or shorter than their aircraft's exact median."""
    hours = col("flight_duration_hours")
    median = col("median")
    valid_flights = flights.filter(col("aircraft_id").isNotNull() & is_positive(hours))
    direction = when(hours > median * factor, "long").when(
        hours < median / factor, "short"
    )
    return (
        with_group_median(valid_flights, "aircraft_id", "flight_duration_hours")
        .filter(col("rows") >= min_flights)
        .select(
            *FLIGHTS.names, median.alias("median_hours"), direction.alias("direction")
        )
        .filter(col("direction").isNotNull())
    )


def find_heavy_hitter_ids(flights: DataFrame, one_in: int = 500) -> DataFrame:
    """Return exact counts for aircraft ids on at least ``1 / one_in`` of the rows with a non-null id.

    Avoids shuffling the log. The first pass builds a frequent-items sketch, which yields at most about
    ``one_in`` candidates with no false negatives. The second pass counts those candidates.
    """
    ids = flights.select("aircraft_id").filter(col("aircraft_id").isNotNull())
    # A single task merges the sketches, so scale their number with cluster size rather than input size.
    num_partitions = max(get_shuffle_partitions(ids), get_default_parallelism(ids))
    frequent_items = ids.coalesce(num_partitions).freqItems(
        ["aircraft_id"], support=1 / (one_in + 1)
    )
    candidates = frequent_items.select(
        explode("aircraft_id_freqItems").alias("suspect")
    )
    counts = (
        ids.join(broadcast(candidates), col("aircraft_id") == col("suspect"), "left")
        .groupBy(col("suspect").alias("aircraft_id"))
        .agg(count("*").alias("estimated_rows"))
    )
    return (
        counts.agg(
            collect_list(struct("*")).alias("counts"),
            F.sum("estimated_rows").alias("total_rows"),
        )
        .select(inline("counts"), "total_rows")
        .filter(
            col("aircraft_id").isNotNull()
            & (col("estimated_rows") * one_in >= col("total_rows"))
        )
    )


def audit_sample(flights: DataFrame, size: int = 5, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` distinct flights per aircraft and add the sampling ``weight``."""
    sampled = sample_distinct(flights, "aircraft_id", "flight_id", size, seed)
    return sampled.withColumn(
        "weight", col("population") / least("population", lit(size))
    )
