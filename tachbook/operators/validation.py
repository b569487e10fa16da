"""Validated status update: count each flight once and reject invalid or duplicate rows with a reason."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_first,
    coalesce,
    col,
    desc,
    explode,
    lit,
    when,
    zeroifnull,
)

from tachbook.functions.hours import add_hours, is_plausible_duration
from tachbook.operators.fleet import register
from tachbook.scaling.skew import find_hot_keys
from tachbook.schemas import FLIGHTS
from tachbook.workspace import materialize

_UNDECIDED = "undecided"


def _rejection_reason() -> Column:
    """Return the reason a row fails validation, or null for a valid row."""
    hours = col("flight_duration_hours")
    return (
        when(col("flight_id").isNull(), "missing_flight_id")
        .when(col("aircraft_id").isNull(), "missing_aircraft_id")
        .when(hours.isNull(), "missing_duration")
        .when(~is_plausible_duration(hours), "implausible_duration")
    )


def summarize_validation(flights: DataFrame) -> DataFrame:
    """Validate and summarize the flight log in one pass for the status and quarantine outputs.

    Accepted flights are aggregated to one row per aircraft with their count (``copies``) and ``hours``.
    Rejected rows keep their values and rejection ``reason``, with ``copies`` as the occurrence count.
    Hot flight ids are deduplicated in two stages: within each salt, then across salts in the summary.
    """
    hot_keys = find_hot_keys(flights, ["flight_id"])
    partition_keys = ["flight_id", "salt"] if hot_keys else ["flight_id"]
    # Add rejection reasons after repartitioning to keep them out of the shuffle.
    partitioned = flights.withColumn("salt", hot_keys.salt()).repartition(
        *partition_keys
    )
    validated = _flag_duplicates(
        partitioned.withColumn("reason", _rejection_reason()), *partition_keys
    )
    per_row_columns = {
        "reason": coalesce("reason", when(hot_keys.is_hot(), _UNDECIDED)),
        "copies": lit(1),
        "hours": col("flight_duration_hours"),
    }
    summary = _aggregate_validation_results(validated.withColumns(per_row_columns))
    if not hot_keys:
        return summary
    is_undecided = col("reason").eqNullSafe(_UNDECIDED)
    candidates = (
        summary.filter(is_undecided)
        .withColumn("copies", explode(array_repeat(lit(1), col("copies").cast("int"))))
        .withColumns(
            {"reason": lit(None).cast("string"), "hours": per_row_columns["hours"]}
        )
    )
    return _aggregate_validation_results(
        summary.filter(~is_undecided).union(_flag_duplicates(candidates, "flight_id"))
    )


def _flag_duplicates(df: DataFrame, *keys: str) -> DataFrame:
    """Flag all but one valid row per key, preferring the longest duration, then the lowest aircraft id."""
    sort_order = (
        asc_nulls_first("reason"),
        desc("flight_duration_hours"),
        "aircraft_id",
        "flight_date",
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_order))
    return df.withColumn("reason", coalesce("reason", when(row_number > 1, "repeat")))


def _aggregate_validation_results(validated: DataFrame) -> DataFrame:
    is_rejected = col("reason").isNotNull()
    detail_columns = (
        when(is_rejected, col(name)).alias(name)
        for name in FLIGHTS.names
        if name != "aircraft_id"
    )
    aggs = F.sum("copies").alias("copies"), F.sum(
        when(~is_rejected, col("hours"))
    ).alias("hours")
    return materialize(
        validated.groupBy("aircraft_id", "reason", *detail_columns).agg(*aggs),
        "verdicts",
    )


def build_validated_status(aircraft: DataFrame, summary: DataFrame) -> DataFrame:
    """Build one status row per registered aircraft from the result of ``summarize_validation``."""
    is_accepted = col("reason").isNull()
    totals = summary.groupBy("aircraft_id").agg(
        F.sum(when(is_accepted, col("copies"))).alias("counted_flights"),
        F.sum(when(~is_accepted, col("copies"))).alias("rejected_rows"),
        F.sum(when(is_accepted, col("hours"))).alias("hours"),
    )
    return (
        register(aircraft)
        .join(totals, "aircraft_id", "left")
        .select(
            "aircraft_id",
            "model",
            zeroifnull("counted_flights").alias("counted_flights"),
            zeroifnull("rejected_rows").alias("rejected_rows"),
            add_hours(col("initial_hours"), col("hours")).alias(
                "updated_total_flight_hours"
            ),
        )
    )
