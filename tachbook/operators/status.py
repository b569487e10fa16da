"""Update aircraft status by adding logged flight hours to each snapshot row's initial hours.

Inputs are not validated or cleaned. Ids are matched exactly, rows are not deduplicated, dates are
ignored, and negative, NaN and infinite hours propagate to the output.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, lit

from tachbook.functions.hours import add_hours
from tachbook.scaling.skew import adaptive_skew_join


def sum_recent_hours(flights: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum flight hours per aircraft id, including null ids. The sum is null if all durations are null.

    ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    return flights.groupBy("aircraft_id").agg(
        F.sum("flight_duration_hours").alias("recent_flight_hours"), *extra_aggs
    )


def join_recent_hours(aircraft: DataFrame, recent_hours: DataFrame) -> DataFrame:
    """Left join recent hours onto the snapshot. Hours are null for aircraft with no flights."""
    return adaptive_skew_join(aircraft, recent_hours, "aircraft_id")


def project_status(joined: DataFrame) -> DataFrame:
    """Project the result of ``join_recent_hours`` to the three published status columns."""
    total_hours = add_hours(
        col("initial_total_flight_hours"), col("recent_flight_hours")
    )
    return joined.select(
        "aircraft_id", "model", total_hours.alias("updated_total_flight_hours")
    )


def apply_recent_hours(aircraft: DataFrame, recent_hours: DataFrame) -> DataFrame:
    """Add per-aircraft hours to the snapshot. Hours for unmatched ids are dropped."""
    return project_status(join_recent_hours(aircraft, recent_hours))


def update_status(aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """Return one status row per snapshot row. Flights are pre-aggregated to keep raw rows out of the join."""
    return apply_recent_hours(aircraft, sum_recent_hours(flights))


def count_rows_by_stage(aircraft: DataFrame, flights: DataFrame) -> DataFrame:
    """Return a ``(stage, row_count)`` row for each input of the update and for its output."""
    # Count via the total column, since Spark would optimize away the join for a plain row count.
    total_hours = col("updated_total_flight_hours")
    status_row_count = count(total_hours) + count_if(total_hours.isNull())
    stage_counts = (
        aircraft.select(lit("aircraft").alias("stage"), count("*").alias("row_count")),
        flights.select(lit("flights"), count("*")),
        update_status(aircraft, flights).select(lit("status"), status_row_count),
    )
    return reduce(DataFrame.union, stage_counts)


@dataclass(frozen=True)
class RunPreview:
    """Lazily evaluated sample rows from each stage of the status update."""

    aircraft: DataFrame
    flights: DataFrame
    recent_hours: DataFrame
    status: DataFrame
    rows: int

    def show(self) -> None:
        """Print each stage without truncation, followed by the status schema."""
        for stage in ("aircraft", "flights", "recent_hours", "status"):
            print(stage)
            getattr(self, stage).show(self.rows, truncate=False)
        self.status.printSchema()


def get_first_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by all columns, nulls last. Each task keeps only that many."""
    return df.orderBy(*map(asc_nulls_last, df.columns)).limit(num_rows)


def preview_run(
    aircraft: DataFrame, flights: DataFrame, stage_rows: int = 5, status_rows: int = 10
) -> RunPreview:
    """Preview arbitrary rows of the inputs and aggregated hours, and the first sorted status rows."""
    recent_hours = sum_recent_hours(flights)
    return RunPreview(
        aircraft=aircraft.limit(stage_rows),
        flights=flights.limit(stage_rows),
        recent_hours=recent_hours.limit(stage_rows),
        status=get_first_rows(apply_recent_hours(aircraft, recent_hours), status_rows),
        rows=max(stage_rows, status_rows),
    )
