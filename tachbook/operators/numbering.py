"""Detect gaps in flight id sequences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    explode,
    lag,
    lead,
    regexp_extract,
)

from tachbook.functions.dates import parse_iso_date
from tachbook.scaling.ranking import with_row_number
from tachbook.scaling.sizes import get_shuffle_partitions
from tachbook.session import default_settings
from tachbook.workspace import materialize

_NUMBERED_ID_PATTERN = r"\A([A-Za-z]*+)([0-9]{1,18})\z"
# A block of this size fits in the 4,096-row in-memory window buffer, avoiding an external sorter.
_BLOCK_SIZE = 2048
# Above 128 groups, object hash aggregation falls back to sorting anyway, with an extra copy of each row's key.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def find_sequence_gaps(flights: DataFrame) -> DataFrame:
    """Return each range of missing numbers in a series, with the flight dates before and after the gap.

    A single series may contain every flight, so avoid sorting a series in one task. Each block is first
    reduced to the boundaries of its consecutive runs. Only those are sorted, and each is joined to the next.
    """
    number = col("number")
    # Materialize because the sort reads its input twice, first to sample range partition bounds.
    with default_settings(flights.sparkSession, _SORT_AGGREGATE_CONF):
        boundaries = materialize(
            _find_run_boundaries(_partition_numbers_by_block(flights)), "run-ends"
        )
    ordered = with_row_number(boundaries, ["series", "number"], "place")
    next_boundaries = ordered.select(
        "series",
        (col("place") - 1).alias("place"),
        number.alias("next"),
        col("day").alias("flown_after"),
    )
    gap_size = col("next") - number - 1
    return (
        ordered.filter(~col("runs_on"))
        .join(next_boundaries, ["series", "place"])
        .filter(gap_size > 0)
        .select(
            "series",
            (number + 1).alias("first_missing"),
            (number + gap_size).alias("last_missing"),
            gap_size.alias("missing_count"),
            col("day").alias("flown_before"),
            "flown_after",
        )
    )


def _partition_numbers_by_block(flights: DataFrame) -> DataFrame:
    """Return distinct ``series``, ``number`` and ``day`` rows, partitioned by ``block`` and ``series``.

    Numbers are shuffled as one set of offsets per block and day, which deduplicates them map-side. The
    partition count is explicit because Spark would otherwise coalesce partitions by their pre-explode size.
    """
    flight_id = col("flight_id")
    number = col("number")
    series, digits = (
        regexp_extract(flight_id, _NUMBERED_ID_PATTERN, group) for group in (1, 2)
    )
    offset = (number % _BLOCK_SIZE).cast("smallint")
    return (
        flights.filter(flight_id.rlike(_NUMBERED_ID_PATTERN))
        .withColumns(
            {
                "series": series,
                "number": digits.cast("bigint"),
                "day": parse_iso_date(col("flight_date")),
            }
        )
        .groupBy((number - offset).alias("block"), "series", "day")
        .agg(collect_set(offset).alias("offsets"))
        .repartition(get_shuffle_partitions(flights), "block", "series")
        .withColumn("offset", explode("offsets"))
        .select(
            "block", "series", (col("block") + col("offset")).alias("number"), "day"
        )
    )


def _find_run_boundaries(numbers: DataFrame) -> DataFrame:
    """Return each block's run boundaries with their earliest ``day`` and ``runs_on`` (true if the run continues)."""
    number = col("number")
    previous = col("previous")
    block_window = Window.partitionBy("block", "series").orderBy(
        number, asc_nulls_last("day")
    )
    return (
        numbers.withColumn("previous", lag(number).over(block_window))
        .filter(~previous.eqNullSafe(number))
        .withColumn("runs_on", lead(number).over(block_window).eqNullSafe(number + 1))
        .filter(~(previous.eqNullSafe(number - 1) & col("runs_on")))
        .select("series", "number", "day", "runs_on")
    )
