"""Running maximum or minimum computed without moving all of a key's rows to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    slot: Column,
    order: Sequence[Column | str],
    value: Column,
    best: Callable[[str], Column] = F.max,
) -> DataFrame:
    """Add ``best_before``: ``value`` aggregated with ``best`` over the key's preceding rows in ``order``.

    ``slot`` splits the ordered rows into small buckets and must be non-decreasing along ``order``. Rows
    are sorted only within their slot. The aggregate of all earlier slots is passed in as one extra
    carry-over row, computed by a per-key window with a single row per slot.
    """
    frame_bounds = (Window.unboundedPreceding, -1)
    prior_slots = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(*frame_bounds)
    prior_rows = (
        Window.partitionBy(*keys, "_slot")
        .orderBy("_is_own", *order)
        .rowsBetween(*frame_bounds)
    )
    slotted_df = df.withColumns({"_slot": slot, "_value": value, "_is_own": lit(True)})
    carryover_df = (
        slotted_df.groupBy(*keys, "_slot")
        .agg(best("_value").alias("_value"))
        .withColumns(
            {"_value": best("_value").over(prior_slots), "_is_own": lit(False)}
        )
        .filter(col("_value").isNotNull())
    )
    return (
        slotted_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumn("best_before", best("_value").over(prior_rows))
        .filter("_is_own")
        .select(*df.columns, "best_before")
    )
