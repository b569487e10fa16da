"""Exact medians computed without sorting or buffering all of a hot key's rows in one task."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    log2,
    shiftright,
    when,
)

from tachbook.scaling.skew import find_hot_keys

_BINS_PER_DOUBLING = 1024


def with_median_position(counts: DataFrame, key: str, value: str) -> DataFrame:
    """Locate each key's lower median in ``(key, value, rows)`` counts with few values per key.

    Adds ``middle``: the median's 1-based position among that value's rows, null for all other values.
    """
    ordered_window = Window.partitionBy(key).orderBy(value)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_rank = shiftright(F.sum("rows").over(full_window) + 1, 1)
    return _locate(counts, median_rank, ordered_window)


def compute_lower_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the lower ``median`` of a positive, finite column and the row count (``rows``) per key.

    Values are first counted in narrow logarithmic bins, whose number is bounded by the range of a
    double. Only the distinct values in each key's median bin, less than 0.07% apart, are then sorted.
    """
    bin_index = floor(log2(value) * _BINS_PER_DOUBLING).alias("band")
    value_counts = (
        df.groupBy(key, value).agg(count("*").alias("rows")).select("*", bin_index)
    )
    bin_counts = value_counts.groupBy(key, "band").agg(F.sum("rows").alias("rows"))
    median_bins = (
        with_median_position(bin_counts, key, "band")
        .withColumn("key_rows", F.sum("rows").over(Window.partitionBy(key)))
        .filter(col("middle").isNotNull())
        .select(key, "band", "key_rows", col("middle").alias("wanted"))
    )
    candidates = value_counts.join(median_bins, [key, "band"])
    return (
        _locate(
            candidates, col("wanted"), Window.partitionBy(key, "band").orderBy(value)
        )
        .filter(col("middle").isNotNull())
        .select(key, col(value).alias("median"), col("key_rows").alias("rows"))
    )


def with_group_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """Add the ``median`` and row count (``rows``) of each non-null key to all of its rows.

    Non-skewed keys use one shuffle and a window. Rows with hot keys are never shuffled: their medians
    come from ``compute_lower_medians`` and are broadcast, one row per key and at most ``MAX_HOT_KEYS``.
    """
    hot_keys = find_hot_keys(df, [key])
    key_window = Window.partitionBy(key)
    median = expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value}`)")
    non_hot_df = df.filter(~hot_keys.is_hot()).withColumns(
        {"median": median.over(key_window), "rows": count("*").over(key_window)}
    )
    if not hot_keys:
        return non_hot_df
    hot_df = df.filter(hot_keys.is_hot())
    return non_hot_df.unionByName(
        hot_df.join(broadcast(compute_lower_medians(hot_df, key, value)), key)
    )


def _locate(counts: DataFrame, target_rank: Column, window: WindowSpec) -> DataFrame:
    running_count = F.sum("rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = col("middle")
    return counts.withColumn(
        "middle", target_rank - running_count + col("rows")
    ).withColumn("middle", when(position.between(1, col("rows")), position))
