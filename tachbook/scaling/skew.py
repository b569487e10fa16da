"""Skew-resistant joins and window operations.

Aggregations need no skew handling, because Spark partially aggregates before the shuffle. When
individual rows must be shuffled, either adaptive query execution (AQE) splits the skewed partitions,
or hot keys are detected by sampling and salted. Sampling affects only partitioning, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tachbook.scaling.sizes import (
    fits_one_task,
    get_shuffle_partitions,
    will_be_broadcast,
)

HOT_KEY_ROWS_SETTING = "spark.tachbook.skew.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000

# A key outside the 10,000 largest holds at most 0.01% of the rows and is shuffled as usual.
MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task, identified by their hashes."""

    columns: Sequence[str]
    hashes: Sequence[int]
    ways: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        return xxhash64(*self.columns).isin(*self.hashes) if self else lit(False)

    def salt(self) -> Column:
        """Return a salt in ``[0, ways)`` for hot keys and 0 for all other keys.

        The salt is derived from the input partition ID, so it also distributes exact duplicates
        and is stable across task retries.
        """
        return self.salt_by(spark_partition_id())

    def salt_by(self, salt_source: Column) -> Column:
        """Return a salt that co-locates a hot key's rows with the same ``salt_source`` value."""
        return when(self.is_hot(), pmod(salt_source, lit(self.ways))).otherwise(0)

    def every_salt(self) -> Column:
        """Return a generator expression that emits one row per possible salt of the key."""
        return explode(
            sequence(lit(0), when(self.is_hot(), self.ways - 1).otherwise(0))
        )


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Detect hot keys with a separate sampling job, unless ``df`` fits in a single task."""
    if fits_one_task(df):
        return HotKeys(columns, (), get_shuffle_partitions(df))
    row_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / row_threshold)
    top_keys = (
        df.select(*columns)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*columns).alias("hash"))
        .count()
        .filter(col("count") >= row_threshold * fraction)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return HotKeys(
        columns, [row["hash"] for row in top_keys], get_shuffle_partitions(df)
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed or null, to a ``lookup_df`` with few rows per key.

    Hot keys are salted because AQE cannot split a skewed join whose other side comes directly from
    an aggregation, which is the usual case here. A lookup under Spark's broadcast threshold needs no
    salting, since ``df`` is then not shuffled. ``how`` must be inner, left, left_semi or left_anti.
    Pass ``hot_keys`` if they are already known and ``df`` is expensive to sample.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would keep the copies made of the lookup")
    if will_be_broadcast(lookup_df):
        return df.join(lookup_df, list(on), how)
    if hot_keys is None:
        hot_keys = find_hot_keys(df, on)
    if not hot_keys:
        return df.join(lookup_df, list(on), how)
    salted_df = df.withColumn("_salt", hot_keys.salt())
    replicated_lookup_df = lookup_df.withColumn("_salt", hot_keys.every_salt())
    return salted_df.join(replicated_lookup_df, [*on, "_salt"], how).drop("_salt")


def adaptive_skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per ``key``, letting AQE handle skew at runtime.

    No sampling is needed, so the result is lazy and ``df`` is read once. AQE splits a skewed join
    only if both sides come directly from a shuffle. Wrapping the join key in a struct forces an
    extra shuffle of an aggregated lookup.
    """
    if fits_one_task(df):
        return df.join(lookup_df, key, how)
    rekeyed_lookup_df = (
        lookup_df.filter(col(key).isNotNull()).withColumn("_key", struct(key)).drop(key)
    )
    return (
        df.withColumn("_key", struct(key))
        .join(rekeyed_lookup_df, "_key", how)
        .drop("_key")
    )


def drop_small_groups(
    df: DataFrame, keys: Sequence[str], group_size: Column, at_most: float
) -> DataFrame:
    """Drop groups whose aggregate ``group_size`` is ``at_most`` or less, using a single shuffle.

    This pre-filter reduces downstream shuffle volume in reports on rare groups. Groups with hot
    keys are always kept, so the caller must still apply its own filter.
    """
    hot_keys = find_hot_keys(df, keys)
    return (
        df.withColumn("_salt", hot_keys.salt())
        .withColumn("_size", group_size.over(Window.partitionBy(*keys, "_salt")))
        .filter((col("_size") > at_most) | hot_keys.is_hot())
        .select(*df.columns)
    )


def find_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate ``key``, possibly with a few false positives."""
    return drop_small_groups(df, [key], count("*"), at_most=1)
