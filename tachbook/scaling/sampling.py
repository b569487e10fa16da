"""Deterministic sampling of distinct items per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, lead, lit, row_number, when, xxhash64

from tachbook.scaling.skew import find_hot_keys


def sample_distinct(
    df: DataFrame, key: str, item: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` distinct items per key, with the key's distinct count as ``population``.

    The items with the lowest seeded hashes are selected, so duplicates do not bias the sample and
    neither row order nor retries change it. Rows with a null key or item are ignored.

    The rows are shuffled once. Rows with hot keys are deduplicated and salted into buckets. Each bucket
    emits its top ``size`` items and its last item, whose dense rank is the bucket's distinct count.
    """
    pairs = df.select(key, item).dropna()
    hot_keys = find_hot_keys(pairs, [key])
    if hot_keys:
        pairs = pairs.filter(~hot_keys.is_hot()).union(
            pairs.filter(hot_keys.is_hot()).distinct()
        )
    salted_window = Window.partitionBy(key, "lot").orderBy("ticket", item)
    key_window = Window.partitionBy(key).orderBy("ticket", item)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = col("place")
    next_item = col("following")
    return (
        pairs.withColumns(
            {
                "ticket": xxhash64(lit(seed), key, item),
                "lot": hot_keys.salt_by(F.hash(item)),
            }
        )
        .withColumns(
            {
                "place": dense_rank().over(salted_window),
                "following": lead(item).over(salted_window),
            }
        )
        .filter(next_item.isNull() | ((rank <= size) & (next_item != col(item))))
        .select(
            key,
            item,
            F.sum(when(next_item.isNull(), rank)).over(full_window).alias("population"),
            row_number().over(key_window).alias("place"),
        )
        .filter(rank <= size)
        .drop("place")
    )
