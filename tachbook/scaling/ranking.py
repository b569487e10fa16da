"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from tachbook.workspace import materialize


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based global row number when sorted by ``order``.

    Rows are range-partitioned, sorted and numbered within each partition, so rows that tie on all sort
    keys go to the same task. One offset per partition is then broadcast, so the broadcast size is
    bounded by the number of shuffle partitions.
    """
    id_columns = {
        "_range": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(id_columns), "ranges")
    prior_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("rows"), F.min(output_col).alias("first"))
        .select(
            "_range",
            (zeroifnull(F.sum("rows").over(prior_ranges)) + 1 - col("first")).alias(
                "_offset"
            ),
        )
    )
    joined_df = sorted_df.join(broadcast(offsets), "_range")
    return joined_df.select(
        *df.columns, (col(output_col) + col("_offset")).alias(output_col)
    )
