"""Heuristics based on DataFrame size. They affect how work is distributed, never the results."""

from pyspark.sql import DataFrame

SMALL_INPUT_BYTES_SETTING = "spark.tachbook.skew.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 16 * 1024**2

# Parsing stored text takes about this many times longer than reading it.
_PARSE_COST_FACTOR = 16
# With this much input per core, a scan has enough splits to use all cores without repartitioning.
_MIN_BYTES_PER_CORE = 32 * 1024**2


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def fits_one_task(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough that its partitioning does not matter."""
    return _estimate_size_bytes(df) < _get_small_input_bytes(df)


def will_be_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether ``lookup_df`` is within Spark's automatic broadcast join threshold."""
    threshold = (
        lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(lookup_df) <= threshold


def should_repartition(text_df: DataFrame) -> bool:
    """Return whether raw text should be repartitioned across all cores before parsing.

    A small table, such as the few files in a micro-batch, has too few splits to use all cores and is
    cheap to shuffle. In a large table, no single split, and therefore no single row, can be a bottleneck.
    """
    if text_df.isStreaming:
        return True
    min_bytes = _get_small_input_bytes(text_df) / _PARSE_COST_FACTOR
    return (
        min_bytes
        <= _estimate_size_bytes(text_df)
        <= get_default_parallelism(text_df) * _MIN_BYTES_PER_CORE
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` across all cores."""
    return df.repartition(get_default_parallelism(df), *keys)


def _get_small_input_bytes(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            SMALL_INPUT_BYTES_SETTING, str(DEFAULT_SMALL_INPUT_BYTES)
        )
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Read the optimizer's size estimate from the JVM, since PySpark does not expose it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
