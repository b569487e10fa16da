"""Shuffle a corpus into shards in two passes, using only DataFrame functions.

A seeded hash distributes the records into buckets that fit in a task's memory. Each bucket is then
permuted with a seeded Fisher-Yates shuffle. Concatenating the buckets gives a uniform
permutation of the corpus, which is split into shards of equal row counts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    raise_error,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tachbook.llm.columns import (
    count_below,
    bind_once,
    seeded_hash,
    unused_column_name,
    integer_divide,
)
from tachbook.scaling.running import with_preceding_aggregate
from tachbook.scaling.sizes import get_shuffle_partitions
from tachbook.scaling.skew import find_hot_keys
from tachbook.workspace import materialize

# The number of moves per record is Poisson distributed with a mean below ln(rows). Even with 2**31 rows, the
# probability that any record hits this limit is under 1e-40; the job would then fail rather than misplace it.
_MAX_MOVES = 128
_BUCKETS_PER_SUM = 4096


def record_bytes(text: str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one byte for the separator."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    text: str = "text",
    key_cols: Sequence[str] = ("doc_id", "text"),
    bucket_bytes: int = 32 * 1024**2,
    bucket_rows: int = 65_536,
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns with each row's position in a seeded shuffle.

    Shard row counts differ by at most one, and slots are contiguous from 0. The bucket count is chosen so that
    the average bucket holds at most ``bucket_bytes`` of ``text`` and ``bucket_rows`` rows. All rows are kept,
    including those with a null ID or null, empty or very long text. Empty input returns no rows.

    Positions depend on the seed and the rows, not on input partitioning. Duplicate texts are distributed like
    any other rows. Rows with identical ``key_cols`` get distinct positions in the same bucket, in unspecified
    relative order. If they form a hot key, they are salted by their position in the input.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    hash_col, bucket_col, step_col, layout_col = (
        unused_column_name(docs, name)
        for name in ("_draw", "_bucket", "_step", "_layout")
    )
    hashed, row_stats = _salt_hot_hashes(
        docs.withColumn(hash_col, seeded_hash(seed, *key_cols)), hash_col, text
    )
    num_rows, total_bytes = row_stats.agg(
        F.count("*"), coalesce(F.sum("bytes"), lit(0))
    ).first()
    num_buckets = max(
        num_shards,
        math.ceil(total_bytes / bucket_bytes),
        math.ceil(num_rows / bucket_rows),
    )

    bucket_id = (col(hash_col) % num_buckets).cast("int")
    layouts = _compute_bucket_layouts(row_stats.select(bucket_id.alias("bucket")), seed)
    bucketed = (
        _repartition_round_robin(
            hashed.withColumn(bucket_col, bucket_id), bucket_col
        ).withColumn(
            step_col,
            row_number().over(Window.partitionBy(bucket_col).orderBy(hash_col)) - 1,
        )
        # The layouts grow with the corpus, and a sort-merge join reuses the window's sort order.
        .join(layouts.toDF(bucket_col, layout_col).hint("merge"), bucket_col)
    )
    position = col(layout_col).start + col(layout_col).places[col(step_col)]
    shard = integer_divide(position * num_shards, max(num_rows, 1))
    slot = position - integer_divide(shard * num_rows + num_shards - 1, num_shards)
    return bucketed.withColumns({"shard": shard.cast("int"), "slot": slot}).drop(
        hash_col, bucket_col, step_col, layout_col
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write rows to ``path/shard=N`` in slot order without repartitioning, and return the written table.

    ``path`` must not exist yet.
    """
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def swap_partner(step: Column, *seeds: Column) -> Column:
    """Return the index in ``[0, step]`` that the shuffle swaps with index ``step``."""
    return pmod(xxhash64(*seeds, step), step + 1)


def fisher_yates(count: Column, *seeds: Column) -> Column:
    """Return the final index of each of ``count`` records after a seeded Fisher-Yates shuffle.

    Spark arrays are immutable, so applying the swaps would copy the array each time. Instead, each record is
    traced through the swaps. Its own step moves it to its swap partner's index, where it remains until
    the next step whose partner is that index. That step is found by binary search.
    """
    steps = sequence(lit(0).cast("long"), count - 1)

    # A record's state is encoded as ``index * count + arrival step``, or ``-1 - index`` once the index is final.
    def get_initial_state(step: Column) -> Column:
        return swap_partner(step, *seeds) * count + step

    def advance_state(swaps: Column, state: Column) -> Column:
        index = integer_divide(state, count)
        next_state = bind_once(
            get(swaps, count_below(swaps, state + 1)),
            lambda swap: when(
                swap < (index + 1) * count, swap % count * (count + 1)
            ).otherwise(-1 - index),
        )
        return when(state < 0, state).otherwise(next_state)

    def find_final_index(swaps: Column, step: Column) -> Column:
        return aggregate(
            sequence(lit(1), lit(_MAX_MOVES)),
            get_initial_state(step),
            lambda state, _: advance_state(swaps, state),
            lambda state: when(state < 0, -1 - state).otherwise(
                raise_error("Shuffle with another seed")
            ),
        )

    return bind_once(
        sort_array(transform(steps, get_initial_state)),
        lambda swaps: transform(
            steps, lambda step: find_final_index(swaps, step).cast("int")
        ),
    )


def _repartition_round_robin(df: DataFrame, bucket_col: str) -> DataFrame:
    """Assign buckets to partitions round-robin. Hashing would give some partitions several and others none."""
    return df.repartitionById(get_shuffle_partitions(df), bucket_col)


def _salt_hot_hashes(
    hashed: DataFrame, hash_col: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with hot hashes salted, and a materialized table of every row's hash and byte size."""
    columns = hash_col, record_bytes(text).alias("bytes")
    row_stats = materialize(hashed.select(*columns), "census")
    hot_keys = find_hot_keys(row_stats, [hash_col])
    if not hot_keys:
        return hashed, row_stats
    # Materialize the salted hashes so they are stable across both passes and task retries.
    salted_hash = seeded_hash(0, hash_col, monotonically_increasing_id())
    salted = materialize(
        hashed.filter(hot_keys.is_hot()).withColumn(hash_col, salted_hash),
        "repeated-rows",
    )
    return hashed.filter(~hot_keys.is_hot()).union(salted), row_stats.filter(
        ~hot_keys.is_hot()
    ).union(salted.select(*columns))


def _compute_bucket_layouts(records: DataFrame, seed: int) -> DataFrame:
    """Compute each bucket's start offset in the global permutation and the shuffled indices of its records."""
    counts = records.groupBy("bucket").agg(F.count("*").alias("rows"))
    bucket_group = integer_divide(col("bucket"), _BUCKETS_PER_SUM)
    prefix_sums = _repartition_round_robin(
        with_preceding_aggregate(
            counts, [], bucket_group, ["bucket"], col("rows"), F.sum
        ),
        "bucket",
    )
    start = coalesce("best_before", lit(0))
    permutation = fisher_yates(col("rows"), lit(seed), col("bucket"))
    return prefix_sums.select(
        "bucket", struct(start.alias("start"), permutation.alias("places"))
    )
