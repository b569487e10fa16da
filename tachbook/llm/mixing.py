"""Mix sources to target weights, where a document may belong to several sources.

Documents with the same set of sources form a pool. A minimum-cost flow decides how many words each
source samples from each pool. A pool's documents are placed on a seeded hash ring and its sources are
assigned consecutive ranges of that ring, so no document is repeated until its whole pool has been used.
Only the range boundaries are looked up, so the document text is never shuffled.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
)

from tachbook.llm.columns import (
    HASH_BITS,
    nested_literal,
    seeded_hash,
    unused_column_name,
    expand_struct,
    word_count,
)
from tachbook.llm.min_cost_flow import Pool, Source, route
from tachbook.workspace import materialize, scratch_space

Weights = Mapping[Source, float]

# A ring position is narrowed to one of 256 hash buckets, then one of 256 sub-buckets, then an exact hash.
_ARC_SHIFTS = (HASH_BITS, HASH_BITS - 8, HASH_BITS - 16, 0)
_PLAN_SCHEMA = {
    "pool": "string",
    "mix_source": "string",
    "source_size": "long",
    "target": "double",
    "laps": "int",
    "from_draw": "long",
    "to_draw": "long",
}


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    *,
    sources: Column | None = None,
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    max_pools: int = 200_000,
) -> DataFrame:
    """Compute how many times each document is sampled for each of its sources.

    ``sources`` is an array of source names and defaults to the one in ``source``. ``size`` defaults to
    the word count of ``text``. ``weights`` maps names to weights, or is a callable that builds that
    mapping from the names sorted by code point, nulls last. The mix is ``budget`` times the size of the
    corpus. Each source misses its target by at most one document per pool, unless overlapping sources
    need more than ``max_repeats`` passes over their shared documents: that limit is never exceeded.

    Returns one row per document and source, adding ``mix_source``, ``source_size``, ``target`` and
    ``copies`` and replacing existing columns with those names. A null name is treated as a regular
    source, and a source without a weight is not sampled. A document without sources gets one row with
    zero copies. A null, empty or negative size counts as 0. Rows with the same ``identity`` and sources
    get the same number of copies. Empty input returns no rows. The flow is solved in memory from one
    total per pool, so more than ``max_pools`` distinct sets of sources raise a ``ValueError``.
    """
    source_names = array("source") if sources is None else sources
    pool_key = to_json(
        array_sort(
            array_distinct(coalesce(source_names.cast("array<string>"), array()))
        )
    )
    doc_size = greatest(
        (word_count("text") if size is None else size).cast("long"), lit(0)
    )
    doc_hash = seeded_hash(seed, *identity)
    with scratch_space(docs.sparkSession):
        index = materialize(
            docs.select(
                pool_key.alias("pool"), doc_hash.alias("draw"), doc_size.alias("size")
            ),
            "mix",
        )
        pool_totals = index.groupBy("pool").agg(F.sum("size")).take(max_pools + 1)
        if len(pool_totals) > max_pools:
            raise ValueError(
                f"The documents have over {max_pools} different sets of sources; raise max_pools"
            )
        plan = _plan(index, dict(sorted(pool_totals)), weights, budget, max_repeats)

    plan_col = unused_column_name(docs, "_plan")
    entry = col(plan_col)
    copies = (
        entry.laps
        + (doc_hash < entry.to_draw).cast("int")
        - (doc_hash < entry.from_draw).cast("int")
    )
    mix_struct = struct(
        *(
            entry[field].alias(field)
            for field in ("mix_source", "source_size", "target")
        ),
        coalesce(copies, lit(0)).alias("copies"),
    )
    joined = docs.join(
        broadcast(plan.select(struct("*").alias(plan_col))),
        pool_key == entry.pool,
        "left",
    )
    return expand_struct(joined, mix_struct).drop(plan_col)


def repeated(mixed: DataFrame) -> DataFrame:
    """Explode each ``mix_sources`` row into ``copies`` rows, with a zero-based index in ``copy``."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return mixed.withColumn("copy", explode(copy_indices))


def compute_capped_targets(
    weights: Weights, caps: Mapping[Source, int], total: float
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others by weight."""
    weighted = sorted(
        (name for name in caps if weights.get(name, 0) > 0),
        key=lambda s: caps[s] / weights[s],
    )
    remaining_weight = sum(weights[name] for name in weighted)
    targets = dict.fromkeys(caps, 0.0)
    for name in weighted:
        targets[name] = min(
            float(caps[name]),
            total * weights[name] / max(remaining_weight, weights[name]),
        )
        total -= targets[name]
        remaining_weight -= weights[name]
    return targets


def _plan(
    index: DataFrame,
    pool_totals: Mapping[str, int],
    weights: Weights | Callable[[list[Source]], Weights],
    budget: float,
    max_repeats: int,
) -> DataFrame:
    """Build the sampling plan: one row per pool and source, with its hash range and ring wraparound count."""
    pool_keys: dict[Pool, str] = {
        tuple(json.loads(key)): key for key in pool_totals if key != "[]"
    }
    pool_sizes = {pool: pool_totals[key] for pool, key in pool_keys.items()}
    source_sizes = Counter()
    for pool, size in pool_sizes.items():
        source_sizes.update(dict.fromkeys(pool, size))
    if callable(weights):
        weights = weights(sorted(source_sizes, key=lambda name: (name is None, name)))
    caps = {name: max_repeats * size for name, size in source_sizes.items()}
    targets = compute_capped_targets(weights, caps, budget * sum(pool_sizes.values()))
    flow = route(
        pool_sizes,
        {name: round(target) for name, target in targets.items()},
        max_repeats,
    )

    ranges = []
    for pool, size in pool_sizes.items():
        start = 0
        for name in pool:
            wraps, end = divmod(start + flow[name].get(pool, 0), max(size, 1))
            ranges.append((pool_keys[pool], name, wraps, start, end))
            start = end
    bounds = _find_hash_thresholds(
        index, {(key, end) for key, *_, end in ranges if end}
    )
    rows = [
        (
            key,
            name,
            source_sizes[name],
            targets[name],
            wraps,
            bounds.get((key, start), 0),
            bounds.get((key, end), 0),
        )
        for key, name, wraps, start, end in ranges
    ]
    return _create_literal_df(index, rows, _PLAN_SCHEMA)


def _find_hash_thresholds(
    index: DataFrame, offsets: set[tuple[str, int]]
) -> dict[tuple[str, int], int]:
    """For each ``(pool, offset)``, find the hash below which the pool's cumulative size is closest to the offset."""
    offset = col("mark")
    start = col("start")
    size = col("size")
    bucket_window = Window.partitionBy("pool", offset).orderBy("arc")
    buckets = _create_literal_df(
        index, list(offsets), {"pool": "string", "mark": "long"}
    )
    buckets = buckets.withColumns(dict.fromkeys(("arc", "start"), lit(0).cast("long")))
    for outer_shift, inner_shift in pairwise(_ARC_SHIFTS):
        buckets = (
            index.withColumn("arc", shiftright("draw", outer_shift))
            .join(broadcast(buckets.drop("size")), ["pool", "arc"])
            .groupBy(
                "pool", offset, start, shiftright("draw", inner_shift).alias("arc")
            )
            .agg(F.sum(size).alias("size"))
            .withColumn("start", start + F.sum(size).over(bucket_window) - size)
            .filter((start <= offset) & (offset < start + size))
        )
    thresholds = buckets.select(
        "pool", offset, col("arc") + (2 * (offset - start) > size).cast("long")
    )
    return {
        (pool, word_offset): threshold
        for pool, word_offset, threshold in thresholds.collect()
    }


def _create_literal_df(
    df: DataFrame, rows: list[tuple], schema: Mapping[str, str]
) -> DataFrame:
    """Build a DataFrame from a single literal, which unlike ``createDataFrame`` starts no Python workers."""
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in schema.items())
    records = nested_literal(
        [dict(zip(schema, row)) for row in rows], f"array<struct<{fields}>>"
    )
    return df.sparkSession.range(0, 1, 1, 1).select(inline(records))
