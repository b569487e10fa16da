"""Near-duplicate detection with SimHash (Charikar, 2002), using a search plan from ``pigeonhole``.

Fingerprints are deduplicated before the search. Pairwise comparison is limited to buckets of a fixed
maximum size without losing connectivity: fingerprints in hot buckets are joined on shared midpoints.
"""

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    greatest,
    least,
    posexplode,
    row_number,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tachbook.llm import pigeonhole
from tachbook.llm.batches import as_bytes, apply_in_chunks
from tachbook.llm.columns import nested_literal, unused_column_name, sanitize_text
from tachbook.llm.pigeonhole import (
    BITS,
    CHUNK_BITS,
    SearchPlan,
    unpack_bits,
    compute_chunk_values,
)
from tachbook.scaling.components import find_connected_components
from tachbook.scaling.skew import skew_join
from tachbook.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_BUCKET_THRESHOLD = 256

_HASH_SEED = 42
_HASH_BATCH_SIZE = 65_535
_BUCKET_KEYS = ["part", "key"]


def near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with its ``key``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the minimum
    key in the connected component. Null and empty texts get fingerprint 0, which is matched like any other;
    long texts are not truncated. Each row counts as a document, even with duplicate keys. Null keys are
    excluded from the minimum, so the id is null only if every key in the group is null. Other columns are
    ignored, and empty input returns no rows.
    """
    hashed = materialize(
        docs.select(col(key).alias("id"), _simhash_column(text, shingle_words)),
        "simhashes",
    )
    grouped = skew_join(
        hashed, _find_component_min_ids(hashed, max_distance), ["fingerprint"]
    )
    return grouped.select(
        col("id").alias(key), "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``near_duplicate_groups`` group.

    The row with the minimum key is kept, nulls last. Ties are broken by a hash of the text, and
    arbitrarily if both the key and the hash are equal.
    """
    row_id = struct(
        col(key).isNull().alias("is_null"),
        col(key).alias("key"),
        xxhash64(text).alias("hash"),
    )
    hashed = materialize(
        docs.select(row_id.alias("id"), _simhash_column(text, shingle_words)),
        "simhashes",
    )
    id_col = unused_column_name(docs, "_identity")
    row_number_col = unused_column_name(docs, "_number")
    canonical_ids = (
        _find_component_min_ids(hashed, max_distance)
        .filter("is_root")
        .select(col("least").alias(id_col))
    )
    # Spark also applies the one-row limit before the shuffle, so duplicate rows do not cause skew. An inner join
    # on the exact same key type reuses that shuffle, whereas a semi join would be pushed below it and need its own.
    return (
        docs.withColumn(id_col, row_id.cast(canonical_ids.schema[id_col].dataType))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(id_col).orderBy(id_col)),
        )
        .filter(col(row_number_col) == 1)
        .join(canonical_ids, id_col)
        .drop(id_col, row_number_col)
    )


def simhash(utf8: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed fingerprint whose bits are those set in over half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = utf8.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _HASH_BATCH_SIZE]).sum(
            0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def find_hamming_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges ``(node, root)`` connecting all ``fingerprint`` pairs within ``max_distance``.

    No edge exceeds that distance. A probe is compared with at most ``hot_bucket_threshold`` fingerprints.
    Larger buckets are linked through midpoints, so a pair may be connected through a third fingerprint.
    """
    fingerprints = distinct_fingerprints.select("fingerprint")
    count = fingerprints.count()
    if not count:
        return fingerprints.select(
            col("fingerprint").alias("node"), col("fingerprint").alias("root")
        )
    plan = _plan_search(
        fingerprints,
        count,
        max_distance,
        num_partitions or pigeonhole.choose_partition_count(count, max_distance),
    )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id, keys, query_fingerprints in plan.probes(
                batch["fingerprint"].to_numpy()
            ):
                yield pa.record_batch(
                    [
                        np.full(len(keys), partition_id, np.int32),
                        keys,
                        query_fingerprints,
                    ],
                    [*_BUCKET_KEYS, "fingerprint"],
                )

    keys = array(
        *(
            col("fingerprint").bitwiseAND(pigeonhole.mask(bits))
            for bits in plan.partitions
        )
    )
    index = fingerprints.select(posexplode(keys).alias(*_BUCKET_KEYS), "fingerprint")
    probes = fingerprints.mapInArrow(
        generate_probes, "part int, key long, fingerprint long"
    )
    hot_buckets = materialize(
        index.groupBy(*_BUCKET_KEYS)
        .count()
        .filter(col("count") > hot_bucket_threshold),
        "crowded",
    )
    if hot_buckets.isEmpty():
        return _verify_candidate_pairs(probes, index, max_distance)
    join_sides = (materialize(probes, "probes"), index)
    cold_sides = [
        skew_join(side, hot_buckets, _BUCKET_KEYS, "left_anti") for side in join_sides
    ]
    hot_fingerprints = (
        skew_join(
            join_sides[0].unionByName(index), hot_buckets, _BUCKET_KEYS, "left_semi"
        )
        .select("fingerprint")
        .distinct()
    )
    return _verify_candidate_pairs(*cold_sides, max_distance).unionByName(
        _link_via_midpoints(hot_fingerprints, max_distance)
    )


def _simhash_column(text: str, shingle_words: int) -> Column:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(utf8, shingle_words) for utf8 in as_bytes(texts)], pa.int64()
        )

    return apply_in_chunks(compute_fingerprints, sanitize_text(text), pa.int64()).alias(
        "fingerprint"
    )


def _find_component_min_ids(hashed: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to the minimum id in its component (``least``).

    ``is_root`` is true for exactly one fingerprint per component.
    """
    distinct_fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprints"
    )
    edges = materialize(
        find_hamming_edges(distinct_fingerprints, max_distance), "near-links"
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    with_roots = materialize(with_roots, "rooted")
    min_ids = materialize(
        with_roots.groupBy("root").agg(F.min("id").alias("least")), "least-ids"
    )
    is_root = (col("fingerprint") == col("root")).alias("is_root")
    return skew_join(with_roots, min_ids, ["root"]).select(
        "fingerprint", "least", is_root
    )


def _plan_search(
    fingerprints: DataFrame, count: int, max_distance: int, num_partitions: int
) -> SearchPlan:
    """Choose bit partitions and estimate candidate counts in two passes over all fingerprints."""
    cooccurrence = _sum_batch_counts(
        fingerprints, lambda bits: bits.T.astype(float) @ bits.astype(float)
    ).reshape(BITS, BITS)
    partitions = pigeonhole.partition_correlated_bits(
        cooccurrence, count, num_partitions
    )
    chunks = [
        chunk
        for partition in partitions
        for chunk in pigeonhole.split_partition(partition)
    ]

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(compute_chunk_values(bits, chunk), minlength=2**CHUNK_BITS)
                for chunk in chunks
            ]
        )

    histograms = _sum_batch_counts(fingerprints, compute_histograms).reshape(
        len(chunks), -1
    )
    return SearchPlan.from_histograms(max_distance, partitions, histograms)


def _sum_batch_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch's bits and sum the fixed-size results element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.ravel(
            sum(
                count_fn(unpack_bits(batch["fingerprint"].to_numpy()))
                for batch in batches
            )
        )
        yield pa.record_batch(
            [np.arange(len(counts)), counts.astype(np.int64)], ["cell", "count"]
        )

    cell_totals = (
        fingerprints.mapInArrow(sum_partition, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    return cell_totals.toArrow().sort_by("cell")["count"].to_numpy()


def _verify_candidate_pairs(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    """Join probes to the index and keep the pairs within ``max_distance``.

    A fingerprint's probes find all its neighbours, so only one direction of each pair is needed.
    """
    node, root = col("node"), col("root")
    return (
        probes.withColumnRenamed("fingerprint", "node")
        .join(index.withColumnRenamed("fingerprint", "root"), _BUCKET_KEYS)
        .filter((root < node) & (bit_count(node.bitwiseXOR(root)) <= max_distance))
        .select("node", "root")
    )


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link each fingerprint to the minimum fingerprint sharing each of its midpoints.

    Midpoints are the values within half of ``max_distance`` of a fingerprint, so any two fingerprints
    within ``max_distance`` share one. The fan-out per fingerprint is fixed (65 rows for a distance of 2),
    regardless of how many neighbours it has.
    """

    def explode_hamming_ball(radius: int) -> DataFrame:
        flip_masks = nested_literal(
            pigeonhole.bit_flip_masks(range(BITS), radius).tolist(), "array<long>"
        )
        flipped = transform(
            flip_masks, lambda mask: col("fingerprint").bitwiseXOR(mask)
        )
        return fingerprints.select("fingerprint", explode(flipped).alias("point"))

    min_per_point = (
        explode_hamming_ball(max_distance // 2)
        .groupBy("point")
        .agg(F.min("fingerprint").alias("hub"))
    )
    pairs = (
        explode_hamming_ball(max_distance - max_distance // 2)
        .join(min_per_point, "point")
        .filter(col("fingerprint") != col("hub"))
    )
    return pairs.select(
        greatest("fingerprint", "hub").alias("node"),
        least("fingerprint", "hub").alias("root"),
    )
