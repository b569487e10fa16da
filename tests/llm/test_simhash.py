"""Tests for SimHash fingerprints, search thresholds and near-duplicate groups against brute-force results."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64

from tachbook.llm import pigeonhole, queries
from tachbook.llm.simhash import drop_near_duplicates, find_hamming_edges
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    with_doc_ids,
    generate_text,
    stored,
    split_words,
)
from tests.support import LARGE_INPUT_SETTINGS, assert_rows_equal, settings


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    near_duplicates = [
        generate_text(seed, 600) + " and more" * repeats
        for seed in range(6)
        for repeats in range(12)
    ]
    rows = with_doc_ids(
        [
            *near_duplicates,
            *EDGE_CASE_TEXTS * 2,
            near_duplicates[0].replace(" ", "\t").replace("b", "B"),
            generate_text(9, 70_000),
        ]
    )
    hashes = {doc_id: reference_simhash(text) for doc_id, text in rows}
    component_ids = reference_connected_components(
        hashes,
        [
            (a, b)
            for a, b in combinations(hashes, 2)
            if hamming_distance(hashes[a], hashes[b]) <= 2
        ],
    )
    assert any(
        hamming_distance(hashes[doc_id], hashes[root]) > 2
        for doc_id, root in component_ids.items()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in hashes.items()
    ]
    assert_rows_equal(queries.simhash_groups(spark, stored(tmp_path, rows)), expected)


@pytest.mark.parametrize(
    ("distance", "parts", "crowded"),
    [
        (0, None, 999),
        (1, None, 999),
        (2, None, 999),
        (2, 2, 999),
        (3, 3, 999),
        (2, None, 4),
        (1, 2, 4),
        (3, 4, 30),
    ],
)
def test_hamming_edges_preserve_connectivity_across_bit_partitions_and_bucket_limits(
    spark, distance, parts, crowded
):
    rng = random.Random(distance)

    def flip_random_bits(centre: int, max_flips: int) -> int:
        return centre ^ pigeonhole.mask(
            rng.sample(range(64), rng.randint(0, max_flips))
        )

    centres = [rng.getrandbits(64) - 2**63 for _ in range(40)] + [
        rng.getrandbits(14) for _ in range(40)
    ]
    fingerprints = {
        flip_random_bits(centre, 3) for centre in centres for _ in range(4)
    } | {flip_random_bits(-1, 4) for _ in range(150)}
    expected_edges = {
        (max(pair), min(pair))
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= distance
    }
    with settings(spark, LARGE_INPUT_SETTINGS):
        fingerprints_df = spark.createDataFrame(
            [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        )
        edges = set(
            map(
                tuple,
                find_hamming_edges(fingerprints_df, distance, parts, crowded).collect(),
            )
        )
    assert (
        edges == expected_edges
        if crowded > len(fingerprints)
        else edges <= expected_edges
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


@pytest.mark.parametrize("parts", [1, 2, 4])
def test_allocates_minimum_cost_valid_thresholds(parts):
    costs = np.random.default_rng(0).random((parts, 5, 30)).cumsum(1)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=parts)
        if sum(allocation) == 3 - parts + 1
    ]
    for query_costs, thresholds in zip(
        costs.T, pigeonhole.allocate_thresholds(costs).T
    ):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: query_costs[
                np.add(allocation, 1), range(parts)
            ].sum(),
        )


def test_correlated_bits_share_a_partition_that_search_skips():
    rng = np.random.default_rng(0)
    correlated_bits = list(range(0, 63, 3))
    fingerprints = rng.integers(-(2**63), 2**63, 20_000) & ~pigeonhole.mask(
        correlated_bits
    )
    fingerprints |= rng.integers(0, 2, len(fingerprints)) * pigeonhole.mask(
        correlated_bits
    )
    bits = pigeonhole.unpack_bits(fingerprints)
    partitions = pigeonhole.partition_correlated_bits(
        bits.T.astype(float) @ bits, len(fingerprints), 3
    )
    assert sorted(partitions[0]) == correlated_bits and sorted(
        sum(partitions, [])
    ) == list(range(64))
    chunk_values = [
        pigeonhole.compute_chunk_values(bits, chunk)
        for partition in partitions
        for chunk in pigeonhole.split_partition(partition)
    ]
    histograms = np.array(
        [
            np.bincount(values, minlength=2**pigeonhole.CHUNK_BITS)
            for values in chunk_values
        ]
    )
    thresholds = pigeonhole.SearchPlan.from_histograms(
        2, partitions, histograms
    ).thresholds(fingerprints)
    assert (thresholds[0] == -1).all() and (thresholds.sum(0) == 0).all()


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    rows = [(doc_id, text_a) for doc_id in range(100, 5, -1)] + [
        (6, text_a),
        (None, text_a),
        (6, text_b),
        (None, text_c),
    ] * 2
    deduplicated_df = drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert_rows_equal(deduplicated_df, [(6, text_a), (6, text_b), (None, text_c)])
