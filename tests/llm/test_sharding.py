"""Tests for the Fisher-Yates shuffle against an in-place reference implementation, and for shard invariants."""

import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyarrow import parquet
from pyspark.sql.functions import col, lit, spark_partition_id

from tachbook.llm import queries
from tachbook.llm.sharding import fisher_yates, shuffle_into_shards, swap_partner
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    stored,
)
from tests.support import LARGE_INPUT_SETTINGS, get_executed_plan, settings


@pytest.mark.parametrize("count", [1, 2, 3, 50, 5000])
def test_fisher_yates_matches_in_place_swaps(spark, count):
    swap_indices = spark.range(count).select(swap_partner(col("id"), lit(7))).collect()
    records = list(range(count))
    for i, (j,) in enumerate(swap_indices):
        records[i], records[j] = records[j], records[i]
    [positions] = (
        spark.range(count, count + 1).select(fisher_yates(col("id"), lit(7))).first()
    )
    assert [records[position] for position in positions] == list(range(count))


def test_permutations_are_approximately_uniform(spark):
    permutation_counts = (
        spark.range(4800)
        .groupBy(fisher_yates(lit(4).cast("long"), col("id")))
        .count()
        .collect()
    )
    assert len(permutation_counts) == 24
    assert sum((count - 200) ** 2 / 200 for _, count in permutation_counts) < 50


def test_writes_each_row_once_to_balanced_shards_with_contiguous_slots(spark, tmp_path):
    rows = with_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *["a copy"] * 100,
            *(generate_text(seed, 20) for seed in range(200)),
        ]
    )
    assignments = queries.shuffled_shards(
        spark, stored(tmp_path, rows), out_dir=f"{tmp_path}/out"
    ).collect()
    expected = [
        (doc_id, len(utf8) + 1, zlib.crc32(utf8))
        for doc_id, text in rows
        for utf8 in [(text or "").encode()]
    ]
    assert sorted(row[:3] for row in assignments) == expected
    shard_sizes = Counter(row.shard for row in assignments)
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) == 1
    )
    expected_slots = [
        (shard, slot) for shard in range(16) for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in assignments) == expected_slots
    for file in Path(tmp_path, "out").rglob("*.parquet"):
        assert (np.diff(parquet.read_table(file)["slot"]) > 0).all()


def test_shuffle_order_depends_on_seed_but_not_partitioning(spark):
    def get_shuffled_ids(num_partitions, seed):
        docs_df = documents(spark, with_doc_ids(["one text"] * 2000), num_partitions)
        sharded_df = shuffle_into_shards(docs_df, 3, seed=seed, bucket_rows=100)
        return [row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()]

    baseline_ids = get_shuffled_ids(1, seed=0)
    assert baseline_ids == get_shuffled_ids(7, seed=0)
    assert (
        abs(
            np.corrcoef([baseline_ids, get_shuffled_ids(1, seed=1), range(2000)])[0, 1:]
        ).max()
        < 0.1
    )


@pytest.mark.parametrize(
    "ids",
    [range(3000), [*range(2000), *[None] * 1000]],
    ids=["own ids", "repeated rows"],
)
def test_duplicate_texts_are_bucketed_without_skew_or_python_udfs(spark, ids):
    docs_df = documents(spark, [(doc_id, "x" * 99) for doc_id in ids])
    with settings(spark, LARGE_INPUT_SETTINGS | {"spark.sql.shuffle.partitions": "50"}):
        sharded_df = shuffle_into_shards(docs_df, 1, bucket_bytes=2000).withColumn(
            "task", spark_partition_id()
        )
        rows = sharded_df.collect()
        assert sorted(row.slot for row in rows) == list(range(3000))
        assert max(Counter(row.task for row in rows).values()) < 300
        assert not re.search(
            "Python|Pandas|InArrow|Broadcast", get_executed_plan(sharded_df)
        )


def test_assigns_distinct_shards_when_fewer_rows_than_shards(spark):
    assignments = shuffle_into_shards(documents(spark, [(1, "same")] * 3), 16).collect()
    assert len({row.shard for row in assignments}) == 3 and {
        row.slot for row in assignments
    } == {0}
