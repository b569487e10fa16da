"""Test the scaling utilities against brute-force results on skewed input where one key has a third of the rows."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product
from math import comb
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    rand,
    spark_partition_id,
    xxhash64,
)

from tachbook.operators import overlaps
from tachbook.operators.log_quality import find_heavy_hitter_ids
from tachbook.operators.status import update_status
from tachbook.plans.reconciliation import orphan_key_matches
from tachbook.scaling.components import find_connected_components
from tachbook.scaling.counting import RowCounter
from tachbook.scaling.medians import compute_lower_medians, with_group_median
from tachbook.scaling.running import with_preceding_aggregate
from tachbook.scaling.sampling import sample_distinct
from tachbook.scaling.skew import (
    HOT_KEY_ROWS_SETTING,
    drop_small_groups,
    find_hot_keys,
    skew_join,
)
from tests.awkward import START
from tests.support import (
    LARGE_INPUT_SETTINGS,
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    make_input_df,
    settings,
    get_reference_sql,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    key_col = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END").alias("key")
    df = spark.range(0, 300, numPartitions=5).select(key_col)
    lookup_rows = [(7, "a"), (7, "b"), (4, "c"), (None, "d"), (-1, "e")]
    lookup_df = spark.createDataFrame(lookup_rows, "key long, note string")
    expected = df.join(lookup_df, "key", how).collect()
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert len(find_hot_keys(df, ["key"]).hashes) == 2
        assert_rows_equal(skew_join(df, lookup_df, ["key"], how), expected)


def test_skew_join_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 90_000, numPartitions=32).select(
        expr("if(id % 3 = 0, -1, id)").alias("key")
    )
    with settings(
        spark,
        LARGE_INPUT_SETTINGS
        | {HOT_KEY_ROWS_SETTING: "5000", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = skew_join(df, df.groupBy("key").count(), ["key"])
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 9_000


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        skew_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("read_twice", [False, True])
def test_row_counter_rescans_only_when_rows_were_read_twice(spark, read_twice):
    source_df = spark.range(0, 100, numPartitions=4).select(
        (col("id") % 7).alias("key")
    )
    counter = RowCounter(source_df)
    # A global sort scans its input twice: once to sample the range boundaries and once to shuffle the rows.
    (counter.rows.orderBy("key") if read_twice else counter.rows).collect()
    with patch.object(source_df, "count", wraps=source_df.count) as count_spy:
        assert (counter.count(), count_spy.called) == (100, read_twice)


def test_medians_are_exact(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.lognormvariate(0, 5) for _ in range(1000)],
        "one band": [2 + rng.random() / 1e6 for _ in range(501)],
        "copies": [1.0] * 300 + [2.0] * 300,
        "single": [5e-324],
        "pair": [1.7e308, 1.0],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(pairs, "k string, v double")
    expected = [
        (key, statistics.median_low(values), len(values))
        for key, values in groups.items()
    ]
    assert_rows_equal(compute_lower_medians(df, "k", "v"), expected)
    for hot_key_threshold in ("550", "5000"):
        with settings(
            spark, LARGE_INPUT_SETTINGS | {HOT_KEY_ROWS_SETTING: hot_key_threshold}
        ):
            assert_rows_equal(
                with_group_median(df, "k", "v")
                .select("k", "median", "rows")
                .distinct(),
                expected,
            )


def test_drop_small_groups_preserves_all_hot_key_rows(spark):
    keys = ["hot"] * 60 + ["three"] * 3 + ["two"] * 2 + [str(i) for i in range(115)]
    df = spark.createDataFrame([(key,) for key in keys], "key string").repartition(50)
    with settings(
        spark,
        LARGE_INPUT_SETTINGS
        | {HOT_KEY_ROWS_SETTING: "50", "spark.sql.shuffle.partitions": "50"},
    ):
        filtered_df = drop_small_groups(df, ["key"], F.count("*"), at_most=2)
        assert_rows_equal(
            filtered_df.groupBy("key").count(), [("hot", 60), ("three", 3)]
        )


@pytest.mark.parametrize("hot_rows", ["2", "200", "5000"])
def test_sample_distinct_selects_lowest_hashes_regardless_of_hot_key_threshold(
    spark, hot_rows
):
    pairs = (
        [("many", item) for item in range(300)]
        + [("copies", 0)] * 300
        + [(None, 1), ("none", None)]
    )
    pairs += [(str(size), item) for size in range(12) for item in range(size)] * 2
    df = spark.createDataFrame(pairs, "key string, item int")
    ranked_items_by_key = defaultdict(list)
    for key, item in (
        df.dropna().distinct().orderBy(xxhash64(lit(7), "key", "item")).collect()
    ):
        ranked_items_by_key[key].append(item)
    expected = [
        (key, item, len(items))
        for key, items in ranked_items_by_key.items()
        for item in items[:5]
    ]
    with settings(spark, LARGE_INPUT_SETTINGS | {HOT_KEY_ROWS_SETTING: hot_rows}):
        assert_rows_equal(sample_distinct(df, "key", "item", size=5, seed=7), expected)


@pytest.mark.parametrize("slot_length", [1, 7, 1000])
def test_preceding_max_is_independent_of_bucket_size(spark, slot_length):
    rng = random.Random(0)
    keys = ["a", "b", None]
    rows = [
        (rng.choice(keys), position, rng.choice([None, position + rng.randrange(99)]))
        for position in range(300)
    ]
    expected = [
        (
            key,
            position,
            value,
            max(
                (v for k, _, v in rows[:position] if k == key and v is not None),
                default=None,
            ),
        )
        for key, position, value in rows
    ]
    df = spark.createDataFrame(rows, "key string, at int, value int")
    bucket_col = floor(col("at") / slot_length)
    assert_rows_equal(
        with_preceding_aggregate(df, ["key"], bucket_col, ["at"], col("value")),
        expected,
    )


def test_heavy_hitters_at_exact_threshold_are_found_in_high_cardinality_input(spark):
    id_expr = """CASE WHEN id % 500 = 0 THEN 'spread' WHEN id % 500 = 1 AND id > 1 THEN 'one short'
                   WHEN id BETWEEN 2 AND 241 THEN 'bunched' WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END"""
    flights_df = spark.range(0, 120_000, numPartitions=20).select(
        expr(id_expr).alias("aircraft_id")
    )
    hot_row_count = flights_df.filter("aircraft_id = 'hot'").count()
    expected = [
        ("spread", 240, 120_000),
        ("bunched", 240, 120_000),
        ("hot", hot_row_count, 120_000),
    ]
    assert_rows_equal(find_heavy_hitter_ids(flights_df), expected)


@pytest.mark.parametrize("links_per_task", [2, 100, 5000])
def test_connected_components_are_independent_of_edges_per_task(spark, links_per_task):
    rng = random.Random(0)
    nodes = rng.sample(range(600), 600)
    edges = list(zip(nodes[:199], nodes[1:200]))
    edges += [(nodes[200], spoke) for spoke in nodes[201:400]]
    edges += [tuple(rng.sample(nodes[400:], 2)) for _ in range(120)]
    components = defaultdict(set)
    for edge in edges:
        merged_component = set(edge).union(*(components[node] for node in edge))
        components.update(dict.fromkeys(merged_component, merged_component))
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges * 2], "node int, root int"
    )
    with settings(
        spark,
        LARGE_INPUT_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"},
    ):
        result_df = find_connected_components(edges_df, links_per_task)
    assert_rows_equal(
        result_df,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def test_duplicate_uploads_are_paired_across_blocks(spark):
    file_names = [f"copy-{i:02d}" for i in range(25)]
    uploads_df = make_input_df(
        spark,
        "flight_files",
        [(name, START, "header\nF1,A,,1\nF2,A,,1") for name in file_names],
    )
    expected = [(a, b, 2, 2, 2, "same") for a, b in combinations(file_names, 2)]
    assert_rows_equal(
        overlaps.find_overlapping_file_pairs(uploads_df, files_per_block=4), expected
    )


def test_cumulative_uploads_are_compared_per_bitmap_word_not_per_flight(spark):
    counts = list(accumulate(1 + i % 5 for i in range(200)))
    contents = [
        "\n".join(["header", *(f"F{flight},A,,1" for flight in range(count))])
        for count in counts
    ]
    uploads_df = make_input_df(
        spark,
        "flight_files",
        [(f"{i:03d}", START, text) for i, text in enumerate(contents)],
    )
    pairs = list(combinations(range(len(counts)), 2))
    expected = [
        (f"{a:03d}", f"{b:03d}", counts[a], counts[a], counts[b], "contained")
        for a, b in pairs
    ]
    assert_rows_equal(
        overlaps.find_overlapping_file_pairs(uploads_df, files_per_block=50), expected
    )
    files_per_word = (
        overlaps._build_file_bitmaps(overlaps._extract_file_flights(uploads_df)[0], 50)
        .groupBy("word")
        .count()
        .collect()
    )
    assert 10 * sum(comb(file_count, 2) for _, file_count in files_per_word) < sum(
        a + 1 for a, _ in pairs
    )


def test_update_status_is_lazy_on_large_input_and_splits_skewed_snapshot_key(spark):
    aircraft_id_col = expr("if(id % 3 = 0, 'hot', string(id))").alias("aircraft_id")
    ids_df = spark.range(0, 90_000, numPartitions=32)
    aircraft_df = ids_df.select(
        aircraft_id_col,
        lit("M").alias("model"),
        rand(1).alias("initial_total_flight_hours"),
    )
    flights_df = ids_df.select(aircraft_id_col, lit(1.0).alias("flight_duration_hours"))
    small_partition_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    scheduler = spark._jsc.sc().dagScheduler()
    with settings(spark, LARGE_INPUT_SETTINGS | small_partition_settings):
        jobs_before = scheduler.numTotalJobs()
        status_df = update_status(aircraft_df, flights_df)
        assert scheduler.numTotalJobs() == jobs_before
        rows = status_df.withColumn("task", spark_partition_id()).collect()
    assert sum(row.updated_total_flight_hours >= 30_000 for row in rows) == 30_000
    assert max(Counter(row.task for row in rows).values()) < 9_000


def test_fuzzy_match_finds_all_ids_within_edit_distance_one_in_dense_register(
    spark, tmp_path
):
    ids = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("AB1", repeat=length)
    ]
    random.Random(0).shuffle(ids)
    add_rows(
        tmp_path,
        "aircraft",
        [(aircraft_id, None, None) for aircraft_id in ids[:120] + [f"{ids[0]}-"]],
    )
    add_rows(
        tmp_path,
        "flights",
        [("F", aircraft_id.lower(), None, None) for aircraft_id in ids],
    )
    matches_df = orphan_key_matches(spark, str(tmp_path))
    assert assert_matches_sql(
        matches_df, get_reference_sql("orphan_key_matches"), tmp_path
    )
