"""Test min-cost flow against a brute-force search, and document sampling against per-source targets."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from tachbook.llm import queries
from tachbook.llm.min_cost_flow import ARCS_PER_PASS, route
from tachbook.llm.mixing import compute_capped_targets, mix_sources, repeated
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, stored, split_words
from tests.support import get_executed_plan


def repetition_cost(num_words: int, pool_size: int) -> int:
    """Return the total cost of drawing words from a pool, where each word costs the 1-based index of its arc."""
    return sum(-(-i * ARCS_PER_PASS // pool_size) for i in range(1, num_words + 1))


@pytest.mark.parametrize("seed", range(25))
def test_route_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    pools = rng.sample(
        [("a",), ("b",), (None,), ("a", "b"), ("b", None), ("a", None)], 3
    )
    sizes = {pool: rng.randint(1, 3) for pool in pools}
    quotas = {source: rng.randint(0, 4) for source in ("a", "b", None)}
    arcs = [(pool, source) for pool in pools for source in pool]

    def score_flow(arc_flows: tuple[int, ...]) -> tuple[int, int] | None:
        outflow, inflow = Counter(), Counter()
        for (pool, source), count in zip(arcs, arc_flows):
            outflow[pool] += count
            inflow[source] += count
        if all(
            outflow[pool] <= 2 * sizes[pool] for pool in pools
        ) and inflow <= Counter(quotas):
            return sum(arc_flows), -sum(
                repetition_cost(outflow[pool], sizes[pool]) for pool in pools
            )
        return None

    best_score = max(
        filter(
            None,
            map(
                score_flow, product(*(range(quotas[source] + 1) for _, source in arcs))
            ),
        )
    )
    flow = route(sizes, quotas, passes=2)
    assert (
        score_flow(tuple(flow[source].get(pool, 0) for pool, source in arcs))
        == best_score
    )


def test_capped_targets_redistribute_excess():
    caps = {"a": 10, "b": 42, "c": 1000, "unweighted": 1000}
    expected = {"a": 10, "b": 42, "c": 48, "unweighted": 0}
    assert compute_capped_targets({"a": 1, "b": 1, "c": 1}, caps, 100) == pytest.approx(
        expected
    )


def test_each_source_is_within_half_a_document_of_target(spark, tmp_path):
    rng = random.Random(0)
    sources = ["B"] * 300 + ["a"] * 30 + ["é"] * 3 + ["\U0001f6e9"] * 90 + [None] * 90
    rows = [
        (doc_id, generate_text(doc_id, rng.randint(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1 - i, text, "B") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (-99, "", "Ａ wordless")
    ]
    mixed = queries.source_mix(spark, stored(tmp_path / "one", rows)).collect()

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    share = (sizes.total() - 3 * sizes["é"] - 3 * sizes["a"]) / 6
    targets = {"B": share, "a": 3 * sizes["a"], "é": 3 * sizes["é"], "Ａ wordless": 0}
    targets |= {"\U0001f6e9": 2 * share, None: 3 * share}
    assert {row.doc_id: row.size for row in mixed} == {
        doc_id: len(split_words(text)) for doc_id, text, _ in rows
    }
    for source, target in targets.items():
        source_rows = [row for row in mixed if row.source == source]
        assert {(row.source_size, round(row.target, 6)) for row in source_rows} == {
            (sizes[source], round(target, 6))
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )
        assert max(row.copies for row in source_rows) <= min(
            3, 1 + min(row.copies for row in source_rows)
        )
    rerun_df = queries.source_mix(spark, stored(tmp_path / "two", rows[::-1], files=5))
    assert sorted(rerun_df.collect()) == sorted(mixed)


@pytest.fixture
def overlapping(spark):
    memberships = (
        [["web"]] * 100 + [["news", "web", "web"]] * 100 + [["books"]] * 20 + [[], None]
    )
    rows = [
        (doc_id, "ten words " * 5, sources)
        for doc_id, sources in enumerate(memberships)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, names array<string>")


def test_assigns_shared_documents_to_source_without_exclusive_documents(overlapping):
    mixed = mix_sources(
        overlapping, {"web": 1, "news": 1}, sources=col("names"), budget=200 / 220
    )
    sampled = repeated(mixed).select("doc_id", "mix_source").collect()
    assert sorted(sampled) == [
        (doc_id, "web" if doc_id < 100 else "news") for doc_id in range(200)
    ]
    assert mixed.filter("doc_id >= 200").groupBy("copies").count().collect() == [
        (0, 22)
    ]
    assert "- Exchange" not in get_executed_plan(mixed)


def test_max_repeats_applies_across_overlapping_sources(overlapping):
    mixed = mix_sources(
        overlapping,
        {"web": 1, "news": 1},
        sources=col("names"),
        budget=9,
        max_repeats=2,
    )
    assert Counter(row.doc_id for row in repeated(mixed).collect()) == dict.fromkeys(
        range(200), 2
    )


def test_different_seeds_sample_different_documents(overlapping):
    def sample_doc_ids(seed):
        mixed = mix_sources(
            overlapping, {"web": 1}, sources=col("names"), budget=0.5, seed=seed
        )
        return {row.doc_id for row in repeated(mixed).collect()}

    first = sample_doc_ids(1)
    second = sample_doc_ids(2)
    assert abs(len(first) - 110) <= 1 and 30 < len(first & second) < 90


def test_raises_when_max_pools_is_exceeded(overlapping):
    with pytest.raises(ValueError, match="max_pools"):
        mix_sources(overlapping, {"web": 1}, sources=col("names"), max_pools=2)
