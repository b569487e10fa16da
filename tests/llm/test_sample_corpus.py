"""Tests for jobs on the sample corpus against reference implementations, under simulated shuffle output loss."""

import zlib
from collections import Counter
from itertools import combinations

import duckdb
import pytest
from pyarrow import parquet
from tokenizers import Tokenizer

from tachbook.llm import queries
from tachbook.llm.__main__ import main
from tachbook.llm.queries_sql import QUALITY_VERDICTS
from tests.llm.corpus import get_tokenizer_path
from tests.llm.test_licenses import reference_license_matches
from tests.llm.test_lm_scoring import reference_unigram_scores
from tests.llm.test_simhash import (
    hamming_distance,
    reference_connected_components,
    reference_simhash,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def rows(sample_dir) -> list[tuple]:
    table = parquet.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_quality_verdicts_match_reference_sql(lossy_spark, sample_dir):
    connection = duckdb.connect()
    for table in ("documents", "labels"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    verdicts_df = queries.quality_verdicts(lossy_spark, sample_dir)
    expected = connection.sql(QUALITY_VERDICTS)
    assert verdicts_df.columns == expected.columns
    assert_rows_equal(verdicts_df, expected.fetchall())


def test_labels_every_license_mention(lossy_spark, sample_dir, rows):
    actual = sorted(queries.license_labels(lossy_spark, sample_dir).collect())
    assert_rows_equal(
        [row[:6] for row in actual], [reference_license_matches(*row) for row in rows]
    )
    mentions_license = [
        any(keyword in text.lower() for keyword in ("license", "rights reserved"))
        for _, text in sorted(rows)
    ]
    assert [bool(row.labels) for row in actual] == mentions_license


def test_simhash_groups_match_brute_force(lossy_spark, sample_dir, rows):
    hashes = {doc_id: reference_simhash(text) for doc_id, text in rows}
    component_ids = reference_connected_components(
        hashes,
        [
            (a, b)
            for a, b in combinations(hashes, 2)
            if hamming_distance(hashes[a], hashes[b]) <= 2
        ],
    )
    assert_rows_equal(
        queries.simhash_groups(lossy_spark, sample_dir).drop("fingerprint"),
        list(component_ids.items()),
    )


def test_unigram_scores_match_reference_and_neural_model_scores_higher_on_holdout(
    lossy_spark, sample_dir, rows
):
    scores = queries.language_model_scores(lossy_spark, sample_dir).collect()
    assert_rows_equal(
        [row[:-1] for row in scores],
        reference_unigram_scores(
            rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0
        ),
    )
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.25 * sum(
        row.n_tokens for row in held_out
    )


def test_source_mix_meets_targets_within_tolerance(lossy_spark, sample_dir):
    mix_rows = queries.source_mix(lossy_spark, sample_dir).collect()
    deviation_by_source = Counter()
    for row in mix_rows:
        deviation_by_source[row.source] += (
            row.taken - row.target * row.size / row.source_size
        )
    assert (
        max(map(abs, deviation_by_source.values()))
        <= max(row.size for row in mix_rows) / 2 + 1
    )


def test_token_counts_match_tokenizers_library(spark, sample_dir, rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = [(doc_id, len(tokenizer.encode(text))) for doc_id, text in rows]
    assert_rows_equal(
        queries.token_digests(spark, sample_dir).select("doc_id", "n_tokens"), expected
    )


def test_crf_tagger_and_patterns_flag_the_same_documents(lossy_spark, sample_dir):
    actual = queries.secret_spans(lossy_spark, sample_dir).collect()
    assert {("crf:" in row.spans, any(row[1:4])) for row in actual} == {
        (True, True),
        (False, False),
    }


def test_cli_writes_full_corpus_to_shards(lossy_spark, sample_dir, rows, tmp_path):
    main(["shuffled_shards", sample_dir, f"{tmp_path}/placed"])
    assert lossy_spark.read.parquet(f"{tmp_path}/placed").select(
        "shard", "slot"
    ).distinct().count() == len(rows)
    assert_rows_equal(
        lossy_spark.read.parquet(f"{tmp_path}/placed-shards").select("doc_id", "text"),
        rows,
    )
