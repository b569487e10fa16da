"""What every operator does with nulls, repeated rows, empty tables and columns named like its own."""

import pytest
from pyspark.sql.functions import col, lit

from tachbook.llm import (
    bpe,
    fingerprints,
    licenses,
    lm_scoring,
    mixing,
    quality,
    quotations,
    secret_scan,
)
from tachbook.llm.queries import cycling_weights
from tachbook.llm.sharding import shuffle_into_shards
from tachbook.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tachbook.scaling.skew import HOT_KEY_ROWS_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    get_tokenizer_path,
)
from tests.support import LARGE_INPUT_SETTINGS, settings

ROWS = [
    *with_doc_ids(EDGE_CASE_TEXTS),
    *[(50, generate_text(1, 80), None)] * 3,
    (None, generate_text(2, 80)),
    (None, None, None),
]
# Output and intermediate column names used by the operators, plus two that need quoting.
CONFLICTING_COLUMNS = """
    _bucket _draw _identity _layout _number _plan _record _result _salt _slot _step _value arc block bucket copies copy
    count decoded depth digest draw fingerprint found held_out id IDS kept key level licenses message n_tokens
    n_words node packed_ids part passage phrases pool position role root row score secrets sent Shard size slot
    start target token word a.b odd`name
""".split()

# Each operator and its expected output row count for ROWS.
OPERATORS = {
    "mix": (lambda docs: mixing.mix_sources(docs, cycling_weights), len(ROWS)),
    "shard": (lambda docs: shuffle_into_shards(docs, 4), len(ROWS)),
    "fingerprint": (
        lambda docs: fingerprints.with_phrases(fingerprints.with_fingerprint(docs)),
        len(ROWS),
    ),
    "encode": (
        lambda docs: bpe.encode(docs, get_tokenizer_path("word_bpe_49k.json")),
        len(ROWS),
    ),
    "round trip": (
        lambda docs: bpe.round_trip(docs, get_tokenizer_path("word_bpe_49k.json")),
        len(ROWS),
    ),
    "score": (
        lambda docs: lm_scoring.score_documents(docs, col("doc_id") < 4).drop("score"),
        len(ROWS),
    ),
    "chat": (
        lambda docs: quotations.build_conversations(docs, ["doc_id"], role="source"),
        len(ROWS) - 2,
    ),
    "licenses": (licenses.scan_licenses, len(ROWS)),
    "quality": (
        lambda docs: quality.apply_rules(docs, measures=["n_words"]).drop(
            "rejected_by"
        ),
        len(ROWS),
    ),
    "groups": (near_duplicate_groups, len(ROWS)),
    "dedup": (drop_near_duplicates, len(ROWS) - 5),
    "secrets": (secret_scan.find_secrets, len(ROWS)),
    "mask": (secret_scan.mask_secrets, len(ROWS)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_results_are_unaffected_by_conflicting_columns(spark, name):
    operator, expected_count = OPERATORS[name]
    docs = documents(spark, ROWS)
    # Shard placement depends on partitioning when a row has enough duplicates to become a hot key.
    hot_key_settings = {HOT_KEY_ROWS_SETTING: "100"} if name == "shard" else {}
    baseline_df = operator(docs)
    expected = sorted(map(repr, map(tuple, baseline_df.collect())))
    with settings(spark, LARGE_INPUT_SETTINGS | hot_key_settings):
        result_df = operator(
            docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
        )
        actual = result_df.select(*baseline_df.columns).collect()
    assert len(expected) == expected_count
    assert sorted(map(repr, map(tuple, actual))) == expected
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name][0](documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", ["round trip", "chat", "licenses", "mask"])
def test_handles_invalid_utf8(spark, name):
    malformed_df = documents(spark, [(1, "")]).withColumn(
        "text", lit(b"caf\xe9 \xff").cast("string")
    )
    assert len(OPERATORS[name][0](malformed_df).collect()) == 1
