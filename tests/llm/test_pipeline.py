"""Test the pipeline stages on a corpus with low-quality documents, duplicates and a fake credential."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tachbook.llm import queries
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    stored,
    get_tokenizer_path,
)

CLEAN_DOCS = [
    (i, generate_text(i, 100), "web" if i < 40 else "books") for i in range(60)
]
DOC_WITH_SECRET = (60, f"{generate_text(60, 97)} password = made-up-123", "books")
DUPLICATE_DOCS = [
    (100 + i, CLEAN_DOCS[0][1].replace(" ", " " * (1 + i % 2)), "books")
    for i in range(30)
]
LOW_QUALITY_DOCS = [
    (200 + i, text, None)
    for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(99, 100).upper()])
]
ROWS = [*CLEAN_DOCS, DOC_WITH_SECRET, *DUPLICATE_DOCS, *LOW_QUALITY_DOCS]


def test_each_stage_produces_expected_output(spark, tmp_path):
    data_dir = stored(tmp_path, ROWS)
    docs = queries.read_documents(spark, data_dir)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENTS.names
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        stage_outputs.append(docs.sort("doc_id").collect())
    filtered, deduplicated, masked, mixed, encoded = stage_outputs

    assert [row.doc_id for row in filtered] == [
        row[0] for row in (*CLEAN_DOCS, DOC_WITH_SECRET, *DUPLICATE_DOCS)
    ]
    assert deduplicated == filtered[:61]
    assert masked[:60] == deduplicated[:60]
    assert masked[60].text.endswith(" password = <SECRET>") and masked[
        60
    ].n_chars == len(masked[60].text)
    assert Counter(row.source for row in mixed) == {"books": 20, "web": 41} and set(
        mixed
    ) <= set(masked)
    reference = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    for input_row, encoded_row in zip(mixed, encoded, strict=True):
        assert (
            np.frombuffer(encoded_row.packed_ids, "<u4").tolist()
            == reference.encode(input_row.text).ids
        )


def test_pipeline_is_deterministic_under_shuffle_output_loss(spark, request, tmp_path):
    data_dir = stored(tmp_path, ROWS)
    expected = sorted(corpus_pipeline.run(spark, data_dir).collect())
    assert (
        sorted(
            corpus_pipeline.run(
                request.getfixturevalue("lossy_spark"), data_dir
            ).collect()
        )
        == expected
    )
    assert len(expected) == 61


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input_and_preserves_extra_columns(
    spark, name, stage
):
    rows = [
        *with_doc_ids(EDGE_CASE_TEXTS),
        *[(None, generate_text(1, 80), None)] * 3,
        (7, generate_text(2, 30_000)),
    ]
    extra_columns = dict.fromkeys(
        ["row", "kept", "copies", "copy", "target", "secrets", "n_tokens"], lit("mine")
    )
    docs = documents(spark, rows).withColumns(
        extra_columns | {"lang": lit(None).cast("string")}
    )
    result_df = stage(spark, docs, "unused")
    actual = result_df.collect()
    assert actual and stage(spark, docs.limit(0), "unused").collect() == []
    if name != "bpe":
        assert result_df.dtypes == docs.dtypes
        assert {row[column] for row in actual for column in extra_columns} == {"mine"}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(tmp_path, [])).collect() == []
