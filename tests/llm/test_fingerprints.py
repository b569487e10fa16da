"""Test parsing against a reference implementation, local consistency, and sketch similarity estimates."""

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tachbook.llm import fingerprints
from tachbook.llm.fingerprints import (
    estimate_jaccard_similarity,
    with_fingerprint,
    with_phrases,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_doc_ids, generate_text


def reference_first_level_spans(data: bytes) -> list[tuple[int, int]]:
    """Compute the byte spans of level-1 phrases without vectorization."""
    runs = [(byte, len(list(run))) for byte, run in groupby(data)]
    starts = np.cumsum([0, *(length for _, length in runs)]).tolist()
    labels = [
        (byte + (length - 1) * int(fingerprints._RUN)) % 2**64 for byte, length in runs
    ]
    for _ in range(4):
        bits = [
            0,
            *(((a ^ b) & -(a ^ b)).bit_length() - 1 for a, b in pairwise(labels)),
        ]
        labels = [2 * bit + (label >> bit & 1) for bit, label in zip(bits, labels)]
    assert all(a != b for a, b in pairwise(labels)) and max(labels) < 6
    local_maxima = [
        i
        for i in range(2, len(labels) - 1)
        if labels[i - 1] < labels[i] > labels[i + 1]
    ]
    return list(pairwise(starts[i] for i in (0, *local_maxima, len(labels))))


def phrases(*texts: str, shortest: int = 1) -> list[list[dict]]:
    return fingerprints._extract_phrases(pa.array(texts), shortest).to_pylist()


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab é\U0001f6e9", max_size=60), min_size=1, max_size=5))
def test_parsing_matches_reference_and_is_independent_of_batching(texts):
    batched = fingerprints._compute_fingerprints(pa.array(texts), 10).to_pylist()
    assert batched == [
        fingerprints._compute_fingerprints(pa.array([text]), 10)[0].as_py()
        for text in texts
    ]
    assert len(set(batched)) == len(set(texts))
    for text, actual in zip(texts, phrases(*texts)):
        assert [actual] == phrases(text)
        spans = [
            (phrase["start"], phrase["end"])
            for phrase in actual
            if phrase["level"] == 1
        ]
        assert spans == (reference_first_level_spans(text.encode()) if text else [])


@pytest.mark.parametrize("offset", [1, 2, 3, 17, 1000])
def test_interior_phrases_are_shift_invariant(offset):
    passage = generate_text(0, 2000)
    prefix = generate_text(offset, 400).encode("ascii", "ignore").decode()[:offset]
    standalone, embedded = phrases(passage, prefix + passage + generate_text(1, 50))
    shifted = {
        (p["level"], p["start"] - offset, p["end"] - offset, p["name"])
        for p in embedded
    }
    interior = [
        p
        for p in standalone
        if min(p["start"], len(passage.encode()) - p["end"]) > 8 * 3 ** p["level"]
    ]
    assert max(phrase["level"] for phrase in interior) >= 5
    assert {tuple(phrase.values()) for phrase in interior} <= shifted


def test_similarity_estimate_approximates_exact_jaccard(spark):
    text = generate_text(0, 1500)
    variants = [
        text[:pos] + generate_text(pos + 1, 1500)[pos:]
        for pos in range(0, len(text), 400)
    ] + [text]
    docs = spark.createDataFrame(
        [(variant, text) for variant in variants], "text string, first string"
    )
    pairs_df = with_phrases(
        with_fingerprint(with_fingerprint(docs), "first", "of_first")
    )
    rows = pairs_df.select(
        "phrases.name", estimate_jaccard_similarity("fingerprint", "of_first")
    ).collect()
    original_names = set(rows[-1][0])
    errors = [
        estimate - len(original_names & set(names)) / len(original_names | set(names))
        for names, estimate in rows
    ]
    assert np.abs(errors).max() < 0.2 and abs(np.mean(errors)) < 0.08
    assert rows[0][1] < 0.05 and rows[-1][1] == 1


def test_fingerprint_treats_null_as_empty_and_detects_last_byte_change(spark):
    long_text = generate_text(0, 200_000)
    texts = [*EDGE_CASE_TEXTS, long_text + "a", long_text + "b"]
    actual = [
        row.fingerprint
        for row in with_fingerprint(documents(spark, with_doc_ids(texts)))
        .sort("doc_id")
        .collect()
    ]
    assert actual[0] == actual[1] == bytes(136)
    assert len(set(map(bytes, actual))) == len(texts) - 1
