"""Test the GRU against numerical gradients and a reference forward pass, and scores against exact counts."""

import math
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col

from tachbook.llm import gru, queries
from tachbook.llm.lm_scoring import TrainingConfig, score_documents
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

SHAPE = gru.NetworkShape(hidden=3, classes=2, class_size=3)
TEXTS = [*EDGE_CASE_TEXTS * 2, *(generate_text(seed, 40) for seed in range(60))]


@pytest.fixture
def network():
    return gru.Network(
        SHAPE, np.random.default_rng(0).normal(size=sum(map(math.prod, SHAPE.arrays())))
    )


def reference_log_likelihoods(network: gru.Network, sequence: list[int]) -> list[float]:
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, log_likelihoods = np.zeros(SHAPE.hidden), []
    for prev_symbol, symbol in zip([gru.END, *sequence], sequence):
        input_proj = (
            network.from_input @ network.embedding[prev_symbol]
            + network.gate_bias[:, 0]
        ).reshape(3, -1)
        hidden_proj = (network.from_state @ state).reshape(3, -1)
        reset_gate, update_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, SHAPE.class_size)
        layers = (network.to_class, network.to_member[class_id])
        class_log_probs, member_log_probs = (
            log_softmax(layer @ [*state, 1]) for layer in layers
        )
        log_likelihoods.append(class_log_probs[class_id] + member_log_probs[member_id])
    return log_likelihoods


@pytest.mark.parametrize("window", [1, 7, 1000])
def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, window
):
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, SHAPE.symbols, length), gru.END]
        for length in (3, 0, 40, 3, 11)
    ]
    with patch.object(gru, "_SCORED_AT_ONCE", window):
        actual = network.log_likelihoods(
            np.concatenate(sequences), np.array(list(map(len, sequences)))
        )
    assert actual == pytest.approx(
        [
            value
            for seq in sequences
            for value in reference_log_likelihoods(network, seq)
        ]
    )


def test_gradient_matches_finite_differences(network):
    streams = np.array([[3, 1, gru.END, 5, 2, gru.END], [4, 4, 1, 2, 5, gru.END]])
    actual, _ = network.gradient(
        np.roll(streams, 1, axis=1).T, streams.T, np.zeros((SHAPE.hidden, 2))
    )

    def loss(weights):
        return (
            -gru.Network(SHAPE, weights)
            .log_likelihoods(streams.ravel(), np.array([3, 3, 6]))
            .mean()
        )

    perturbations = 1e-6 * np.eye(len(network.weights))
    expected = [
        (loss(network.weights + delta) - loss(network.weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert actual == pytest.approx(expected, abs=1e-7)


def reference_unigram_scores(rows: list[tuple], is_held_out) -> list[tuple]:
    tokens_by_doc = {
        doc_id: [*split_words(ascii_lower(text)), None] for doc_id, text in rows
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]


def test_counts_and_base_scores_are_exact(spark, tmp_path):
    scores = queries.language_model_scores(
        spark, stored(tmp_path, with_doc_ids(TEXTS))
    ).collect()
    expected = reference_unigram_scores(
        with_doc_ids(TEXTS), lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    assert_rows_equal([row[:-1] for row in scores], expected)
    assert all(-math.inf < row.score < 0 for row in scores)


@pytest.mark.parametrize(
    ("listed_words", "held_out_below"), [(0, 30), (50, 30), (50, 1000)]
)
def test_base_scores_are_exact_with_vocabulary_join_or_empty_training_set(
    spark, listed_words, held_out_below
):
    docs = documents(spark, with_doc_ids(TEXTS))
    held_out = col("doc_id") < held_out_below
    with settings(spark, LARGE_INPUT_SETTINGS):
        scores = score_documents(
            docs, held_out, training=TrainingConfig(phases=1), listed_words=listed_words
        )
        assert_rows_equal(
            scores.drop("score"),
            reference_unigram_scores(
                with_doc_ids(TEXTS), lambda doc_id: doc_id < held_out_below
            ),
        )


def test_untrained_network_matches_smoothed_unigram_scores(spark):
    untrained_config = TrainingConfig(
        gru.NetworkShape(4, 4, 4), endings=1, phases=1, learning_rate=0
    )
    scores = score_documents(
        documents(spark, with_doc_ids(TEXTS)),
        col("doc_id") % 3 == 0,
        training=untrained_config,
    )
    assert all(
        row.score == pytest.approx(row.base_score, rel=1e-5) for row in scores.collect()
    )


def test_held_out_text_scores_above_unigram_baseline_and_mixed_language_text_below(
    spark,
):
    languages = (["ba", "di", "fo"], ["que", "sü", "tel"])
    texts = [generate_text(seed, 150, languages[seed % 2]) for seed in range(400)]
    mixed_text = " ".join(
        word for pair in zip(texts[0].split(), texts[1].split()) for word in pair
    )
    scores = score_documents(
        documents(spark, [*with_doc_ids(texts), (-1, mixed_text)]), col("doc_id") < 40
    )
    gains = dict(
        scores.filter("held_out")
        .selectExpr("doc_id", "(score - base_score) / n_tokens")
        .collect()
    )
    assert gains.pop(-1) < -0.3
    assert min(gains.values()) > 0.8 * math.log10(2)
