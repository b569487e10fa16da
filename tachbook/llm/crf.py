"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO span tagging.

Feature arrays have one row per feature type and one column per token. Each value is a feature index
into the weight matrix.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tachbook.llm.batches import time_major_order

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_CHAIN_TOKENS = 32
_CHAINS_PER_UPDATE = 128


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger with parameters ``weights[tag, feature]`` and ``transitions[tag, next_tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        feature_count: int,
        epochs: int = 6,
        learning_rate: float = 0.5,
        seed: int = 0,
    ) -> "Tagger":
        """Maximise the conditional likelihood of ``tags`` with AdaGrad on mini-batches of short chains."""
        feature_ids, features = np.unique(features, return_inverse=True)
        chains = np.arange(len(tags) - len(tags) % _CHAIN_TOKENS).reshape(
            -1, _CHAIN_TOKENS
        )
        tagger = cls(
            np.zeros((len(TAGS), len(feature_ids))), np.zeros((len(TAGS), len(TAGS)))
        )
        params = (tagger.weights, tagger.transitions)
        sq_sums = [np.ones_like(param) for param in params]
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            for batch in np.array_split(
                rng.permutation(chains), max(1, len(chains) // _CHAINS_PER_UPDATE)
            ):
                for param, sq_sum, grad in zip(
                    params, sq_sums, tagger.gradient(features[:, batch], tags[batch])
                ):
                    sq_sum += grad * grad
                    param -= learning_rate * grad / np.sqrt(sq_sum)
        weights = np.zeros((len(TAGS), feature_count), np.float32)
        weights[:, feature_ids] = tagger.weights
        return cls(weights, tagger.transitions)

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag at each token."""
        return np.array(
            [
                sum(weights.take(feature_ids) for feature_ids in features)
                for weights in self.weights
            ]
        )

    def gradient(
        self, features: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute gradients (expected minus observed counts) for equal-length chains using forward-backward."""
        scores = self.emissions(features).T
        exp_scores = np.exp(scores - scores.max(2, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = np.empty_like(exp_scores)
        backward = np.ones_like(exp_scores)
        forward[0] = _normalize(exp_scores[0])
        for step in range(1, len(exp_scores)):
            forward[step] = _normalize(
                forward[step - 1] @ exp_transitions * exp_scores[step]
            )
            backward[-1 - step] = _normalize(
                (backward[-step] * exp_scores[-step]) @ exp_transitions.T
            )
        d_emissions = (_normalize(forward * backward) - np.eye(len(TAGS))[tags.T]).T
        d_weights = [
            np.bincount(
                features.ravel(),
                np.tile(tag_grad.ravel(), len(features)),
                self.weights.shape[1],
            )
            for tag_grad in d_emissions
        ]
        pair_scores = (
            forward[:-1, :, :, None]
            * exp_transitions
            * (exp_scores * backward)[1:, :, None, :]
        )
        d_transitions = (pair_scores / pair_scores.sum((2, 3), keepdims=True)).sum(
            (0, 1)
        )
        np.subtract.at(d_transitions, (tags[:, :-1], tags[:, 1:]), 1)
        return np.array(d_weights), d_transitions

    def decode(self, emissions: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        """Return the most likely tags for concatenated texts, assuming an OUTSIDE token before and after each.

        A token where OUTSIDE scores highest regardless of the neighbouring tags is OUTSIDE on every optimal path.
        Such tokens split a text into short independent runs, so Viterbi stays exact and is fast on long texts.
        """
        path_scores = self.transitions[:, :, None] + self.transitions
        max_gain = (path_scores - path_scores[:, [OUTSIDE]]).max((0, 2))
        candidates = np.flatnonzero(
            (emissions[BEGIN:] + max_gain[BEGIN:, None] >= emissions[OUTSIDE]).any(0)
        )
        tags = np.full(len(is_text_start), OUTSIDE, np.int8)
        if len(candidates):
            run_starts = np.flatnonzero(
                (np.diff(candidates, prepend=-2) > 1) | is_text_start[candidates]
            )
            tags[candidates] = self._viterbi(
                emissions[:, candidates].T, np.diff(run_starts, append=len(candidates))
            )
        return tags

    def _viterbi(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        order, offsets = time_major_order(lengths)
        steps = [slice(start, end) for start, end in pairwise(offsets)]
        best_scores = emissions[order].astype(float)
        best_scores[steps[0]] += self.transitions[OUTSIDE]
        for prev_step, step in pairwise(steps):
            best_scores[step] += (
                best_scores[prev_step][: step.stop - step.start, :, None]
                + self.transitions
            ).max(1)
        tags = np.empty(len(order), np.int8)
        next_tags = np.full(len(lengths), OUTSIDE)
        for step in reversed(steps):
            active_tags = next_tags[: step.stop - step.start]
            tags[order[step]] = active_tags[:] = (
                best_scores[step] + self.transitions.T[active_tags]
            ).argmax(1)
        return tags


def tags_to_spans(
    tags: np.ndarray, is_text_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last token index of each span. An INSIDE tag with no open span starts a new one."""
    in_span = tags != OUTSIDE
    is_continuation = (tags == INSIDE) & np.roll(in_span, 1) & ~is_text_start
    return np.flatnonzero(in_span & ~is_continuation), np.flatnonzero(
        in_span & ~np.roll(is_continuation, -1)
    )


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(-1, keepdims=True)
