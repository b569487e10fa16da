"""A gated recurrent unit (GRU) network over a fixed symbol vocabulary (Cho et al., 2014).

The output is a class-factored softmax (Goodman, 2001): one softmax predicts the class and a second predicts
the symbol within it, so a prediction costs twice the square root of the vocabulary size. Hidden states are
stored with one column per sequence, which keeps each gate contiguous in memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tachbook.llm.batches import lengths_to_offsets, time_major_order

# End-of-sequence symbol. As an input, it starts the next sequence from a zero hidden state.
END = 0

_SCORED_AT_ONCE = 8192


@dataclass(frozen=True)
class NetworkShape:
    hidden: int = 16
    classes: int = 48
    class_size: int = 48

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    def arrays(self) -> list[tuple[int, ...]]:
        """Return the shapes of the weight arrays. The last column of each output layer is its bias."""
        gate_dim = 3 * self.hidden
        return [
            (self.symbols, self.hidden),
            (gate_dim, self.hidden),
            (gate_dim, self.hidden),
            (gate_dim, 1),
            (self.classes, self.hidden + 1),
            (self.classes, self.class_size, self.hidden + 1),
        ]


class Network:
    """GRU parameters, or their gradients, exposed as named views into a flat ``weights`` vector."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape, self.weights = shape, weights
        offsets = lengths_to_offsets([math.prod(dims) for dims in shape.arrays()])
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.gate_bias,
            self.to_class,
            self.to_member,
        ) = (
            weights[start:end].reshape(dims)
            for (start, end), dims in zip(pairwise(offsets), shape.arrays())
        )

    @classmethod
    def untrained(
        cls, shape: NetworkShape, frequencies: np.ndarray, seed: int
    ) -> "Network":
        """Initialise a network that predicts the unigram distribution regardless of context."""
        rng = np.random.default_rng(seed)
        network = cls(shape, np.zeros(sum(map(math.prod, shape.arrays())), np.float32))
        network.embedding[:] = rng.normal(0, 0.3, network.embedding.shape)
        for matrix in (network.from_input, network.from_state):
            matrix[:] = rng.normal(0, shape.hidden**-0.5, matrix.shape)
        # Spread the update gate biases so that units start with different memory timescales.
        network.gate_bias[shape.hidden : 2 * shape.hidden, 0] = np.linspace(
            -1, 3, shape.hidden
        )
        freq_by_class = frequencies.reshape(shape.classes, shape.class_size)
        network.to_class[:, -1] = np.log(freq_by_class.sum(1) / freq_by_class.sum())
        network.to_member[:, :, -1] = np.log(
            freq_by_class / freq_by_class.sum(1, keepdims=True)
        )
        return network

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol given the preceding symbols in its sequence.

        ``symbols`` holds the concatenated sequences. Hidden states carry over between windows.
        """
        order, offsets = time_major_order(lengths)
        inputs = np.roll(symbols, 1)[order]
        state = np.zeros((self.shape.hidden, len(lengths)), self.weights.dtype)
        result = np.empty(len(symbols))
        for window in _iter_step_windows(offsets):
            first, last = window[0], window[-1]
            input_proj = (
                self.from_input @ self.embedding.take(inputs[first:last], axis=0).T
                + self.gate_bias
            )
            states = np.empty((last - first, self.shape.hidden), state.dtype)
            for start, end in pairwise(offset - first for offset in window):
                state, *_ = self._step(
                    input_proj[:, start:end], state[:, : end - start]
                )
                states[start:end] = state.T
            indices = order[first:last]
            result[indices] = _Prediction(
                self, states, symbols[indices]
            ).log_probabilities()
        return result

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss over one (steps, streams) window, and the final hidden state."""
        hidden, (n_steps, n_streams) = self.shape.hidden, inputs.shape
        embedded = self.embedding.take(inputs, axis=0)
        state_mask = (inputs != END).astype(state.dtype)
        states = np.empty((n_steps, n_streams, hidden), state.dtype)
        cache = []
        for step in range(n_steps):
            prev_state = state * state_mask[step]
            state, *activations = self._step(
                self.from_input @ embedded[step].T + self.gate_bias, prev_state
            )
            states[step] = state.T
            cache.append((prev_state, *activations))

        grads = Network(self.shape, np.zeros_like(self.weights))
        prediction = _Prediction(self, states.reshape(-1, hidden), targets.ravel())
        d_states = prediction.backward(grads).reshape(n_steps, n_streams, hidden)
        d_embedded = np.empty((hidden, n_steps, n_streams), state.dtype)
        d_gates = np.empty((3 * hidden, n_streams), state.dtype)
        d_state = 0
        d_reset, d_update, d_candidate = np.split(d_gates, 3)
        for step in reversed(range(n_steps)):
            prev_state, gates, recurrent_candidate, candidate = cache[step]
            reset, update = gates[:hidden], gates[hidden:]
            d_state = np.add(d_state, d_states[step].T, order="C")
            np.multiply(
                d_state * (1 - update), 1 - candidate * candidate, out=d_candidate
            )
            np.multiply(d_candidate, recurrent_candidate, out=d_reset)
            np.multiply(d_state, prev_state - candidate, out=d_update)
            d_gates[: 2 * hidden] *= gates * (1 - gates)
            grads.from_input += d_gates @ embedded[step]
            grads.gate_bias += d_gates.sum(1, keepdims=True)
            d_embedded[:, step] = self.from_input.T @ d_gates
            d_candidate *= reset
            grads.from_state += d_gates @ prev_state.T
            d_state = (d_state * update + self.from_state.T @ d_gates) * state_mask[
                step
            ]
        for unit in range(hidden):
            grads.embedding[:, unit] = np.bincount(
                inputs.ravel(), d_embedded[unit].ravel(), self.shape.symbols
            )
        return grads.weights / inputs.size, state

    def _step(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next hidden state, followed by the activations needed for backpropagation."""
        hidden = self.shape.hidden
        recurrent_proj = self.from_state @ state
        gates = (
            0.5
            * np.tanh(0.5 * (input_proj[: 2 * hidden] + recurrent_proj[: 2 * hidden]))
            + 0.5
        )
        recurrent_candidate = recurrent_proj[2 * hidden :]
        candidate = np.tanh(
            input_proj[2 * hidden :] + gates[:hidden] * recurrent_candidate
        )
        return (
            candidate + gates[hidden:] * (state - candidate),
            gates,
            recurrent_candidate,
            candidate,
        )


class Trainer:
    """Trains a network using truncated backpropagation through time and Adam (Kingma and Ba, 2015)."""

    def __init__(
        self,
        network: Network,
        learning_rate: float,
        window: int,
        updates_per_chunk: int,
    ):
        self.network = network
        self._learning_rate = learning_rate
        self._window = window
        self._updates_per_lesson = updates_per_chunk
        self._mean, self._square = np.zeros((2, len(network.weights)), np.float32)
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Train on one chunk of concatenated sequences, split into parallel streams.

        Hidden states carry over between windows, but gradients do not. The last stream is padded by wrapping around.
        """
        n_streams = math.ceil(len(symbols) / (self._window * self._updates_per_lesson))
        batch_shape = (n_streams, math.ceil(len(symbols) / n_streams))
        inputs, targets = (
            np.resize(row, batch_shape).T.copy()
            for row in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self.network.shape.hidden, n_streams), np.float32)
        for start in range(0, len(inputs), self._window):
            window = slice(start, start + self._window)
            gradient, state = self.network.gradient(
                inputs[window], targets[window], state
            )
            self._update(
                gradient / max(1.0, float(np.linalg.norm(gradient))),
                inputs[window].size,
            )

    def _update(self, gradient: np.ndarray, n_symbols: int) -> None:
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        # Epsilon is a fraction of one symbol's gradient, so a single occurrence does not cause a full-size step.
        scale = np.sqrt(self._square / (1 - 0.99**self._updates)) + 0.5 / n_symbols
        self.network.weights -= (
            self._learning_rate / (1 - 0.9**self._updates) * self._mean / scale
        )


class _Prediction:
    """The factored softmax for a batch of states. Targets are sorted by class, so each class needs one matmul."""

    def __init__(self, network: Network, states: np.ndarray, targets: np.ndarray):
        shape = network.shape
        self._network = network
        self._order = np.argsort(
            (targets // shape.class_size).astype(np.uint16), kind="stable"
        )
        classes, members = np.divmod(targets[self._order], shape.class_size)
        offsets = lengths_to_offsets(np.bincount(classes)).tolist()
        self._runs = [
            (class_id, slice(*run))
            for class_id, run in enumerate(pairwise(offsets))
            if run[0] < run[1]
        ]
        self._states = np.ones((len(targets), shape.hidden + 1), states.dtype)
        self._states[:, :-1] = states.take(self._order, axis=0)

        self._of_class = _softmax(network.to_class @ self._states.T)
        logits = np.empty((shape.class_size, len(targets)), states.dtype)
        for class_id, run in self._runs:
            np.matmul(
                network.to_member[class_id], self._states[run].T, out=logits[:, run]
            )
        self._of_member = _softmax(logits)
        columns = np.arange(len(targets))
        self._true_class = (classes, columns)
        self._true_member = (members, columns)

    def log_probabilities(self) -> np.ndarray:
        result = np.empty(len(self._order))
        result[self._order] = np.log(self._of_class[self._true_class]) + np.log(
            self._of_member[self._true_member]
        )
        return result

    def backward(self, grads: Network) -> np.ndarray:
        """Write the output layer gradients to ``grads`` and return the hidden state gradients."""
        self._of_class[self._true_class] -= 1
        self._of_member[self._true_member] -= 1
        grads.to_class[:] = self._of_class @ self._states
        d_sorted = self._of_class.T @ self._network.to_class[:, :-1]
        for class_id, run in self._runs:
            grads.to_member[class_id] = self._of_member[:, run] @ self._states[run]
            d_sorted[run] += (
                self._of_member[:, run].T @ self._network.to_member[class_id, :, :-1]
            )
        d_states = np.empty_like(d_sorted)
        d_states[self._order] = d_sorted
        return d_states


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place, clipping logits so that no probability underflows to zero."""
    logits -= logits.max(0)
    np.exp(np.maximum(logits, -60, out=logits), out=logits)
    logits *= 1 / logits.sum(0)
    return logits


def _iter_step_windows(offsets: list[int]) -> Iterator[list[int]]:
    """Yield time step offsets in windows large enough to score efficiently as one batch."""
    window = offsets[:1]
    for offset in offsets[1:]:
        window.append(offset)
        if offset - window[0] >= _SCORED_AT_ONCE or offset == offsets[-1]:
            yield window
            window = [offset]
