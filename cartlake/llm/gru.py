"""A bidirectional GRU that predicts class probabilities for every byte in a window.

Based on Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder", 2014. Computation is vectorised
across windows and both directions, so each time step takes only a few array operations. Token arrays have shape
(position, window).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cartlake.llm.adam import minimise

# Token for positions past the end of a text. Its update gate is saturated, so the hidden state is left unchanged.
PADDING = 256
_RESET, _UPDATE, _CANDIDATE = range(3)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _bidirectional_indices(tokens: np.ndarray) -> np.ndarray:
    """Return lookup indices into ``ByteGru.inputs``, with shape (step, direction, window)."""
    return np.stack([tokens, tokens[::-1] + PADDING + 1], axis=1).astype(np.intp)


class ByteGru(NamedTuple):
    """Weights of a byte-level bidirectional GRU.

    Attributes:
        inputs: Input-to-hidden weights, with shape (gate, direction * token, unit).
        recurrent: Hidden-to-hidden weights, with shape (gate, direction, unit, unit).
        outputs: Hidden-to-output weights, with shape (direction, class, unit).
        bias: Output bias, with shape (class, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, units: int, rng: np.random.Generator
    ) -> "ByteGru":
        shapes = (
            (3, 2 * (PADDING + 1), units),
            (3, 2, units, units),
            (2, n_classes, units),
            (n_classes, 1),
        )
        network = cls(
            *(
                rng.normal(0, 0.4 / units**0.5, shape).astype(np.float32)
                for shape in shapes
            )
        )
        # Bias the update gates so that initial memory timescales range from one byte to a few dozen.
        network.inputs[_UPDATE] += np.linspace(-1, 1.7, units, dtype=np.float32)
        network.inputs[_UPDATE, PADDING :: PADDING + 1] = 1e4
        return network

    def _steps(
        self, indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the hidden state, the three gate activations and the candidate's recurrent term at each time step."""
        state = np.zeros((*indices.shape[1:], self.inputs.shape[2]), self.inputs.dtype)
        for step_indices in indices:
            gates = self.inputs.take(step_indices, axis=1)
            hidden_proj = state @ self.recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            # Compute sigmoid(2x) as 0.5 * tanh(x) + 0.5 for speed.
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= gates[_UPDATE]
            state += candidate
            yield state, gates, hidden_proj[_CANDIDATE]

    def _combine(self, logits: np.ndarray) -> np.ndarray:
        return _softmax(logits[:, 0] + logits[::-1, 1] + self.bias)

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (position, class, window)."""
        return self._combine(
            np.stack(
                [
                    self.outputs @ state.mT
                    for state, _, _ in self._steps(_bidirectional_indices(tokens))
                ]
            )
        )

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute gradients of the mean cross-entropy over non-padding positions by backpropagation through time."""
        indices = _bidirectional_indices(tokens)
        states, gates, candidate_projs = map(np.stack, zip(*self._steps(indices)))
        d_logits = self._combine(self.outputs @ states.mT)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        valid_mask = tokens != PADDING
        d_logits *= valid_mask[:, None] / valid_mask.sum()
        d_step_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_output_states = d_step_logits.mT @ self.outputs

        d_inputs = np.empty_like(gates)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(indices))):
            reset, update, candidate = gates[step]
            prev_state = states[step - 1] if step else np.zeros_like(d_state)
            d_state += d_output_states[step]
            d_gates = d_inputs[step]
            d_gates[_CANDIDATE] = d_state * (1 - update) * (1 - candidate * candidate)
            d_gates[_UPDATE] = (
                d_state * (prev_state - candidate) * 2 * update * (1 - update)
            )
            d_gates[_RESET] = (
                d_gates[_CANDIDATE] * candidate_projs[step] * 2 * reset * (1 - reset)
            )
            d_hidden_proj = d_gates.copy()
            d_hidden_proj[_CANDIDATE] *= reset
            d_recurrent += prev_state.mT @ d_hidden_proj
            d_state = d_state * update + (d_hidden_proj @ self.recurrent.mT).sum(axis=0)

        _, n_embeddings, units = self.inputs.shape
        flat_indices = (indices[..., None] * units + np.arange(units)).ravel()
        d_embeddings = [
            np.bincount(flat_indices, d_inputs[:, gate].ravel(), n_embeddings * units)
            for gate in range(3)
        ]
        return ByteGru(
            np.reshape(d_embeddings, self.inputs.shape),
            d_recurrent,
            (d_step_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )


def train_network(
    tokens: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    seed: int,
    batch_size: int = 96,
) -> ByteGru:
    """Train a network using each window's label as the target at all of its positions. Labels are zero-based."""
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(labels.max() + 1, units, rng)

    def compute_gradients() -> ByteGru:
        batch = rng.integers(len(labels), size=batch_size)
        return network.gradients(tokens[:, batch], labels[batch])

    minimise(network, compute_gradients, steps, rate=0.03)
    return network
