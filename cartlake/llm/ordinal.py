"""Cumulative-link ordinal regression on sparse features.

Based on McCullagh, "Regression Models for Ordinal Data", 1980. An example's score is the sum of its feature
weights, and the probability that its grade exceeds k is ``sigmoid(score - thresholds[k])``.
All thresholds share the same weights, so the probabilities are always consistent with the order of the grades.
"""

from typing import NamedTuple

import numpy as np

from cartlake.llm.adam import minimise


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Examples(NamedTuple):
    """Sparse training data in which feature ``features[i]`` occurs in example ``rows[i]``.

    Each example has a zero-based label (``ranks``) and a frequency weight (``copies``).
    """

    rows: np.ndarray
    features: np.ndarray
    ranks: np.ndarray
    copies: np.ndarray


class OrdinalModel(NamedTuple):
    """Per-feature weights and increasing thresholds between consecutive ranks."""

    weights: np.ndarray
    thresholds: np.ndarray

    def scores(
        self, rows: np.ndarray, features: np.ndarray, num_examples: int
    ) -> np.ndarray:
        return np.bincount(rows, self.weights[features], num_examples)

    def chances_above(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability that each example's rank exceeds each threshold, indexed by (example, threshold)."""
        return _sigmoid(scores[:, None] - self.thresholds)

    def gradients(self, examples: Examples) -> "OrdinalModel":
        """Compute the gradient of the examples' negative log-likelihood."""
        rows, features, ranks, sample_weights = examples
        scores = self.scores(rows, features, len(ranks))
        edges = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        # A rank's probability factors into P(above its lower edge), P(below its upper edge) and an interval width term.
        prob_below = _sigmoid(edges[ranks] - scores)
        prob_above = _sigmoid(scores - edges[ranks + 1])
        width_term = (-1 / np.expm1(-np.diff(edges)) - 1)[ranks]
        grad_edges = np.bincount(
            ranks, sample_weights * (prob_below + width_term), len(edges)
        )
        grad_edges -= np.bincount(
            ranks + 1, sample_weights * (prob_above + width_term), len(edges)
        )
        grad_weights = np.bincount(
            features,
            (sample_weights * (prob_above - prob_below))[rows],
            len(self.weights),
        )
        return OrdinalModel(grad_weights, grad_edges[1:-1])


def fit_ordinal(
    examples: Examples, num_features: int, ridge: float = 0.02, steps: int = 600
) -> OrdinalModel:
    """Fit the model by L2-regularized maximum likelihood, constraining the weights to be non-negative.

    The thresholds are parameterized as the first threshold and the logs of the increments, which keeps them ordered.
    """
    weights = np.zeros(num_features)
    threshold_params = np.zeros(examples.ranks.max(initial=0))

    def build_model() -> OrdinalModel:
        np.maximum(weights, 0, out=weights)
        return OrdinalModel(
            weights,
            np.cumsum(
                np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
            ),
        )

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        grad_weights, grad_thresholds = build_model().gradients(examples)
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1]
        grad_threshold_params[1:] *= np.exp(threshold_params[1:])
        return grad_weights + ridge * weights, grad_threshold_params

    if len(threshold_params):
        minimise([weights, threshold_params], compute_gradients, steps, rate=0.1)
    return build_model()
