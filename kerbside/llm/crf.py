"""A linear-chain conditional random field, vectorised over a batch of sequences.

All sequences are concatenated into one array with a row per item, and ``offsets`` marks where each
sequence starts. Each recurrence advances all sequences by one position per NumPy call.
"""

from dataclasses import dataclass

import numpy as np

UNLABELLED = -1

_EXCLUDED_SCORE = -1e4


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF that scores a label sequence as the sum of its emission and transition scores.

    Attributes:
        emission: Weight matrix indexed by (feature, label).
        transition: Weight matrix indexed by (label, next label).
    """

    emission: np.ndarray
    transition: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using the Viterbi algorithm."""
        best_scores = features @ self.emission
        backpointers = np.zeros(best_scores.shape, np.int8)
        steps = _steps(offsets)
        for rows in steps:
            path_scores = best_scores[rows - 1, :, None] + self.transition
            backpointers[rows] = path_scores.argmax(axis=1)
            best_scores[rows] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for rows in reversed(steps):
            labels[rows - 1] = backpointers[rows, labels[rows]]
        return labels

    def fitted(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        iterations: int = 40,
        prior_strength: float = 1.0,
    ) -> "LinearChainCrf":
        """Return a model fitted to the labels, using the current weights as the prior.

        Any label may be ``UNLABELLED``. AdaGrad maximises the likelihood of the known labels,
        marginalising over the rest.
        """
        prior = np.vstack([self.emission, self.transition])
        weights = prior.copy()
        sum_squared_grads = np.ones_like(prior)
        model = self
        for _ in range(iterations):
            grad = model.gradient(features, offsets, labels) - prior_strength * (
                weights - prior
            )
            sum_squared_grads += grad**2
            weights = weights + 0.5 * grad / np.sqrt(sum_squared_grads)
            model = LinearChainCrf(*np.split(weights, [len(self.emission)]))
        return model

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the log-likelihood of the known labels.

        The ``emission`` gradient is stacked on top of the ``transition`` gradient.
        """
        scores = features @ self.emission
        steps = _steps(offsets)
        observed = labels[:, None]
        excluded = (observed != UNLABELLED) & (
            observed != np.arange(len(self.transition))
        )
        clamped, clamped_pairs = self._marginals(
            scores + _EXCLUDED_SCORE * excluded, steps
        )
        unclamped, unclamped_pairs = self._marginals(scores, steps)
        return np.vstack(
            [features.T @ (clamped - unclamped), clamped_pairs - unclamped_pairs]
        )

    def _marginals(
        self, scores: np.ndarray, steps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-item label marginals and expected transition counts by forward-backward."""
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for rows in steps:
            path_scores = forward[rows - 1, :, None] + self.transition
            forward[rows] += np.logaddexp.reduce(path_scores, axis=1)
        pair_counts = np.zeros_like(self.transition)
        for rows in reversed(steps):
            suffix_scores = (
                self.transition + (scores[rows] + backward[rows])[:, None, :]
            )
            backward[rows - 1] = np.logaddexp.reduce(suffix_scores, axis=2)
            pair_counts += _softmax(
                forward[rows - 1, :, None] + suffix_scores, (1, 2)
            ).sum(axis=0)
        return _softmax(forward + backward, (1,)), pair_counts


def _steps(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the row indices at each time step, starting from each sequence's second item."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    starts = offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    return [starts[:count] + step for step, count in enumerate(active_counts, 1)]


def _softmax(scores: np.ndarray, axes: tuple[int, ...]) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=axes, keepdims=True))
    return exp_scores / exp_scores.sum(axis=axes, keepdims=True)
