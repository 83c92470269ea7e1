"""A linear-chain conditional random field (CRF) with binary labels, 0 and 1."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_GRADIENT_TOLERANCE = 1e-3
_MIN_STEP_SIZE = 1e-12


@dataclass(frozen=True)
class LinearChainCrf:
    """Scores a label sequence as the sum of its emission and transition scores.

    Attributes:
        weights: The emission score is ``weights @ features`` for label 1 and zero for label 0.
        transitions: Transition scores for 0 to 0, 0 to 1, 1 to 0 and 1 to 1.
    """

    weights: tuple[float, ...]
    transitions: tuple[float, float, float, float]

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the most likely labels for one sequence using Viterbi. Ties go to label 0."""
        trans_00, trans_01, trans_10, trans_11 = map(float, self.transitions)
        emissions = (features @ self.weights).tolist()
        if not emissions:
            return []
        best_0 = 0.0
        best_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            scores_0 = (best_0 + trans_00, best_1 + trans_10)
            scores_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append((scores_0[1] > scores_0[0], scores_1[1] > scores_1[0]))
            best_0 = max(scores_0)
            best_1 = max(scores_1) + emission
        labels = [best_1 > best_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, prior_precision: float = 1.0
    ) -> LinearChainCrf:
        """Fit a new model by maximum conditional likelihood, with a Gaussian prior around this one.

        Args:
            features: Equal-length sequences, with shape (sequence, item, feature).
            labels: Their labels, with shape (sequence, item).
            prior_precision: Precision of the prior, i.e. the L2 regularization strength.
        """
        prior_mean = np.array([*self.weights, *self.transitions])
        labels = labels.astype(int)
        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        observed = np.concatenate(
            [np.einsum("si,sif->f", labels, features), transition_counts]
        )

        def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = _forward_backward(features, parameters)
            delta = parameters - prior_mean
            value = (
                log_partition
                - parameters @ observed
                + prior_precision * (delta @ delta) / 2
            )
            return value, expected - observed + prior_precision * delta

        best_params = _minimize_bfgs(loss, prior_mean).tolist()
        return LinearChainCrf(tuple(best_params[:-4]), tuple(best_params[-4:]))


def _forward_backward(
    features: np.ndarray, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the summed log partition functions and the expected feature and transition counts."""
    transitions = parameters[-4:].reshape(2, 2)
    emissions = (features @ parameters[:-4])[..., None] * [0, 1]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    length = emissions.shape[1]
    for t in range(1, length):
        forward[:, t] += np.logaddexp.reduce(
            forward[:, t - 1, :, None] + transitions, 1
        )
    for t in range(length - 1, 0, -1):
        suffix_scores = emissions[:, t] + backward[:, t]
        backward[:, t - 1] = np.logaddexp.reduce(
            transitions + suffix_scores[:, None, :], 2
        )
    log_partitions = np.logaddexp.reduce(forward[:, -1], 1)
    forward -= log_partitions[:, None, None]
    positive_marginals = np.exp(forward + backward)[..., 1]
    pairwise_marginals = np.exp(
        forward[:, :-1, :, None] + transitions + (emissions + backward)[:, 1:, None, :]
    )
    expected = [
        np.einsum("si,sif->f", positive_marginals, features),
        pairwise_marginals.sum((0, 1)).ravel(),
    ]
    return log_partitions.sum(), np.concatenate(expected)


def _minimize_bfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex ``loss`` returning (value, gradient), by BFGS with backtracking."""
    identity = np.eye(len(point))
    inverse_hessian = identity
    value, gradient = loss(point)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < _GRADIENT_TOLERANCE:
            break
        step = -inverse_hessian @ gradient
        while (trial := loss(point + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 4
            if step @ step < _MIN_STEP_SIZE:
                return point
        gradient_delta = trial[1] - gradient
        projection = identity - np.outer(step, gradient_delta) / (step @ gradient_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T
        inverse_hessian += np.outer(step, step) / (step @ gradient_delta)
        point, (value, gradient) = point + step, trial
    return point
