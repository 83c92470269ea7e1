"""The cube method of balanced sampling, with two constraints: total unit size and unit count."""

from __future__ import annotations

from itertools import product

import numpy as np

NUM_BALANCING_CONSTRAINTS = 2

_EPSILON = 1e-9


def is_fractional(probs: np.ndarray) -> np.ndarray:
    return (probs > _EPSILON) & (probs < 1 - _EPSILON)


def run_flight_phase(
    sizes: np.ndarray, probs: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, leaving at most ``NUM_BALANCING_CONSTRAINTS`` fractional.

    Each step follows a direction in the null space of the constraints, so both totals are preserved.
    It moves forward or backward until a probability reaches a bound, with odds that preserve each
    unit's expected value. The largest units are decided first, which leaves small ones for
    ``run_landing_phase``.
    """
    probs = probs.astype(float)
    undecided = np.argsort(-sizes, kind="stable")
    while (
        len(undecided := undecided[is_fractional(probs[undecided])])
        > NUM_BALANCING_CONSTRAINTS
    ):
        current_probs = probs[undecided]
        direction = _null_space_direction(sizes[undecided])
        rate_to_one = direction / (1 - current_probs)
        rate_to_zero = direction / current_probs
        forward_step = 1 / max(rate_to_one.max(), -rate_to_zero.min())
        backward_step = 1 / max(rate_to_zero.max(), -rate_to_one.min())
        step = (
            forward_step
            if rng.random() * (forward_step + backward_step) < backward_step
            else -backward_step
        )
        probs[undecided] = current_probs + step * direction
    return np.where(is_fractional(probs), probs, probs.round())


def run_landing_phase(sizes: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Round the remaining fractional probabilities, minimizing error in total size, then in count."""
    undecided = np.flatnonzero(is_fractional(probs))

    def imbalance(outcome: tuple[float, ...]) -> tuple[float, float]:
        delta = outcome - probs[undecided]
        return round(abs(delta @ sizes[undecided]), 6), abs(delta.sum())

    rounded = probs.copy()
    rounded[undecided] = min(product((0.0, 1.0), repeat=len(undecided)), key=imbalance)
    return rounded


def _null_space_direction(sizes: np.ndarray) -> np.ndarray:
    """Project the first unit's basis vector onto the null space, or the last's if that gives zero."""
    centered = sizes - sizes.sum() / len(sizes)
    sum_of_squares = max(centered @ centered, _EPSILON)
    pivot = (
        0 if 1 - 1 / len(sizes) - centered[0] ** 2 / sum_of_squares > _EPSILON else -1
    )
    direction = centered * (-centered[pivot] / sum_of_squares) - 1 / len(sizes)
    direction[pivot] += 1
    return direction
