"""Classification losses over arrays of margins. A margin is the model score, negated for the negative class."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from fitloom.functions.losses import LOG_EPSILON

MarginFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Loss:
    """A named per-row loss function."""

    name: str
    value: MarginFn


@dataclass(frozen=True)
class SmoothLoss(Loss):
    """A differentiable loss with its negative first derivative (`pull`) and second derivative (`curvature`)."""

    pull: MarginFn
    curvature: MarginFn


def miss_probability(margins: np.ndarray) -> np.ndarray:
    """Return sigmoid(-margin), the probability assigned to the wrong class."""
    with np.errstate(over="ignore"):
        odds = np.exp(margins)
    odds += 1
    return np.reciprocal(odds, out=odds)


def softplus(values: np.ndarray) -> np.ndarray:
    """Compute ln(1 + exp(x)) without overflow."""
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))


def _sigmoid_derivative(margins: np.ndarray) -> np.ndarray:
    p_miss = miss_probability(margins)
    return p_miss * (1 - p_miss)


def _squared_error_negative_gradient(margins: np.ndarray) -> np.ndarray:
    p_miss = miss_probability(margins)
    return 2 * p_miss * p_miss * (1 - p_miss)


def _squared_error_curvature(margins: np.ndarray) -> np.ndarray:
    p_miss = miss_probability(margins)
    return 2 * p_miss * p_miss * (1 - p_miss) * (2 - 3 * p_miss)


HINGE = Loss("hinge", lambda margins: np.maximum(1 - margins, 0))
LOGISTIC = SmoothLoss(
    "logistic",
    lambda margins: softplus(-margins),
    miss_probability,
    _sigmoid_derivative,
)
CROSS_ENTROPY = SmoothLoss(
    "cross_entropy",
    lambda margins: -np.log(miss_probability(-margins) + LOG_EPSILON),
    miss_probability,
    _sigmoid_derivative,
)
SQUARED_ERROR = SmoothLoss(
    "squared_error",
    lambda margins: miss_probability(margins) ** 2,
    _squared_error_negative_gradient,
    _squared_error_curvature,
)
