"""Fixed-step, full-batch gradient descent that takes many steps per pass over the data.

Running one Spark job per step would scan the table thousands of times. Instead, each pass aggregates enough
information to take a sequence of steps and verify that they match standard gradient descent. See `smooth` for
differentiable losses and `hinge` for the hinge loss. Any number of models can share a pass.
"""

from fitloom.operators.descent.losses import (
    CROSS_ENTROPY,
    HINGE,
    LOGISTIC,
    SQUARED_ERROR,
    Loss,
    SmoothLoss,
)
from fitloom.operators.descent.progress import UNTUNED, Descent, Progress, Tuning
from fitloom.operators.descent.training import descend, loss_curves, train

__all__ = [
    "CROSS_ENTROPY",
    "HINGE",
    "LOGISTIC",
    "SQUARED_ERROR",
    "UNTUNED",
    "Descent",
    "Loss",
    "Progress",
    "SmoothLoss",
    "Tuning",
    "descend",
    "loss_curves",
    "train",
]
