"""Per-row loss functions for binary classification.

Each takes a score and a 0/1 label and returns the loss and its residual (the derivative of the loss with respect
to the score). Any function with this signature can be passed to `diagnostics.loss_and_gradient`.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, log, log1p

from fitloom.functions.scores import sigmoid

RowLoss = Callable[[Column, Column], tuple[Column, Column]]

# Added to probabilities to avoid log(0), keeping the loss finite for confidently wrong predictions.
LOG_EPSILON = 1e-12


def cross_entropy(score: Column, label: Column) -> tuple[Column, Column]:
    """Return the binary cross-entropy loss and its residual."""
    p = sigmoid(score)
    return (
        -label * log(p + LOG_EPSILON) - (1 - label) * log(1 - p + LOG_EPSILON),
        p - label,
    )


def squared_error(score: Column, label: Column) -> tuple[Column, Column]:
    """Return the squared error between the predicted probability and the label, and its residual."""
    p = sigmoid(score)
    error = p - label
    return error * error, 2 * error * p * (1 - p)


def hinge(score: Column, label: Column) -> tuple[Column, Column]:
    """Return the hinge loss, max(0, 1 - margin), and its residual. The residual is zero at a margin of exactly 1."""
    sign = 2.0 * label - 1
    margin_violation = 1 - sign * score
    active = (margin_violation > 0).cast("double")
    return active * margin_violation, -sign * active


def logistic(score: Column, label: Column) -> tuple[Column, Column]:
    """Return the logistic loss, ln(1 + exp(-margin)), computed without overflow, and its residual."""
    sign = 2.0 * label - 1
    margin = sign * score
    abs_margin = F.abs(margin)
    return (abs_margin - margin) / 2 + log1p(exp(-abs_margin)), -sign / (
        1 + exp(margin)
    )
