"""Convert model scores to probabilities, predicted classes and margin buckets."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr, signum, when

from fitloom.functions.columns import quote

# Scores are clipped to this magnitude before exponentiation.
SCORE_CLIP = 500.0


def sigmoid(score: Column) -> Column:
    """Apply the logistic function to a score clipped to [-500, 500], preserving nulls."""
    clipped = (
        when(score > SCORE_CLIP, SCORE_CLIP)
        .when(score < -SCORE_CLIP, -SCORE_CLIP)
        .otherwise(score)
    )
    return 1.0 / (1.0 + exp(-clipped))


def threshold_class(score: Column) -> Column:
    """Predict 1 if the probability is at least 0.5, otherwise 0. A zero score maps to 1."""
    return (sigmoid(score) >= 0.5).cast("int")


def positive_class(score: Column) -> Column:
    """Predict 1 if the score is positive, otherwise 0. A zero score maps to 0."""
    return (score > 0).cast("int")


def sign_class(score: Column) -> Column:
    """Return the score's sign: -1, 0 or 1. Zero matches neither signed label, so it always counts as misclassified."""
    return signum(score).cast("int")


def margin_band(score: Column) -> Column:
    """Bucket the score from 0 to 3 by how many of the thresholds -1, 0 and 1 it exceeds."""
    return (score > -1).cast("int") + (score > 0).cast("int") + (score > 1).cast("int")


def euclidean_norm(names: Iterable[str]) -> Column:
    """Compute the row-wise L2 norm of the given columns."""
    return expr(
        f"sqrt({' + '.join(f'{quote(name)} * {quote(name)}' for name in names)})"
    )
