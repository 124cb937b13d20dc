"""Regression of concrete strength on mix composition and age."""

from fitloom.plans.concrete.deliveries import delivery_predictions
from fitloom.plans.concrete.models import (
    best_ridge_predictions,
    least_squares,
    polynomial_regression,
    ridge_cv,
    ridge_path,
    ridge_weights,
    stored_model_errors,
    weighted_regression,
)
from fitloom.plans.concrete.profile import (
    age_counts,
    correlation_matrix,
    describe,
    target_correlation_rank,
    top_feature_points,
    zero_shares,
)
from fitloom.plans.concrete.study import strength_study

__all__ = [
    "age_counts",
    "best_ridge_predictions",
    "correlation_matrix",
    "delivery_predictions",
    "describe",
    "least_squares",
    "polynomial_regression",
    "ridge_cv",
    "ridge_path",
    "ridge_weights",
    "stored_model_errors",
    "strength_study",
    "target_correlation_rank",
    "top_feature_points",
    "weighted_regression",
    "zero_shares",
]
