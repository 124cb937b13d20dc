"""Kernel classifiers that predict heart disease from two exercise measurements."""

from fitloom.plans.heart.models import (
    boundary_comparison,
    linear_svm,
    logistic_fit,
    polynomial_svm,
    rbf_model_export,
    rbf_svm,
    support_vectors,
    train_and_score,
    trained_surfaces,
)
from fitloom.plans.heart.profile import (
    class_points,
    describe,
    scaled_train_points,
    surface_points,
)
from fitloom.plans.heart.publishing import train_and_publish
from fitloom.plans.heart.stored import decision_surfaces, kernel_scores
from fitloom.plans.heart.study import kernel_study

__all__ = [
    "boundary_comparison",
    "class_points",
    "decision_surfaces",
    "describe",
    "kernel_scores",
    "kernel_study",
    "linear_svm",
    "logistic_fit",
    "polynomial_svm",
    "rbf_model_export",
    "rbf_svm",
    "scaled_train_points",
    "support_vectors",
    "surface_points",
    "train_and_publish",
    "train_and_score",
    "trained_surfaces",
]
