"""Margin classifiers that distinguish pulsars from other radio signals."""

from fitloom.plans.pulsar.models import (
    hinge_fit,
    l2_sweep,
    logistic_fit,
    noise_robustness,
    refit_predictions,
    resumable_loss_curves,
    trained_gradient_sample,
    trained_margin_activity,
)
from fitloom.plans.pulsar.preparation import (
    approx_median_imputation,
    design_matrix,
    label_flips,
    median_imputation,
    row_sample,
)
from fitloom.plans.pulsar.profile import (
    approx_quartiles,
    class_balance,
    class_densities,
    combined_profile,
)
from fitloom.plans.pulsar.publishing import train_and_publish
from fitloom.plans.pulsar.stored import (
    batch_scoring,
    gradient_norms,
    loss_and_gradient,
    margin_activity,
    stored_model_ranking,
    vanishing_gradients,
)
from fitloom.plans.pulsar.study import margin_study

__all__ = [
    "approx_median_imputation",
    "approx_quartiles",
    "batch_scoring",
    "class_balance",
    "class_densities",
    "combined_profile",
    "design_matrix",
    "gradient_norms",
    "hinge_fit",
    "l2_sweep",
    "label_flips",
    "logistic_fit",
    "loss_and_gradient",
    "margin_activity",
    "margin_study",
    "median_imputation",
    "noise_robustness",
    "refit_predictions",
    "resumable_loss_curves",
    "row_sample",
    "stored_model_ranking",
    "train_and_publish",
    "trained_gradient_sample",
    "trained_margin_activity",
    "vanishing_gradients",
]
