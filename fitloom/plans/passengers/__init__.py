"""Classifiers that predict whether a passenger was transported from mixed-type features."""

from fitloom.plans.passengers.feed import (
    feed_upsert,
    flag_encoding,
    one_hot,
    preprocess_apply,
)
from fitloom.plans.passengers.models import (
    cross_entropy_fit,
    loss_curves,
    squared_error_fit,
    train_and_predict,
)
from fitloom.plans.passengers.preparation import (
    design_matrix,
    imputation,
    prepared_preview,
    preprocess_fit,
    spend_interactions,
    spend_totals,
    split_balance,
    three_way_split,
)
from fitloom.plans.passengers.profile import (
    approx_distinct,
    category_rates,
    missing_report,
    preview,
    spend_boxes,
)
from fitloom.plans.passengers.selection import (
    boundary_line,
    boundary_points,
    l2_sweep,
    logistic_cv,
    selection_comparison,
    top_weights,
)
from fitloom.plans.passengers.study import transport_study

__all__ = [
    "approx_distinct",
    "boundary_line",
    "boundary_points",
    "category_rates",
    "cross_entropy_fit",
    "design_matrix",
    "feed_upsert",
    "flag_encoding",
    "imputation",
    "l2_sweep",
    "logistic_cv",
    "loss_curves",
    "missing_report",
    "one_hot",
    "prepared_preview",
    "preprocess_apply",
    "preprocess_fit",
    "preview",
    "selection_comparison",
    "spend_boxes",
    "spend_interactions",
    "spend_totals",
    "split_balance",
    "squared_error_fit",
    "three_way_split",
    "top_weights",
    "train_and_predict",
    "transport_study",
]
