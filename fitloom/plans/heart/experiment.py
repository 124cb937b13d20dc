"""Classifier configurations and data preparation for the heart disease experiment."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from fitloom.functions.columns import all_not_null
from fitloom.functions.scores import positive_class
from fitloom.operators import diagnostics, sampling, surfaces
from fitloom.operators.blocks import RepartitionFn, repartition_across_cores, unshared
from fitloom.operators.kernels import (
    KernelModel,
    PolynomialKernel,
    RbfKernel,
    with_kernel_scores,
)
from fitloom.operators.linear import with_scores
from fitloom.operators.scaling import Scaler
from fitloom.operators.svm import Classifier, Solution, fit_classifiers
from fitloom.sources.catalog import HEART_FEATURES as FEATURES

LABEL = "target"

# Polynomial degrees and RBF gamma values to compare.
DEGREES = (2, 3, 5)
GAMMAS = (0.1, 1.0, 10.0, 100.0)
# Wide kernels (small gamma) need their low-variance components to fit the boundary; narrow kernels can drop them.
UNEXPLAINED_VARIANCE_RATIOS = (1e-5, 1e-5, 2e-3, 0.05)

LOGISTIC = Classifier("logistic", loss="logistic", tolerance=1e-16)
LINEAR_SVM = Classifier("linear")
POLYNOMIAL_SVMS = [
    Classifier(f"poly_{degree}", PolynomialKernel(1 / len(FEATURES), degree))
    for degree in DEGREES
]
RBF_SVMS = {
    gamma: Classifier(
        f"rbf_{gamma:g}",
        RbfKernel(gamma),
        tolerance=2e-4,
        unexplained_share=variance_ratio,
    )
    for gamma, variance_ratio in zip(GAMMAS, UNEXPLAINED_VARIANCE_RATIOS)
}

# A standardised point far from all exams, where an RBF model's score decays to its bias.
FAR_POINT = (10.0, 10.0)


def is_usable() -> Column:
    """Return a predicate for exams with non-null features and a label of 0 or 1."""
    return all_not_null(FEATURES) & expr(f"{LABEL} IN (0, 1)")


def is_correct() -> Column:
    """Return a predicate for scored exams whose predicted class matches the label."""
    return positive_class(col("score")) == col(LABEL)


def score_far_point(model: KernelModel) -> tuple[float, float]:
    """Return the model's score at `FAR_POINT` and its absolute difference from the bias."""
    (score,) = model.score(np.array([FAR_POINT])).tolist()
    return score, abs(score - model.bias)


class HeartExperiment:
    """Train and score classifiers on valid exams, standardised with training set statistics.

    The training set contains 80% of the valid exams if `holdout` is true, and all of them otherwise.
    """

    def __init__(
        self, exams_df: DataFrame, holdout: bool, share: RepartitionFn = unshared
    ):
        valid_df = exams_df.filter(is_usable())
        if holdout:
            split_df = sampling.build_holdout_split(valid_df, "exam_id").assign(
                valid_df, "split"
            )
        else:
            split_df = valid_df.withColumn("split", lit("train"))
        self.raw = share(split_df)
        self.scaler = Scaler.fit(self.raw.filter("split = 'train'"), FEATURES)
        self.rows = self.scaler.apply(self.raw)
        self.train = self.rows.filter("split = 'train'")

    def solve(self, classifier: Classifier) -> Solution:
        """Train one classifier."""
        return fit_classifiers(self.train, FEATURES, LABEL, [classifier])[0]

    def fit(self, classifiers: Sequence[Classifier]) -> list[KernelModel]:
        """Train several classifiers in shared passes over the data."""
        return [
            solution.model
            for solution in fit_classifiers(self.train, FEATURES, LABEL, classifiers)
        ]

    def fit_all(self) -> list[KernelModel]:
        """Train all nine classifiers."""
        return self.fit([LOGISTIC, LINEAR_SVM, *POLYNOMIAL_SVMS, *RBF_SVMS.values()])

    def score(self, models: Sequence[KernelModel]) -> DataFrame:
        """Score the training and test exams with each model."""
        return with_kernel_scores(repartition_across_cores(self.rows), FEATURES, models)

    def train_ranges(self) -> list[surfaces.Range]:
        """Return the range of each standardised feature in the training set."""
        return surfaces.compute_feature_ranges(self.train, FEATURES)

    def support_flags(self, linear_model: KernelModel) -> DataFrame:
        """Return the training set with `margin` and `is_support` columns for a linear model."""
        margins_df = diagnostics.with_margins(
            with_scores(self.train, [linear_model.as_linear()]), LABEL
        )
        return diagnostics.with_support_vector_flags(margins_df)
