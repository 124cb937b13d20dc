"""Shared train/test split, scaling and QR factors for holdout evaluation of strength models."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.functions.columns import all_not_null, create_local_dataframe
from fitloom.operators import sampling
from fitloom.operators.blocks import RepartitionFn, repartition_across_cores, unshared
from fitloom.operators.evaluation import select_by_lowest_error
from fitloom.operators.features import with_inverse_frequency_weights
from fitloom.operators.least_squares import (
    Factor,
    PolynomialModel,
    merge_factors,
    cross_validate_ridge,
    compute_qr_factors,
)
from fitloom.operators.scaling import Scaler
from fitloom.sources.catalog import CONCRETE_FEATURES as FEATURES

STRENGTH = "csmpa"
MEASUREMENTS = (*FEATURES, STRENGTH)

# Maximum polynomial degree, number of cross-validation folds, and candidate ridge penalties.
MAX_DEGREE = 3
FOLDS = 5
PENALTIES = (1e-4, 1e-3, 0.01, 0.1, 1.0, 10.0, 100.0)

_TEST_GROUP = FOLDS


def filter_complete_tests(samples_df: DataFrame) -> DataFrame:
    """Drop samples with a null feature or strength. Models use only complete samples."""
    return samples_df.filter(all_not_null(MEASUREMENTS))


def standardise_tests(samples_df: DataFrame) -> DataFrame:
    """Return the complete samples, with features standardised by a scaler fitted on all of them."""
    complete_df = filter_complete_tests(samples_df)
    return Scaler.fit(complete_df, FEATURES).apply(
        repartition_across_cores(complete_df)
    )


class StrengthExperiment:
    """An 80:20 train/test split of the complete samples, standardised with training set statistics.

    All unweighted models and all error metrics come from one pass, which computes a QR factor of the given degree
    for the test set and for each training fold.
    """

    def __init__(
        self,
        samples_df: DataFrame,
        degree: int = MAX_DEGREE,
        with_folds: bool = False,
        share: RepartitionFn = unshared,
    ):
        self.spark = samples_df.sparkSession
        self.degree = degree
        self.with_folds = with_folds
        complete_df = filter_complete_tests(samples_df)
        self.raw = share(
            sampling.build_holdout_split(complete_df, "sample_id").assign(
                complete_df, "split"
            )
        )
        self.raw_train = self.raw.filter("split = 'train'")

    @cached_property
    def scaler(self) -> Scaler:
        return Scaler.fit(self.raw_train, FEATURES)

    @cached_property
    def _factors(self) -> dict[int, Factor]:
        df = repartition_across_cores(self.raw)
        if self.with_folds:
            df = sampling.build_kfold_split(self.raw_train, "sample_id", FOLDS).assign(
                df, "fold"
            )
        group = expr(
            f"IF(split = 'test', {_TEST_GROUP}, {'fold' if self.with_folds else sampling.NO_FOLD})"
        )
        return compute_qr_factors(
            self.scaler.apply(df), FEATURES, STRENGTH, self.degree, group
        )

    @property
    def _folds(self) -> dict[int, Factor]:
        return {
            group: factor
            for group, factor in self._factors.items()
            if group != _TEST_GROUP
        }

    @cached_property
    def train(self) -> Factor:
        return merge_factors(self._folds.values())

    @cached_property
    def ridge_models(self) -> dict[float, PolynomialModel]:
        return self.train.fit_ridge(PENALTIES)

    @cached_property
    def cv_errors(self) -> dict[float, float]:
        return cross_validate_ridge(self._folds, FOLDS, PENALTIES)

    @property
    def best_penalty(self) -> float:
        return select_by_lowest_error(self.cv_errors)

    def errors(self, model: PolynomialModel) -> tuple[float, float]:
        """Return the model's unweighted MSE on the training and test sets."""
        return self.train.mse(model), self._factors[_TEST_GROUP].mse(model)

    def fit_age_weighted(self) -> PolynomialModel:
        """Fit a linear model with inverse-frequency weights, so every age has the same total weight."""
        weighted_df = with_inverse_frequency_weights(self.raw_train, "age")
        return merge_factors(
            compute_qr_factors(
                self.scaler.apply(weighted_df), FEATURES, STRENGTH, weight="weight"
            ).values()
        ).fit()

    def scaling_audit(self) -> DataFrame:
        """Return the mean and standard deviation of each scaled feature per split."""
        return self.scaler.audit(self.scaler.apply(self.raw), "split")

    def ridge_path(self) -> DataFrame:
        """Return train MSE, test MSE and squared weight norm per penalty; `is_best` marks the lowest test MSE."""
        errors = {lam: self.errors(model) for lam, model in self.ridge_models.items()}
        best_lam = select_by_lowest_error(
            {lam: test_mse for lam, (_, test_mse) in errors.items()}
        )
        return create_local_dataframe(
            self.spark,
            [
                (lam, *errors[lam], model.squared_norm, lam == best_lam)
                for lam, model in self.ridge_models.items()
            ],
            "lam double, train_mse double, test_mse double, squared_norm double, is_best boolean",
        )

    def ridge_cv(self) -> DataFrame:
        """Return the mean cross-validation MSE per penalty; `is_best` marks the lowest."""
        rows = [
            (lam, error, lam == self.best_penalty)
            for lam, error in self.cv_errors.items()
        ]
        return create_local_dataframe(
            self.spark, rows, "lam double, cv_mse double, is_best boolean"
        )
