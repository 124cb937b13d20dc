"""Tests for least squares on singular, ill-conditioned and underdetermined design matrices."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from fitloom.functions.columns import create_local_dataframe
from fitloom.operators.evaluation import (
    select_by_highest_accuracy,
    select_by_lowest_error,
)
from fitloom.operators.least_squares import (
    merge_factors,
    cross_validate_ridge,
    compute_qr_factors,
)


def compute_factor(spark, a, b, y, degree=1):
    df = create_local_dataframe(
        spark, zip(a, b, y), "a double, b double, y double"
    ).repartition(3)
    return merge_factors(compute_qr_factors(df, ["a", "b"], "y", degree).values())


def test_identical_features_get_equal_weights(spark):
    x = np.arange(10.0)
    assert compute_factor(spark, x, x, 1 + 6 * x).fit().terms == pytest.approx(
        {"bias": 1, "a": 3, "b": 3}
    )


def test_recovers_weights_of_nearly_collinear_features(spark):
    a, noise = np.random.default_rng(0).normal(size=(2, 200))
    b = a + 1e-8 * noise
    assert compute_factor(spark, a, b, 2 * a - 5 * b).fit().weights == pytest.approx(
        [0, 2, -5], abs=1e-5
    )


def test_fits_underdetermined_system_exactly(spark):
    a, b, y = np.random.default_rng(1).normal(size=(3, 4))
    factor = compute_factor(spark, a, b, y, degree=3)
    model = factor.fit()
    predictions = (
        create_local_dataframe(spark, zip(a, b), "a double, b double")
        .select(model.prediction())
        .collect()
    )
    assert factor.mse(model) < 1e-20
    assert np.ravel(predictions) == pytest.approx(y)


def test_ridge_regularizes_bias(spark):
    (model,) = (
        compute_factor(spark, [-1, 1, -1, 1], [-1, -1, 1, 1], [5, 5, 5, 5])
        .fit_ridge([6.0])
        .values()
    )
    assert model.weights == pytest.approx([4 * 5 / (4 + 6), 0, 0])


def test_rejects_nulls_and_insufficient_rows(spark):
    with pytest.raises(ValueError, match="without gaps"):
        compute_factor(spark, [1, None], [1, 2], [1, 2])
    with pytest.raises(ValueError, match="no rows"):
        compute_factor(spark, [], [], [])
    factors_by_fold = compute_qr_factors(
        spark.range(3).selectExpr("id", "id AS y"), ["id"], "y", group=col("id")
    )
    with pytest.raises(ValueError, match="at least 5"):
        cross_validate_ridge(factors_by_fold, 5, [1.0])


def test_selects_smallest_penalty_when_scores_tie_within_tolerance():
    assert select_by_lowest_error({1.0: 5.0, 0.1: 5.0 + 1e-12, 0.01: 5.1}) == 0.1
    assert select_by_highest_accuracy({1.0: 0.8, 0.1: 0.8, 0.01: 0.7}) == 0.1
