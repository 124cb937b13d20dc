"""Edge case tests for classification rules, per-row losses and decision surfaces."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from fitloom.functions import losses, scores
from fitloom.functions.columns import create_local_dataframe, to_utc_date
from fitloom.operators import descent, diagnostics, surfaces
from fitloom.operators.linear import LinearModel, with_scores
from tests import brute_force
from tests.compare import rows_of

SCORES = np.array([-1000, -3, -1, 0, 0.5, 1, 1000], dtype=float)


def test_classification_rules_handle_boundary_scores_and_preserve_nulls(spark):
    rules = (
        scores.threshold_class,
        scores.positive_class,
        scores.sign_class,
        scores.margin_band,
    )
    df = create_local_dataframe(spark, zip([None, -1, 0, 1, 1e6]), "score double")
    assert rows_of(
        df.select("score", *(rule(col("score")).alias(rule.__name__) for rule in rules))
    ) == [
        (None, None, None, None, None),
        (-1, 0, 0, -1, 0),
        (0, 1, 0, 0, 1),
        (1, 1, 1, 1, 2),
        (1e6, 1, 1, 1, 3),
    ]


@pytest.mark.parametrize(
    "loss", [losses.cross_entropy, losses.squared_error, losses.hinge, losses.logistic]
)
def test_row_losses_are_numerically_stable_for_extreme_scores(spark, loss):
    tiled_scores = np.tile(SCORES, 2)
    labels = np.repeat([0.0, 1.0], len(SCORES))
    df = create_local_dataframe(
        spark, zip(tiled_scores, labels), "score double, label double"
    )
    actual = np.array(df.select(*loss(col("score"), col("label"))).collect())
    np.testing.assert_allclose(
        actual.T,
        brute_force.compute_loss_and_derivative(loss.__name__, tiled_scores, labels),
        atol=1e-12,
    )


@pytest.mark.parametrize(
    "loss", [descent.CROSS_ENTROPY, descent.SQUARED_ERROR, descent.LOGISTIC]
)
def test_loss_derivatives_match_finite_differences(loss):
    margins, h = np.linspace(-6, 6, 25), 1e-5
    for function, negative_derivative in (loss.value, loss.pull), (
        loss.pull,
        loss.curvature,
    ):
        finite_difference = (function(margins - h) - function(margins + h)) / (2 * h)
        np.testing.assert_allclose(
            finite_difference, negative_derivative(margins), atol=1e-8
        )


def test_diagnostics_report_zero_counts_for_empty_input(spark):
    models = [LinearModel("only", ("x",), (1.0,), 0.0)]
    margins_df = diagnostics.with_margins(
        with_scores(create_local_dataframe(spark, [], "x double, y int"), models), "y"
    )
    activity_df = diagnostics.margin_activity(margins_df, models, "y", "yes", "no")
    assert rows_of(activity_df) == [
        ("only", group, 0, 0) for group in ("all", "no", "yes")
    ]
    norms_df = diagnostics.with_gradient_norms(margins_df, ["x"])
    assert rows_of(diagnostics.vanishing_gradients(norms_df, models)) == [
        ("only", 0, 0, 0, None)
    ]


def test_grid_excludes_upper_bounds(spark):
    points = rows_of(surfaces.build_grid(spark, [(0, 0), (1, 1.25)], step=0.5))
    assert points == [
        (i, j, u, v)
        for i, u in enumerate([-0.5, 0])
        for j, v in enumerate([0.5, 1, 1.5])
    ]
    assert rows_of(surfaces.build_grid(spark, [(0, 0), None])) == []


def test_near_vertical_decision_boundary_returns_no_points(spark):
    df = create_local_dataframe(spark, [(0, 0), (1, 0)], "a double, b double")
    assert (
        surfaces.boundary_line(
            df, LinearModel("steep", ("a", "b"), (1.0, 1e-6), 0.5), "a", "b"
        ).count()
        == 0
    )


def test_to_utc_date_handles_timestamps_before_and_after_epoch(spark):
    timestamps_df = create_local_dataframe(
        spark, zip([-1, 0, 86_399_999_999]), "t bigint"
    ).selectExpr("timestamp_micros(t) AS t")
    assert rows_of(timestamps_df.select(to_utc_date("t").cast("string"))) == [
        ("1969-12-31",),
        ("1970-01-01",),
        ("1970-01-01",),
    ]
