"""Tests for exact quantiles, using NumPy as the reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.functions.columns import create_local_dataframe
from fitloom.operators.quantiles import compute_exact_quantiles
from fitloom.operators.series import Series

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 1]
RNG = np.random.default_rng(0)


def compute_quantiles(spark, values, probabilities=PROBABILITIES):
    df = create_local_dataframe(
        spark, [(value,) for value in values], "x double"
    ).repartition(3)
    return compute_exact_quantiles(Series.of_columns(df, ["x"]), probabilities)[0]


def test_interpolates_and_skips_null(spark):
    assert compute_quantiles(spark, [1, 2, 3, 10, None], [0.25, 0.5, 0.75]) == [
        1.75,
        2.5,
        4.75,
    ]


@pytest.mark.parametrize(
    "values",
    [
        [7.0],
        [0.0, -0.0, 0.0, 5e-324, -5e-324],
        [-1.7e308, -1.0, 1.0, 1.7e308, 1.6e308],
        RNG.normal(size=5000),
        1e9 + RNG.normal(size=5000) * 1e-4,
        RNG.normal(size=2000) * 1e-30,
        np.where(RNG.random(5000) < 0.6, 28.0, RNG.exponential(30, 5000)),
        1 + np.arange(100) * np.finfo(float).eps,
    ],
    ids=[
        "single",
        "zeros",
        "huge",
        "normal",
        "far_offset",
        "tiny",
        "hot_value",
        "neighbouring_doubles",
    ],
)
def test_matches_numpy_on_edge_case_distributions(spark, values):
    np.testing.assert_allclose(
        compute_quantiles(spark, values),
        np.quantile(values, PROBABILITIES),
        rtol=1e-15,
        atol=1e-323,
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e6, 1e6) | st.integers(-3, 3).map(float), min_size=1, max_size=40
    )
)
def test_matches_numpy_on_arbitrary_values(spark, values):
    np.testing.assert_allclose(
        compute_quantiles(spark, values), np.quantile(values, PROBABILITIES), atol=1e-9
    )


def test_returns_none_for_empty_series(spark):
    df = create_local_dataframe(
        spark,
        [(1.0, None, 0), (3.0, None, 0), (9.0, 9.0, None)],
        "a double, b double, y int",
    )
    assert compute_exact_quantiles(
        Series.by_class(df, ["a", "b"], "y", [0, 1]), [0.5]
    ) == [[2.0], [None], [None], [None]]


def test_rejects_infinite_values(spark):
    with pytest.raises(ValueError, match="finite"):
        compute_quantiles(spark, [1.0, float("inf")])
