"""Tests for imputation, encoding, scaling and feature engineering."""

import pytest

from fitloom.functions.columns import create_local_dataframe
from fitloom.operators import encoding, features, imputation
from fitloom.operators.preprocessing import ColumnRoles, Preprocessor
from fitloom.operators.scaling import Scaler
from tests.compare import rows_of


def test_imputed_values_are_not_truncated_and_all_null_columns_stay_null(spark):
    df = create_local_dataframe(
        spark, [(value, None) for value in (1, 2, 3, 10, None)], "x int, empty double"
    )
    assert imputation.compute_means(df, df.columns) == {"x": 4.0, "empty": None}
    assert imputation.compute_approximate_medians(df, df.columns) == {
        "x": 2.0,
        "empty": None,
    }
    imputed_df = imputation.fill_nulls(df, imputation.compute_medians(df, df.columns))
    assert rows_of(imputed_df) == [(value, None) for value in (1, 2, 2.5, 3, 10)]


def test_mode_breaks_ties_by_smallest_value(spark):
    rows = [
        ("😀", True, None),
        ("～", False, None),
        (None, None, None),
        (None, None, None),
    ]
    df = create_local_dataframe(spark, rows, "text string, flag boolean, empty string")
    assert imputation.compute_modes(df, df.columns) == {
        "text": "～",
        "flag": False,
        "empty": None,
    }
    preprocessor = Preprocessor.fit(df, ColumnRoles([], ["flag"], {"text": "T_"}))
    assert preprocessor.modes == {"text": "～", "flag": "False"}


def test_flag_encoding_requires_exact_boolean_strings(spark):
    df = create_local_dataframe(
        spark,
        enumerate(["True", "False", "true", " True", "yes", "1", "", None]),
        "id int, f string",
    )
    assert [flag for _, flag in rows_of(encoding.encode_flags(df, ["f"]))] == [
        1.0,
        0.0,
        *[None] * 6,
    ]


@pytest.mark.parametrize("max_listed", [100, 1], ids=["literal", "joined"])
def test_dropped_unseen_and_null_categories_encode_as_zeros(
    spark, monkeypatch, max_listed
):
    monkeypatch.setattr(encoding, "MAX_LISTED_CATEGORIES", max_listed)
    encoder = encoding.OneHotEncoder.fit(
        create_local_dataframe(spark, zip(["b.1", "A", "B.1", None]), "c string"),
        {"c": "C_"},
    )
    assert [indicator.name for indicator in encoder.indicators] == ["C_B.1", "C_b.1"]
    test_df = create_local_dataframe(
        spark, enumerate(["A", "z", None, "b.1"]), "id int, c string"
    )
    assert rows_of(encoder.apply(test_df)) == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 1),
    ]
    assert rows_of(encoder.apply_as_array(test_df, "all")) == [
        (0, [0, 0]),
        (1, [0, 0]),
        (2, [0, 0]),
        (3, [0, 1]),
    ]


def test_preprocessor_fills_nulls_when_fitted_on_all_null_columns(spark):
    df = create_local_dataframe(
        spark, [(None, None, None)], "number double, flag boolean, text string"
    )
    preprocessor = Preprocessor.fit(
        df, ColumnRoles(["number"], ["flag"], {"text": "T_"})
    )
    loaded = Preprocessor.from_frame(preprocessor.to_frame(spark), preprocessor.roles)
    assert rows_of(loaded.to_frame(spark)) == rows_of(preprocessor.to_frame(spark))
    assert rows_of(preprocessor.apply(df)) == rows_of(loaded.apply(df)) == [(0.0, 0.0)]


def test_scaler_uses_population_standard_deviation(spark):
    scaler = Scaler.fit(
        create_local_dataframe(spark, zip([1, 2, 3, 10, None]), "x int"), ["x"]
    )
    assert (scaler.means, scaler.scales) == ((4.0,), pytest.approx((3.5355339,)))


@pytest.mark.parametrize(("offset", "scale"), [(0.0, 1.0), (1e-8, 1e-8)])
def test_constant_column_scales_to_exactly_zero(spark, offset, scale):
    df_with_null = spark.range(0, 1001, 1, 7).selectExpr("IF(id = 5, NULL, 0.1D) AS x")
    imputed_df = imputation.fill_nulls(
        df_with_null, imputation.compute_means(df_with_null, ["x"])
    )
    scaler = Scaler.fit(imputed_df, ["x"], offset)
    assert scaler.scales == (scale,)
    assert rows_of(scaler.apply(imputed_df).distinct()) == [(0.0,)]


def test_polynomial_terms_are_ordered_by_degree(spark):
    df = create_local_dataframe(spark, [(2, 3)], "a double, b double")
    assert df.select(features.polynomial_terms(["a", "b"], 2)).first()[0] == [
        2,
        3,
        4,
        6,
        9,
    ]
    assert [len(features.monomials("abcdefgh", degree)) for degree in (1, 2, 3, 4)] == [
        8,
        44,
        164,
        494,
    ]


def test_inverse_frequency_weights_have_equal_total_per_key(spark):
    weighted_df = features.with_inverse_frequency_weights(
        create_local_dataframe(spark, zip([28, 28, 28, 7, None]), "k int"), "k"
    )
    assert rows_of(weighted_df) == [(7, 1, 4.0), *[(28, 3, 4 / 3)] * 3]
