"""Tests for profiling all-null and constant columns, special characters in names, and values on bin edges."""

import numpy as np
import pytest

from fitloom.functions.columns import create_local_dataframe
from fitloom.operators import correlation, distributions, profiling
from tests.compare import rows_of

SPECIAL_CHAR_COLUMN = " a.b `c`"


@pytest.fixture
def table(spark):
    rows = [(value, 0.1, None) for value in (1, 2, 3, 10, None)]
    return create_local_dataframe(
        spark, rows, "x int, constant double, empty double"
    ).withColumnRenamed("x", SPECIAL_CHAR_COLUMN)


def test_describe(table):
    assert rows_of(profiling.describe(table, table.columns)) == [
        (
            SPECIAL_CHAR_COLUMN,
            4,
            4.0,
            pytest.approx(4.0824829),
            1.0,
            1.75,
            2.5,
            4.75,
            10.0,
        ),
        ("constant", 5, pytest.approx(0.1), 0.0, 0.1, 0.1, 0.1, 0.1, 0.1),
        ("empty", 0, *[None] * 7),
    ]


def test_profiles_empty_dataframe(table):
    empty_df = table.limit(0)
    assert rows_of(profiling.describe(empty_df, ["constant"])) == [
        ("constant", 0, *[None] * 7)
    ]
    assert rows_of(
        profiling.describe(empty_df, [SPECIAL_CHAR_COLUMN], exact=False)
    ) == [(SPECIAL_CHAR_COLUMN, 0, *[None] * 7)]
    assert rows_of(profiling.estimate_distinct_counts(empty_df.select("empty"))) == [
        ("empty", 0, 0)
    ]
    assert rows_of(profiling.compute_value_frequencies(empty_df, ["constant"], 0)) == [
        ("constant", 0, None)
    ]
    assert rows_of(profiling.value_counts(empty_df, "constant")) == []
    assert rows_of(profiling.missing_report(empty_df)) == []
    assert rows_of(distributions.compute_histograms(empty_df, ["constant"], 5)) == []
    assert (
        rows_of(
            correlation.top_feature_points(
                empty_df, "empty", [SPECIAL_CHAR_COLUMN], "constant", 3
            )
        )
        == []
    )


def test_missing_percentages_round_half_to_even(spark):
    df = spark.range(20_000).selectExpr(
        *(f"IF(id < {n_nulls}, NULL, 1) AS c{n_nulls}" for n_nulls in (1, 3, 201, 203))
    )
    percentages = {
        row.column_name: row.percent for row in profiling.missing_report(df).collect()
    }
    assert percentages == {"c1": 0.0, "c3": 0.02, "c201": 1.0, "c203": 1.02}


def test_frequency_denominator_includes_nulls(spark):
    df = create_local_dataframe(spark, zip([0.0, -0.0, 1.0, None]), "x double")
    assert rows_of(profiling.compute_value_frequencies(df, ["x"], 0)) == [("x", 2, 0.5)]
    assert rows_of(profiling.value_counts(df, "x")) == [
        (0.0, 2, 0.5, 1, 2),
        (1.0, 1, 0.25, 2, 2),
    ]


@pytest.mark.parametrize("bins", [1, 7, 30, 32, 40])
def test_histogram_matches_numpy_for_values_on_bin_edges(spark, bins):
    values = np.arange(121) / 100
    actual = (
        distributions.compute_histograms(
            create_local_dataframe(spark, zip(values), "x double"), ["x"], bins
        )
        .orderBy("bin")
        .collect()
    )
    counts, edges = np.histogram(values, bins)
    assert [(row.lower_edge, row.upper_edge, row.n_values) for row in actual] == list(
        zip(edges, edges[1:], counts)
    )


def test_histograms_of_constant_and_all_null_columns(table):
    actual = rows_of(distributions.compute_histograms(table, ["constant", "empty"], 1))
    assert actual == [("constant", 0, -0.4, 0.6, 5)]


def test_boxplot_whiskers_exclude_outliers_and_never_end_inside_iqr(spark):
    rows = [(value, "outlier") for value in (1, 2, 3, 4, 100)] + [
        (value, "sparse") for value in (0, 0, 0, 100)
    ]
    df = create_local_dataframe(
        spark, [*rows, (5, None), (None, "bare")], "x double, y string"
    )
    assert rows_of(
        distributions.compute_boxplot_statistics(
            df, ["x"], "y", ["outlier", "sparse", "bare"]
        )
    ) == [
        ("x", "outlier", 5, 2, 3, 4, 1, 4),
        ("x", "sparse", 4, 0, 0, 25, 0, 25),
    ]


def test_correlation_is_null_for_constant_and_all_null_columns(spark, table):
    correlation_df = correlation.Correlations.of(
        table.repartition(3), table.columns
    ).to_frame(spark)
    actual = {row[:2]: row[2:] for row in correlation_df.collect()}
    assert len(actual) == 9
    assert actual[SPECIAL_CHAR_COLUMN, SPECIAL_CHAR_COLUMN] == (4, 1.0)
    assert (
        actual[SPECIAL_CHAR_COLUMN, "constant"]
        == actual["constant", SPECIAL_CHAR_COLUMN]
        == (4, None)
    )
    assert actual["constant", "constant"] == (5, None)
    assert actual["empty", SPECIAL_CHAR_COLUMN] == (0, None)


def test_correlation_is_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(0)
    a, noise = rng.normal(size=(2, 500))
    df = create_local_dataframe(
        spark, zip(1e8 + a, 1e8 + a + noise), "a double, b double"
    ).repartition(3)
    r = correlation.Correlations.of(df, ["a", "b"]).r["a", "b"]
    assert r == pytest.approx(np.corrcoef(a, a + noise)[0, 1], abs=1e-7)


def test_correlation_ranking_breaks_ties_by_column_order(spark):
    df = spark.range(9).selectExpr(
        "1 AS flat", "-id AS z", "id AS m", "id AS a", "id * id AS y"
    )
    ranked_df = (
        correlation.Correlations.of(df, df.columns).ranking(spark, "y").drop("r")
    )
    assert rows_of(ranked_df, "place") == [
        ("z", 1, False, True),
        ("m", 2, True, False),
        ("a", 3, False, False),
        ("flat", 4, False, False),
    ]
