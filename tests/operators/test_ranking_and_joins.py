"""Tests for row numbering, latest-row selection and lookup joins, with a skewed key covering a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, row_number

from fitloom.functions.columns import create_local_dataframe
from fitloom.operators.joins import join_lookup
from fitloom.operators.ranking import get_top_n_rows, get_latest_rows, add_row_numbers
from tests.compare import assert_same_rows, rows_of


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id % 50) AS key", "id", "hash(id) % 20 AS value"
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_numbers_match_window_function_when_groups_span_partitions(
    skewed, setting, within
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "11")
    order_by = [desc("value"), "id"]
    expected_df = skewed.withColumn(
        "place", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert_same_rows(add_row_numbers(skewed, "place", order_by, within), expected_df)


def test_top_n_returns_all_rows_when_n_exceeds_row_count(spark):
    assert rows_of(
        get_top_n_rows(
            create_local_dataframe(spark, zip("bBa"), "id string"), ["id"], 5
        )
    ) == [(1, "B"), (2, "a"), (3, "b")]


def test_keeps_entire_latest_row_per_key(spark):
    rows = [
        ("a", None, 9, "undated"),
        ("a", 1, 1, "tied"),
        ("a", 1, 2, None),
        ("b", None, None, "only"),
    ]
    df = create_local_dataframe(
        spark, rows, "key string, day int, number int, note string"
    )
    assert rows_of(get_latest_rows(df, ["key"], ["day", "number"])) == rows[2:]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_broadcast_rows", [3, 1000])
def test_lookup_join_matches_standard_join_regardless_of_broadcast_threshold(
    spark, skewed, how, max_broadcast_rows
):
    lookup_df = spark.range(0, 60, 2).selectExpr("id AS key", "id * 10 AS fact")
    assert_same_rows(
        join_lookup(skewed, lookup_df, "key", how, max_broadcast_rows),
        skewed.join(lookup_df, "key", how),
    )
