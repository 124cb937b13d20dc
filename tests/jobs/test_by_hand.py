"""Test design matrices against hand-computed values, and sketches against known quantiles."""

import math

import numpy as np
import pyarrow as pa

from fitloom.operators import imputation, profiling
from fitloom.plans import passengers, pulsar
from fitloom.sources.catalog import PULSAR_FEATURES, SPENDS
from tests import brute_force, made_up
from tests.compare import rows_of


def sort_by_split_order(ids: list) -> list:
    """Sort the ids by their split hash rank, so that training rows come first."""
    return [
        row_id for _, row_id in sorted(zip(brute_force.hash_ranks(ids, "split"), ids))
    ]


def test_passenger_design_matrix(spark, tmp_path):
    ids = sort_by_split_order(list("abcde"))
    columns = {
        "passengerid": ids,
        "homeplanet": ["Earth", None, "Mars", "Earth", "Mars"],
        "destination": ["X"] * 5,
        "cryosleep": [True, True, False, None, True],
        "vip": [False] * 5,
        "age": [10.0, 10.0, 40.0, None, 60.0],
        **{name: [0.0] * 5 for name in SPENDS},
        "spa": [0.0, 0.0, 3.0, 15.0, 0.0],
        "transported": [True, False, True, False, True],
    }
    made_up.add_file(tmp_path, "passengers", pa.table(columns), 0)
    rows_by_id = {
        row.passengerid: row
        for row in passengers.design_matrix(spark, str(tmp_path)).collect()
    }

    # Training values (a, a, b) scale to (-1, -1, 2) / sqrt(2), and a value x to (3 * (x - a) / (b - a) - 1) / sqrt(2).
    expected_rows = [
        ("train", -1, -1, 1, -1, 1, -1),
        ("train", -1, -1, 1, -1, 1, -1),
        ("train", 2, 2, -2, 2, 0, 2),
        ("validation", 1, 14, 1, -1, 0, 5),
        ("test", 4, -1, 1, 2, 1, -1),
    ]
    for passenger_id, (split, age, spa, cryosleep, mars, no_spend, log_spend) in zip(
        ids, expected_rows
    ):
        scaled = np.array([age, 0, 0, 0, spa, 0, cryosleep, 0, mars]) / math.sqrt(2)
        interactions = [0] * 12 + [spa**2 / 2, 0, 0]
        expected = [1, *scaled, no_spend, log_spend / math.sqrt(2), *interactions]
        assert rows_by_id[passenger_id].split == split
        np.testing.assert_allclose(
            rows_by_id[passenger_id].features, expected, atol=1e-12
        )


def test_pulsar_design_matrix(spark, tmp_path):
    ids = sort_by_split_order([1, 2, 3, 4])
    files = {
        "train": (ids, [1.0, None, 4.0, -5.0], [0.0, 1.0, 1.0, 0.0]),
        "test": ([8, 9], [None, 7.0], [None, 1.0]),
    }
    for name, (row_ids, values, labels) in files.items():
        table = pa.table(
            {
                "candidate_id": row_ids,
                **dict.fromkeys(PULSAR_FEATURES, values),
                "target_class": labels,
            }
        )
        made_up.add_file(tmp_path, f"pulsar_{name}", table, 0)
    rows_by_id = {
        row.candidate_id: row
        for row in pulsar.design_matrix(spark, str(tmp_path)).collect()
    }

    # The median is 1, so the imputed training values are (1, 1, 4), with mean 2 and standard deviation sqrt(2).
    splits = ["train", "train", "train", "validation", "test", "test"]
    for candidate_id, split, offset, sign in zip(
        [*ids, 8, 9], splits, [-1, -1, 2, -7, -1, 5], [-1, 1, 1, -1, -1, 1]
    ):
        row = rows_by_id[candidate_id]
        assert (row.split, row.y) == (split, sign)
        np.testing.assert_allclose(
            [row[name] for name in PULSAR_FEATURES],
            offset / (math.sqrt(2) + 1e-8),
            rtol=1e-12,
        )


def test_sketches_stay_within_error_bounds_on_many_partitions(spark):
    n_rows = 300_000
    ranks_df = spark.range(0, n_rows, 1, 40).selectExpr(f"id * 7919 % {n_rows} AS rank")
    df = ranks_df.selectExpr("pow(rank, 3) AS skewed", "string(rank div 3) AS text")
    (quartiles,) = (
        profiling.describe(df, ["skewed"], exact=False)
        .select(*profiling.QUARTILES)
        .collect()
    )
    estimates = [
        *quartiles,
        imputation.compute_approximate_medians(df, ["skewed"])["skewed"],
    ]
    np.testing.assert_allclose(
        np.cbrt(estimates) / n_rows, [0.25, 0.5, 0.75, 0.5], atol=0.001
    )
    distinct_counts = [
        estimate for _, _, estimate in rows_of(profiling.estimate_distinct_counts(df))
    ]
    np.testing.assert_allclose(distinct_counts, [n_rows, n_rows / 3], rtol=0.03)


def test_all_null_columns_impute_zero_and_produce_no_indicators(spark, tmp_path):
    template = made_up.TABLES["passengers"]
    null_columns = {
        field.name: pa.nulls(1, field.type) for field in template.schema
    } | {"passengerid": ["1_01"]}
    feed = made_up.TABLES["passenger_feed"]
    records = [
        {"record_id": 1},
        {
            "record_id": 2,
            "age": 30.0,
            "vip": "True",
            "cryosleep": "yes",
            "homeplanet": "Arvo",
        },
    ]
    made_up.add_file(tmp_path, "passengers", pa.table(null_columns), 0)
    made_up.add_file(
        tmp_path, "passenger_feed", pa.Table.from_pylist(records, feed.schema), 0
    )
    vectors = {
        row.record_id: row.features
        for row in passengers.preprocess_apply(spark, str(tmp_path)).collect()
    }
    assert vectors == {1: [0] * 8, 2: [30, 0, 0, 0, 0, 0, 0, 1]}
