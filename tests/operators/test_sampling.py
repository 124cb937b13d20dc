"""Tests for dataset splits, k-fold assignment, sampling and label noise."""

import numpy as np
import pytest

from fitloom.functions.columns import create_local_dataframe
from fitloom.operators import sampling
from tests import brute_force
from tests.compare import rows_of


def sizes(split, df):
    return dict(split.assign(df, "part").groupBy("part").count().collect())


def test_split_sizes_are_exact(spark):
    df = spark.range(303)
    assert sizes(sampling.build_holdout_split(df, "id"), df) == {
        "train": 242,
        "test": 61,
    }
    assert sizes(sampling.three_way_split(df, "id"), df) == {
        "train": 183,
        "validation": 60,
        "test": 60,
    }
    assert sizes(sampling.build_kfold_split(df, "id"), df) == {
        **dict.fromkeys(range(5), 60),
        -1: 3,
    }


@pytest.mark.parametrize(
    ("n_rows", "share", "expected"),
    [
        (0, 0.8, {}),
        (1, 0.8, {"test": 1}),
        (9, 1.0, {"train": 9}),
        (100, 0.29, {"train": 29, "test": 71}),
    ],
)
def test_holdout_split_handles_edge_case_sizes_and_fractions(
    spark, n_rows, share, expected
):
    df = spark.range(n_rows)
    assert sizes(sampling.build_holdout_split(df, "id", share), df) == expected


def test_all_rows_are_unassigned_with_fewer_rows_than_folds(spark):
    df = spark.range(4)
    assert sizes(sampling.build_kfold_split(df, "id"), df) == {-1: 4}


@pytest.mark.parametrize("deep_search", [False, True])
def test_folds_match_global_sort_regardless_of_partitioning(
    spark, monkeypatch, deep_search
):
    if deep_search:
        monkeypatch.setattr(sampling, "DIGITS_PER_PASS", 1)
        monkeypatch.setattr(sampling, "MAX_WHOLE_DRAWS", 1)
    df = spark.range(30_003).repartition(7 if deep_search else 2)
    actual = rows_of(sampling.build_kfold_split(df, "id").assign(df, "fold"))
    assert actual == list(enumerate(brute_force.assign_folds(range(30_003))))


def test_split_assignment_does_not_shuffle(spark, capsys):
    df = spark.range(100)
    sampling.build_holdout_split(df, "id").assign(df, "split").explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("ids", "message"), [([1] * 10, "unique"), ([1, None], "null")]
)
def test_rejects_duplicate_or_null_ids(spark, ids, message):
    with pytest.raises(ValueError, match=message):
        sampling.build_holdout_split(
            create_local_dataframe(spark, zip(ids), "id bigint"), "id"
        )


def test_sample_selects_rows_with_smallest_hashes(spark):
    expected = sorted(brute_force.hash_ids(range(5000), "sample").argsort()[:300])
    assert rows_of(
        sampling.sample_rows(spark.range(5000).repartition(5), "id", 300)
    ) == list(zip(expected))


@pytest.mark.parametrize("rate", [0, 0.05, 1])
def test_labels_flip_at_the_given_rate(spark, rate):
    rows = sampling.flip_labels(
        spark.range(20_000).selectExpr("id", "id % 2 * 2 - 1 AS y"), "id", "y", rate
    ).collect()
    assert all(row.y_noisy == (-row.y if row.flipped else row.y) for row in rows)
    assert abs(np.mean([row.flipped for row in rows]) - rate) <= 4 * np.sqrt(
        rate * (1 - rate) / len(rows)
    )
