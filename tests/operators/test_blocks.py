"""Test aggregation over Arrow batches, caching and repartitioning."""

import numpy as np
import pytest
from pyspark import TaskContext

from fitloom.operators.blocks import (
    FAN_IN,
    FAN_IN_BYTES,
    RowBlocks,
    add_parts,
    cached,
    repartition_across_cores,
)


@pytest.mark.parametrize("partitions", [1, 3, FAN_IN + 9])
def test_reduce_aggregates_each_row_exactly_once(spark, partitions):
    df = spark.range(0, 1000, 1, partitions).filter("id < 900")
    count, total = RowBlocks.of(df).reduce(
        lambda block: (len(block["id"]), block["id"].sum()), add_parts
    )
    assert (count, total) == (900, sum(range(900)))


@pytest.mark.parametrize("partitions", [2, FAN_IN + 1])
def test_reduce_returns_none_for_empty_input(spark, partitions):
    assert (
        RowBlocks.of(spark.range(0, 99, 1, partitions).filter("id % 2 = 5")).reduce(
            len, max
        )
        is None
    )


def test_large_aggregates_are_merged_on_executors(spark):
    def merge(left, right):
        return left[0] + right[0], left[1] + right[1] + (TaskContext.get() is None)

    blocks = RowBlocks.of(spark.range(0, 1000, 1, FAN_IN))
    n_rows, n_driver_merges = blocks.reduce(
        lambda block: (len(block["id"]), 0), merge, FAN_IN_BYTES // 2
    )
    assert n_rows == 1000 and n_driver_merges < 4


@pytest.mark.parametrize(
    ("partitions", "n_bytes"), [(1, 8 << 20), (6, 1 << 20), (6, FAN_IN_BYTES // 2)]
)
def test_large_aggregates_are_merged_in_order_and_finalized_once_on_executor(
    spark, partitions, n_bytes
):
    def finalize(aggregate):
        return aggregate[0], TaskContext.get() is not None

    blocks = RowBlocks.of(
        spark.range(0, 60, 1, partitions).filter("id < 10 OR id >= 20")
    )
    actual = blocks.reduce(
        lambda block: (block["id"].tolist(),), add_parts, n_bytes, finalize
    )
    assert actual == ([*range(10), *range(20, 60)], True)


def test_reduce_skips_finalization_for_empty_input(spark):
    assert (
        RowBlocks.of(spark.range(0, 99, 1, 2).filter("id % 2 = 5")).reduce(
            len, max, 8 << 20, str
        )
        is None
    )


def test_null_is_converted_to_nan(spark):
    df = spark.sql("SELECT explode(array(1D, NULL)) AS x")
    assert RowBlocks.of(df).reduce(
        lambda block: (np.isnan(block["x"]).sum(),), add_parts
    ) == (1,)


def test_cached_blocks_are_recomputed_after_cache_is_cleared(spark):
    def sum_columns(block):
        return block["id"].sum(), block["even"].sum()

    with RowBlocks.of(
        spark.range(0, 25_001, 1, 2).selectExpr("id", "id % 2 = 0 AS even")
    ).cached() as blocks:
        initial_sums = blocks.reduce(sum_columns, add_parts)
        spark.catalog.clearCache()
        assert (
            blocks.reduce(sum_columns, add_parts)
            == initial_sums
            == (sum(range(25_001)), 12_501)
        )


def test_task_retry_does_not_double_count_rows(spark):
    def count_with_injected_failure(block):
        if TaskContext.get().attemptNumber() == 0 and block["id"][0] == 10_000:
            raise RuntimeError("made-up loss of a task after its first batch")
        return (len(block["id"]),)

    assert RowBlocks.of(spark.range(0, 50_000, 1, 2)).reduce(
        count_with_injected_failure, add_parts
    ) == (50_000,)


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    well_partitioned_df = spark.range(0, 100, 1, 16)
    assert repartition_across_cores(well_partitioned_df) is well_partitioned_df
    assert (
        repartition_across_cores(spark.range(0, 100, 1, 1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    ("rows_per_core", "tasks_per_core"), [(25, 1), (300_000, 2), (10**9, 4)]
)
def test_tasks_per_core_scale_with_row_count(spark, rows_per_core, tasks_per_core):
    n_cores = spark.sparkContext.defaultParallelism
    repartitioned_df = repartition_across_cores(
        spark.range(0, 100, 1, n_cores),
        tasks_per_core=1,
        n_rows=rows_per_core * n_cores,
    )
    assert (repartitioned_df.rdd.getNumPartitions(), repartitioned_df.count()) == (
        tasks_per_core * n_cores,
        100,
    )


def test_cached_dataframe_is_unpersisted_after_error(spark):
    df = spark.range(17)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useDisk
        raise ZeroDivisionError
    assert not df.storageLevel.useDisk
