"""Scalable row numbering and deduplication that avoid windows over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from fitloom import storage
from fitloom.functions.columns import column


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers ordered by `order_by` and partitioned by the `within` columns, which must be non-null.

    Unlike `row_number`, this uses range partitioning to distribute even a single large group across many tasks.
    """
    sorted_df = df.orderBy(*within, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    return add_presorted_row_numbers(sorted_df, output_col, "_range", within).drop(
        "_range"
    )


def add_presorted_row_numbers(
    df: DataFrame,
    output_col: str,
    run_col: str,
    within: Sequence[str] = (),
    reused: bool = False,
) -> DataFrame:
    """Add 1-based row numbers to presorted data. Each sorted run must be contiguous within a single partition.

    `run_col` orders the runs within a group. The window operates only on run sizes, not individual rows. Set
    `reused` to also stage those sizes, so they are not recomputed each time the result is used.
    """
    staged_df = storage.stage(
        df.withColumn("_position", monotonically_increasing_id()), "numbered"
    )
    runs_df = staged_df.groupBy(*within, run_col).agg(
        count("*").alias("_size"), F.max("_position").alias("_last")
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*within).orderBy(run_col))
    offsets_df = runs_df.select(
        *within, run_col, (cumulative_count - col("_last")).alias("_shift")
    )
    joined_df = staged_df.join(
        storage.stage(offsets_df, "run-sizes") if reused else offsets_df,
        [*within, run_col],
    )
    return joined_df.select(
        *map(column, df.columns), expr("_position + _shift").alias(output_col)
    )


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows by `order_by`, with a leading 1-based `place` column. Each task keeps at most `n` rows."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("place"), "*")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values. Nulls sort lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(
        struct(*map(column, non_key_cols)), struct(*map(column, order_by))
    )
    latest_df = df.groupBy(*map(column, keys)).agg(latest_row.alias("_winner"))
    return latest_df.select(*map(column, keys), "_winner.*").select(
        *map(column, df.columns)
    )


def merge_latest_rows(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Upsert using `get_latest_rows`. `target_df` must have unique keys and is not shuffled if `updates_df` is small."""
    updated_keys_df = updates_df.select(*map(column, keys)).distinct()
    candidates_df = target_df.join(
        updated_keys_df, list(keys), "left_semi"
    ).unionByName(updates_df)
    return target_df.join(updated_keys_df, list(keys), "left_anti").unionByName(
        get_latest_rows(candidates_df, keys, order_by)
    )
