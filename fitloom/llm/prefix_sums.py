"""Global prefix sums computed from per-partition totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, row_number, spark_partition_id

from fitloom import storage


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], weight_col: str
) -> DataFrame:
    """Add `rank` (count of preceding rows), `offset` (their summed weight) and `total` (the weight of all rows).

    `order_by` must have no ties. Running sums are computed within range partitions. Only the totals, one row per
    partition, pass through a single task and are broadcast.
    """
    partitioned = storage.stage(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    totals = partitioned.groupBy("_range").agg(
        count("*").alias("_rows"), F.sum(weight_col).alias("_weight")
    )
    cumulative_window = Window.orderBy("_range")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = totals.select(
        "_range",
        (F.sum("_rows").over(cumulative_window) - col("_rows")).alias("_first_rank"),
        (F.sum("_weight").over(cumulative_window) - col("_weight")).alias(
            "_first_offset"
        ),
        F.sum("_weight").over(global_window).alias("total"),
    )
    partition_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(partition_offsets), "_range").select(
        *df.columns,
        (col("_first_rank") + row_number().over(partition_window) - 1).alias("rank"),
        (
            col("_first_offset")
            + F.sum(weight_col).over(partition_window)
            - col(weight_col)
        ).alias("offset"),
        "total",
    )
