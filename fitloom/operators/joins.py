"""Lookup joins that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from fitloom import storage
from fitloom.functions.columns import column

MAX_BROADCAST_ROWS = 100_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner or left join `df` to a narrow lookup table with one row per join key.

    A lookup with at most `max_broadcast_rows` rows is broadcast. For a larger one, only the hot keys are broadcast
    and the rest use a shuffle join. A hot key accounts for more than 1 / `max_broadcast_rows` of the rows in `df`,
    so the number of hot keys cannot exceed the limit. Key frequencies cannot be computed in advance for a
    streaming DataFrame, so it uses a regular join when the lookup is large.
    """
    lookup_head = lookup_df.limit(max_broadcast_rows + 1).toArrow()
    if lookup_head.num_rows <= max_broadcast_rows:
        return df.join(
            broadcast(df.sparkSession.createDataFrame(lookup_head, lookup_df.schema)),
            key,
            how,
        )

    lookup_df = storage.stage(lookup_df, "lookup")
    if df.isStreaming:
        return df.join(lookup_df, key, how)
    key_counts_df = df.groupBy(column(key)).agg(count("*").alias("_rows"))
    frequent_keys_df = key_counts_df.filter(
        col("_rows") > df.count() // max_broadcast_rows
    ).drop("_rows")
    hot_keys_df = broadcast(storage.stage(frequent_keys_df, "hot-keys"))
    skewed_df = df.join(hot_keys_df, key, "left_semi").join(
        broadcast(lookup_df.join(hot_keys_df, key, "left_semi")), key, how
    )
    non_skewed_df = df.join(hot_keys_df, key, "left_anti").join(lookup_df, key, how)
    return skewed_df.unionByName(non_skewed_df)
