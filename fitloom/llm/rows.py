"""Row keys and skew-aware joins for tables that may have null ids, duplicate ids or hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from fitloom import storage

HOT_KEY_ROW_THRESHOLD = 200
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_KEYS = 1_000_000


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return text that is safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def row_key() -> Column:
    """Return a non-null document key that is stable across scans and distinguishes texts sharing an id."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash"))


def deterministic_uniform() -> Column:
    """Hash each document id to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(doc_id()), 11) / float(1 << 53)


def stage_with_row_ids(
    df: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Stage `df` with a unique `row` id for tie-breaking. Once written, the ids are stable across retries."""
    return storage.stage(
        df.withColumn("row", monotonically_increasing_id()), label, compression
    )


def join_groups(
    df: DataFrame, groups: DataFrame, join_key: str, spread_by: str, name: str = "group"
) -> DataFrame:
    """Left join `groups` on `join_key` = `groups.key`, adding the match as the struct `name` (null if unmatched).

    `groups` has one narrow row per `key`, including the group's `size`. Up to `MAX_HOT_KEYS` of the largest groups
    use a broadcast join, and their rows are salted by `spread_by` to avoid shuffle skew.
    """
    lookup = groups.select(
        col("key").alias("_key"), struct(*groups.drop("key").columns).alias("_cold")
    )
    largest_groups = lookup.filter(col("_cold.size") >= HOT_KEY_ROW_THRESHOLD).orderBy(
        desc("_cold.size"), "_key"
    )
    hot_groups = largest_groups.limit(MAX_HOT_KEYS).toDF("_hot_key", "_hot")
    salt = when(col("_hot").isNotNull(), F.hash(spread_by)).otherwise(0)
    salted_condition = struct(col(join_key).alias("key"), salt.alias("salt")) == expr(
        "struct(_key AS key, 0 AS salt)"
    )
    joined = df.join(
        broadcast(hot_groups), col(join_key) == col("_hot_key"), "left"
    ).join(lookup, salted_condition, "left")
    return joined.select(*df.columns, coalesce("_hot", "_cold").alias(name))


def select_filter_keys(keys: DataFrame) -> DataFrame:
    """Select a staged table's fixed-width `key` column for a filter join: broadcast if small, otherwise shuffled."""
    return (
        broadcast(keys.select("key"))
        if keys.count() <= MAX_BROADCAST_KEYS
        else keys.select("key")
    )


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose `row_key` is in `select_filter_keys(keys)`, preserving all columns."""
    return (
        _wrap_in_struct(docs)
        .join(select_filter_keys(keys), "key", "left_anti")
        .select("document.*")
    )


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter `docs` by `decisions`, which has a `key` (the `row_key`) and a `kept` flag for each row.

    Only keys with a dropped row are joined. If such a key also has a kept row, it is deduplicated to one row.
    """
    key_decisions = decisions.groupBy("key").agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    affected_keys = storage.stage(key_decisions.filter("NOT all_stay"), "dropped")
    unaffected_docs = drop_rows_by_key(docs, affected_keys)
    duplicate_keys = affected_keys.filter("one_stays")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    deduplicated = (
        _wrap_in_struct(docs)
        .join(select_filter_keys(duplicate_keys), "key", "left_semi")
        .dropDuplicates(["key"])
    )
    return unaffected_docs.union(deduplicated.select("document.*"))


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the caller's columns in a struct next to the row key to avoid column name collisions."""
    return docs.select(row_key().alias("key"), struct("*").alias("document"))
