"""Exact deduplication using a 128-bit content hash with byte-for-byte verification."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    md5,
    regexp_replace,
    row_number,
    struct,
    unhex,
    when,
)

from fitloom import storage
from fitloom.llm.rows import (
    MAX_BROADCAST_KEYS,
    doc_id,
    join_groups,
    filter_kept_rows,
    row_key,
    stage_with_row_ids,
    text_or_empty,
)

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def squeeze_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return regexp_replace(text, IRREGULAR_WHITESPACE_PATTERN, " ")


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest as binary."""
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    tag: Column | None = None,
    normalise: Callable[[Column], Column] = squeeze_spaces,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Identify exact duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `tag` for each input row.

    Rows are grouped by their text after `normalise`, and the row with the smallest id in each group is kept. `tag`
    is an expression over the input that is passed through to the output; it defaults to `row_key`. Distinct texts
    are never merged, even if their `content_hash` values collide.

    Null text is treated as empty, and texts are compared in full. Null ids sort last. Among tied rows, including
    identical rows, exactly one is kept and all count toward `group_size`. Empty input returns no rows.
    """
    texts = docs.select(
        doc_id(),
        (row_key() if tag is None else tag).alias("tag"),
        normalise(text_or_empty()).cast("binary").alias("content"),
    ).withColumn("key", content_hash(col("content")))
    members, groups = _group_by_key(texts)
    collisions = storage.stage(_find_hash_collisions(texts, groups), "collisions")
    if not collisions.isEmpty():
        members, groups = _group_by_key(_resolve_hash_collisions(texts, collisions))

    is_unique = col("group").isNull()
    return join_groups(members, groups, "key", spread_by="row").select(
        "doc_id",
        when(is_unique, col("doc_id"))
        .otherwise(col("group.keeper.doc_id"))
        .alias("keep_id"),
        coalesce("group.size", lit(1)).alias("group_size"),
        (is_unique | (col("row") == col("group.keeper.row"))).alias("kept"),
        "tag",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = squeeze_spaces
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all columns unchanged."""
    return filter_kept_rows(
        docs,
        find_exact_duplicates(docs, normalise=normalise).select(
            col("tag").alias("key"), "kept"
        ),
    )


def _group_by_key(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all rows without their content, and the size and canonical row of each duplicate group."""
    members = stage_with_row_ids(texts.drop("content"), "hashes")
    canonical_row = F.min(struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row"))
    groups = (
        members.groupBy("key")
        .agg(count("*").alias("size"), canonical_row.alias("keeper"))
        .filter("size > 1")
    )
    return members, storage.stage(groups, "copies")


def _find_hash_collisions(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return hash keys shared by distinct texts. Each task deduplicates its texts before the shuffle.

    Rows with a unique hash are filtered out first if the duplicate keys can be broadcast, avoiding an extra shuffle.
    """
    if groups.count() <= MAX_BROADCAST_KEYS:
        texts = texts.join(broadcast(groups.select("key")), "key", "left_semi")
    return (
        texts.select("key", "content")
        .distinct()
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key")
    )


def _resolve_hash_collisions(texts: DataFrame, collisions: DataFrame) -> DataFrame:
    """Disambiguate colliding keys by appending each text's rank among the distinct texts with that key."""
    variants = (
        texts.join(collisions, "key", "left_semi").select("key", "content").distinct()
    )
    rank = row_number().over(Window.partitionBy("key").orderBy("content"))
    ranked_variants = storage.stage(
        variants.withColumn("variant", rank.cast("string").cast("binary")), "variants"
    )
    resolved_key = coalesce(concat("key", "variant"), "key")
    return (
        texts.join(ranked_variants, ["key", "content"], "left")
        .withColumn("key", resolved_key)
        .drop("variant")
    )
