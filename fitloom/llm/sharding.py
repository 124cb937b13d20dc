"""Splits documents into contiguous shards of nearly equal size using a prefix sum of their byte lengths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, crc32, expr, length

from fitloom import storage
from fitloom.llm.prefix_sums import with_prefix_sums
from fitloom.llm.rows import doc_id, row_key, stage_with_row_ids, text_or_empty


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return `doc_id`, `key` (the `row_key`), `size`, `text_crc32`, `shard` and `slot` for each input row.

    A document's size is its UTF-8 length plus one separator byte. Documents are ordered by id, the total byte range is
    split into `num_shards` equal parts, and each document goes to the shard containing its midpoint. Shard sizes thus
    differ from the mean by at most the largest document. `slot` is the 0-based position within a shard. Texts are read
    once and not shuffled.

    Null texts are treated as empty, and null ids sort last. Duplicate ids are ordered by text hash, and duplicate rows
    each get a slot. A text larger than a shard may leave a shard empty. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    text_bytes = text_or_empty().cast("binary")
    doc_sizes = docs.select(
        doc_id(),
        row_key().alias("key"),
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    order_by = [asc_nulls_last("doc_id"), "key.text_hash", "row"]
    doc_offsets = with_prefix_sums(
        stage_with_row_ids(doc_sizes, "sizes"), order_by, "size"
    )
    # Use decimal because byte offset times shard count can overflow 64 bits.
    shard = expr(
        f"int(CAST(2 * offset + size AS decimal(20, 0)) * {num_shards:d} div (2 * total))"
    )
    sharded = doc_offsets.withColumn("shard", shard)
    first_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    slot = col("rank") - col("first_rank")
    return sharded.join(broadcast(first_ranks), "shard").select(
        *doc_sizes.columns, "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, num_shards: int, path: str) -> DataFrame:
    """Write `doc_id`, `text` and `slot` as Parquet partitioned by `shard`, and return the saved table.

    Rows are assigned by `assign_shards`. Multiple tasks write each shard; each file holds a sorted range of its slots.
    """
    assignments = storage.stage(assign_shards(docs, num_shards), "shard-places")
    texts = docs.select(
        row_key().alias("key"), text_or_empty().alias("text")
    ).dropDuplicates(["key"])
    sharded = assignments.join(texts, "key").select("shard", "slot", "doc_id", "text")
    return storage.save(sharded.orderBy("shard", "slot"), path, partition_by="shard")
