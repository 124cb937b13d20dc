"""Detect benchmark contamination using a size-partitioned MinHash containment search.

Containment is the fraction of a benchmark item's distinct word shingles that appear in a document. A fixed-length
MinHash sketch would miss a short item in a long document because their Jaccard similarity is very low. Items are
therefore partitioned by size, and each partition has its own bottom-k sketches:

- An item's sketch holds its k smallest shingle hashes. k is derived from the partition's upper size bound and exceeds
  the number of shingles a match may be missing. Hashes common to many items are ranked last.
- A document's sketch holds all its hashes up to the partition's cutoff, the largest hash in any of its item sketches,
  so it grows with the document. Partitions whose items are too large for the document are skipped.

A pair becomes a candidate if at most the allowed number of sketch hashes is missing, so there are no false negatives.
Candidates are then verified against the actual shingles.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fitloom import storage
from fitloom.llm.rows import (
    select_filter_keys,
    row_key,
    stage_with_row_ids,
    text_or_empty,
    drop_rows_by_key,
)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Minimum number of matching sketch hashes, so that a single common phrase does not produce a candidate.
MIN_SKETCH_MATCHES = 2
# A shingle in more items than this (e.g. boilerplate) would fan out the join for every document that contains it.
MAX_ITEMS_PER_SHINGLE = 8
# Shorter phrases are too common to indicate contamination when found inside a longer text.
MIN_PHRASE_WORDS = 3
MAX_BROADCAST_BYTES = 64 << 20
BYTES_PER_INDEX_ROW = 64


@dataclass(frozen=True)
class BenchmarkIndex:
    """Index of benchmark items with their shingles and sketches, plus a summary row per size partition."""

    items: DataFrame
    partitions: Sequence[Row]
    broadcast: bool

    @classmethod
    def build(
        cls,
        benchmark: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> "BenchmarkIndex":
        """Index a table of `item_id` and `text`. Indexes larger than `max_broadcast_bytes` use a shuffle join.

        Words are lowercased runs of letters and digits. An item shorter than a shingle is matched as a single phrase;
        below `MIN_PHRASE_WORDS`, it matches only documents with no other words. Items with no words or null text
        never match. Duplicate rows count once, and ids may be null or non-unique.
        """
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {threshold}."
            )

        def get_min_matches(size: Column) -> Column:
            return ceil(size * lit(threshold).cast("decimal(10, 9)")).cast("int")

        n_words = F.size("words")
        size = F.size("shingles")
        width = when(
            n_words.between(MIN_PHRASE_WORDS, shingle_words), n_words
        ).otherwise(shingle_words)
        size_bound = F.pow(lit(2), ceil(log2(size))).cast("int")
        sketch_length = size_bound - get_min_matches(size_bound) + MIN_SKETCH_MATCHES
        shingles = array_distinct(
            transform(_shingle_starts(), lambda start: array_join(_shingle(start), " "))
        )
        hashes = array_distinct(
            transform(_shingle_starts(), lambda start: xxhash64(_shingle(start)))
        )
        items = (
            benchmark.select("item_id", _words().alias("words"))
            .filter(n_words > 0)
            .distinct()
            .withColumn("width", width)
            .withColumns({"shingles": shingles, "hashes": hashes})
            .withColumns(
                {
                    "size": size,
                    "size_bound": size_bound,
                    "required": get_min_matches(size),
                }
            )
        )
        items = stage_with_row_ids(items.drop("words"), "benchmark").withColumnRenamed(
            "row", "item"
        )
        items = storage.stage(
            _with_sketches(items, sketch_length), "benchmark-sketches"
        )
        item_bytes = (
            octet_length(array_join("shingles", " "))
            + col("size") * BYTES_PER_INDEX_ROW
        )
        partitions = items.groupBy("width", "size_bound").agg(
            F.max(array_max("sketch")).alias("cutoff"),
            F.min("required").alias("fewest_shingles"),
            F.sum(item_bytes).alias("bytes"),
        )
        summary = partitions.collect()
        return cls(
            items,
            summary,
            sum(partition.bytes for partition in summary) <= max_broadcast_bytes,
        )

    def find_leaks(self, docs: DataFrame) -> DataFrame:
        """Return one row per document-item match: `doc_id`, `item_id`, `containment` and `key` (see `row_key`).

        Documents are never truncated, and null or empty texts never match. Rows with duplicate or null ids are
        evaluated independently by their text, and duplicate rows are reported once. Empty input or an empty
        benchmark returns no rows.
        """
        texts = docs.select(row_key().alias("key"), "text")
        return self._verified(
            texts, storage.stage(self._candidates(texts), "leak-candidates")
        )

    def drop_leaks(self, docs: DataFrame) -> DataFrame:
        """Drop documents flagged by `find_leaks`, preserving all columns."""
        return drop_rows_by_key(
            docs, storage.stage(self.find_leaks(docs).select("key"), "leaks")
        )

    def _candidates(self, texts: DataFrame) -> DataFrame:
        """Return (`key`, `item`) pairs with enough sketch overlap. The scan stage emits only matching hashes."""
        sketches = _explode_shingles(texts, self._probes()).select(
            "key", "cutoff", xxhash64("shingle").alias("hash")
        )
        min_matches = F.size("sketch") - (col("size") - col("required"))
        index = self.items.select(
            "item", min_matches.alias("agreement"), explode("sketch").alias("hash")
        )
        matched_hashes = sketches.filter("hash <= cutoff").join(
            self._hinted(index), "hash"
        )
        pairs = matched_hashes.groupBy("key", "item", "agreement").agg(
            count_distinct("hash").alias("agreed")
        )
        return pairs.filter("agreed >= agreement").select("key", "item")

    def _verified(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Verify candidates by exact shingle overlap. Each document is shingled once for all its candidate items."""
        item_shingles = self.items.select(
            "item", "item_id", "size", "required", explode("shingles").alias("shingle")
        )
        doc_shingles = _explode_shingles(
            texts.join(select_filter_keys(candidates), "key", "left_semi"),
            self._probes(),
        )
        hits = (
            doc_shingles.select("key", array_join("shingle", " ").alias("shingle"))
            .join(self._hinted(item_shingles.select("shingle")), "shingle", "left_semi")
            .distinct()
        )
        overlap = candidates.join(self._hinted(item_shingles), "item").join(
            hits, ["key", "shingle"], "left_semi"
        )
        matches = (
            overlap.groupBy("key", "item", "item_id", "size", "required")
            .count()
            .filter("count >= required")
        )
        return matches.select(
            "key.doc_id",
            "item_id",
            (col("count") / col("size")).alias("containment"),
            "key",
        )

    def _probes(self) -> Column:
        """Return the maximum `cutoff` per shingle `width` over the partitions the document is long enough to match."""
        probes = []
        for width in sorted({partition.width for partition in self.partitions}):
            n_shingles = greatest(F.size("words") - width + 1, lit(1))
            cutoffs = [
                when(
                    n_shingles >= partition.fewest_shingles,
                    lit(partition.cutoff).cast("long"),
                )
                for partition in self.partitions
                if partition.width == width
            ]
            probes.append(
                struct(
                    lit(width).alias("width"), reduce(greatest, cutoffs).alias("cutoff")
                )
            )
        return array(*probes).cast("array<struct<width: int, cutoff: long>>")

    def _hinted(self, index: DataFrame) -> DataFrame:
        return F.broadcast(index) if self.broadcast else index


def _with_sketches(items: DataFrame, sketch_length: Column) -> DataFrame:
    """Replace each item's `hashes` with its bottom-k `sketch`."""
    item_hashes = items.select("item", explode("hashes").alias("hash"))
    hash_flags = item_hashes.groupBy("hash").agg(
        (count("*") > MAX_ITEMS_PER_SHINGLE).alias("is_common")
    )
    sorted_hashes = sort_array(collect_list(struct("is_common", "hash")))["hash"]
    ranked = (
        item_hashes.join(hash_flags, "hash")
        .groupBy("item")
        .agg(sorted_hashes.alias("sketch"))
    )
    return (
        items.drop("hashes")
        .join(ranked, "item")
        .withColumn("sketch", F.slice("sketch", 1, sketch_length))
    )


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0)


def _shingle_starts() -> Column:
    return sequence(lit(1), greatest(F.size("words") - col("width") + 1, lit(1)))


def _shingle(start: Column) -> Column:
    return F.slice("words", start, col("width"))


def _explode_shingles(texts: DataFrame, probes: Column) -> DataFrame:
    """Explode documents into one (`key`, `cutoff`, `shingle`) row per position and probed shingle width."""
    doc_probes = texts.select("key", _words().alias("words")).select(
        "key", "words", inline(probes)
    )
    positions = doc_probes.filter("cutoff IS NOT NULL").withColumn(
        "start", explode(_shingle_starts())
    )
    return positions.select("key", "cutoff", _shingle(col("start")).alias("shingle"))
