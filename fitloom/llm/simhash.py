"""SimHash near-duplicate detection, with candidate generation by the pigeonring principle (Qin and Xiao, 2018).

Split a fingerprint's bits into a ring of m segments. If two fingerprints are within Hamming distance d, there is a
starting segment from which every chain of l consecutive segments differs in at most l * d / m bits. These budgets let
only a few segments of the chain differ, so the rest form an equi-join key. Candidate pairs that share a key must
satisfy every prefix budget of the chain before their full Hamming distance is computed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, batched, combinations, islice, repeat
from operator import and_, or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from fitloom import storage
from fitloom.functions.columns import typed_literal
from fitloom.llm.components import connected_components
from fitloom.llm.rows import (
    doc_id,
    join_groups,
    filter_kept_rows,
    row_key,
    stage_with_row_ids,
    text_or_empty,
)
from fitloom.operators.blocks import repartition_across_cores

BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_536


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a UTF-8 text: the bits set in over half its shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than `shingle_words` words is a
    single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    bit_counts = np.zeros(BITS, np.int64)
    for digests in batched(
        map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)), SHINGLE_BATCH_SIZE
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(digests), np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()
    )


@dataclass(frozen=True)
class Chain:
    """A candidate filter: fingerprints must match on the `fixed` bitmask and be within budget on all `prefixes`."""

    fixed: int
    prefixes: tuple[int, ...]


@dataclass(frozen=True)
class Ring:
    """Generates the chains needed to find all pairs within Hamming distance `max_distance`."""

    max_distance: int

    @property
    def segments(self) -> int:
        """The segment count, chosen so that a chain's budget grows by one bit every two segments."""
        return 2 * self.max_distance + 1

    @property
    def budgets(self) -> list[int]:
        """The maximum differing bits for each prefix length. The whole ring is covered by the full distance check."""
        return [
            length * self.max_distance // self.segments
            for length in range(1, max(self.segments, 2))
        ]

    def chains(self, equal_mask: int = 0) -> Iterator[Chain]:
        """Yield chains for fingerprints known to match on `equal_mask`, building the ring from the remaining bits."""
        free_bits = [1 << bit for bit in range(BITS) if not equal_mask >> bit & 1]
        boundaries = [
            len(free_bits) * i // self.segments for i in range(self.segments + 1)
        ]
        segment_masks = [
            sum(free_bits[start:end]) for start, end in zip(boundaries, boundaries[1:])
        ]
        budgets = self.budgets
        for start in range(self.segments):
            chain = (segment_masks[start:] + segment_masks[:start])[: len(budgets)]
            for differing in combinations(range(len(chain)), budgets[-1]):
                if all(
                    budgets[i] >= min_distance
                    for min_distance, i in enumerate(differing, 1)
                ):
                    fixed_mask = sum(
                        segment for i, segment in enumerate(chain) if i not in differing
                    )
                    yield Chain(equal_mask | fixed_mask, tuple(accumulate(chain, or_)))


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 256
) -> DataFrame:
    """Return every pair (`low`, `high`) of distinct `fingerprint` values within `max_distance` bits, at least once.

    Buckets with more than `max_bucket_size` fingerprints are not self-joined. Instead, a new ring is built from the
    bits that can still differ, which splits them into smaller buckets without missing any pair.
    """
    ring = Ring(max_distance)
    # A bucket with more distinct values than this has a free bit per segment, so splitting always makes progress.
    max_bucket_size = max(max_bucket_size, 1 << ring.segments)
    chains = list(ring.chains())
    fanout = len(chains)
    pending = fingerprints.select("fingerprint", lit(0).alias("parent"))
    pair_dfs = []
    while True:
        bucketed = _assign_buckets(pending, chains, fanout)
        oversized = (
            bucketed.groupBy("chain", "bucket")
            .count()
            .filter(col("count") > max_bucket_size)
            .drop("count")
        )
        oversized = storage.stage(oversized, "crowded-buckets")
        parents = sorted(
            row.chain for row in oversized.select("chain").distinct().collect()
        )
        within_limit = (
            bucketed.join(oversized, ["chain", "bucket"], "left_anti")
            if parents
            else bucketed
        )
        pair_dfs.append(_join_within_buckets(within_limit, chains, ring))
        if not parents:
            return reduce(DataFrame.unionByName, pair_dfs)
        parent = (
            array_position(typed_literal(parents, "array<int>"), col("chain")).cast(
                "int"
            )
            - 1
        )
        overflow = bucketed.join(oversized, ["chain", "bucket"], "left_semi").select(
            "fingerprint", parent.alias("parent")
        )
        pending = storage.stage(overflow, "crowded-fingerprints")
        chains = [
            chain
            for parent_id in parents
            for chain in ring.chains(chains[parent_id].fixed)
        ]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed long), `component_id`, `kept` and `key` (`row_key`) for each input row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. `component_id` is the smallest
    id in the connected component, and that row is kept. Fingerprints are deduplicated first, so exact duplicates
    generate no pairs.

    Null and empty texts have fingerprint zero and are matched normally; long texts are not truncated. Null ids sort
    last, so `component_id` is null only if every id in the component is. Exactly one row is kept among ties, including
    duplicate rows. Empty input returns no rows.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = np.fromiter(
            (fingerprint(text.as_py(), shingle_words) for text in texts),
            np.uint64,
            len(texts),
        )
        return pa.array(values.view(np.int64))

    texts = repartition_across_cores(
        docs.select(
            doc_id(),
            row_key().alias("key"),
            text_or_empty().cast("binary").alias("text"),
        )
    )
    hashed_docs = stage_with_row_ids(
        texts.select(
            "doc_id", "key", compute_fingerprints("text").alias("fingerprint")
        ),
        "fingerprints",
    )
    representative = F.min(struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row"))
    nodes = hashed_docs.groupBy("fingerprint").agg(
        count("*").alias("size"), representative.alias("keeper")
    )
    nodes = storage.stage(nodes, "distinct-fingerprints")
    groups = _select_component_representatives(
        nodes, connected_components(find_close_pairs(nodes, max_distance))
    )

    is_singleton = col("group").isNull()
    return join_groups(hashed_docs, groups, "fingerprint", spread_by="row").select(
        "doc_id",
        "fingerprint",
        when(is_singleton, col("doc_id"))
        .otherwise(col("group.keeper.doc_id"))
        .alias("component_id"),
        (is_singleton | (col("row") == col("group.keeper.row"))).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per component, as selected by `find_near_duplicates`, with all columns unchanged."""
    return filter_kept_rows(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def _assign_buckets(
    fingerprints: DataFrame, chains: list[Chain], fanout: int
) -> DataFrame:
    """Explode each fingerprint into one row per child `chain` of its `parent`, with its `bucket` for that chain."""
    first_chain = col("parent") * fanout
    exploded = fingerprints.select(
        "fingerprint",
        explode(sequence(first_chain, first_chain + fanout - 1)).alias("chain"),
    )
    fixed_mask = typed_literal(
        _to_signed_int64(chain.fixed for chain in chains), "array<long>"
    )[col("chain")]
    return exploded.withColumn("bucket", col("fingerprint").bitwiseAND(fixed_mask))


def _join_within_buckets(
    bucketed: DataFrame, chains: list[Chain], ring: Ring
) -> DataFrame:
    """Self-join each bucket. The join condition checks prefix budgets, then full distance, to emit only close pairs."""
    diff_bits = col("low").bitwiseXOR(col("high"))
    prefix_masks = typed_literal(
        [_to_signed_int64(chain.prefixes) for chain in chains], "array<array<long>>"
    )[col("chain")]
    within_budgets = [
        bit_count(diff_bits.bitwiseAND(prefix_masks[i])) <= budget
        for i, budget in enumerate(ring.budgets)
        if budget
    ]
    is_close = reduce(
        and_,
        [
            col("low") < col("high"),
            *within_budgets,
            bit_count(diff_bits) <= ring.max_distance,
        ],
    )
    low_df, high_df = (
        bucketed.withColumnRenamed("fingerprint", side) for side in ("low", "high")
    )
    return (
        low_df.join(high_df, ["chain", "bucket"]).filter(is_close).select("low", "high")
    )


def _select_component_representatives(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the row count and component representative for each duplicated or connected fingerprint (`key`)."""
    node_roots = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    node_roots = node_roots.filter("size > 1 OR root IS NOT NULL").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    node_roots = storage.stage(node_roots, "roots")
    components = node_roots.groupBy(col("root").alias("key")).agg(
        count("*").alias("size"), F.min("keeper").alias("keeper")
    )
    resolved = join_groups(node_roots, components, "root", spread_by="fingerprint")
    return storage.stage(
        resolved.select(col("fingerprint").alias("key"), "size", "group.keeper"),
        "near-copies",
    )


def _to_signed_int64(masks: Iterable[int]) -> list[int]:
    return np.array(list(masks), np.uint64).view(np.int64).tolist()
