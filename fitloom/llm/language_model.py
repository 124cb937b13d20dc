"""Document scoring with a class-based neural language model trained on the corpus itself.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. A token's probability
is the `LogBilinear` probability of its class given the previous two tokens, times its smoothed probability within the
class. The most frequent words each get their own class, and the rest are bucketed by suffix hash. This keeps the
network size fixed, while the vocabulary retains every word in the corpus and remains a distributed table.

Texts are grouped into dictionary-encoded blocks, so only each block's distinct words are joined to the vocabulary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    length,
    lit,
    pmod,
    right,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fitloom import storage
from fitloom.llm.log_bilinear import (
    LEARNING_RATE,
    START_CLASS,
    LogBilinear,
    build_trigrams,
)
from fitloom.llm.rows import doc_id, valid_utf8_text
from fitloom.llm.tasks import (
    lengths_to_offsets,
    slice_by_bytes,
    pack_binary,
    broadcast_to_workers,
    split_batches,
    unpack_binary,
)
from fitloom.llm.words import split_words
from fitloom.operators.blocks import repartition_across_cores
from fitloom.operators.ranking import get_top_n_rows

END_TOKEN = ""
UNKNOWN_CLASS = START_CLASS + 1
SMOOTHING = 0.5
SUFFIX_LENGTH = 3
MAX_FREQUENT_WORD_LENGTH = 100
MAX_CLASSES = 4096
BLOCK_BYTES = 40 << 20
BATCH_BYTES = 2 << 20
# Each block contains one row per text and one row per distinct word.
BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        **{"doc_id": pa.int64(), "learn": pa.bool_(), "slots": pa.binary()},
        **{"slot": pa.int32(), "word": pa.string(), "count": pa.int64()},
    }
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Hyperparameters for the network size and the number of splits (`shares`) in the single training epoch."""

    frequent_words: int = 1022
    ending_classes: int = 1024
    dimensions: int = 24
    shares: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_classes > MAX_CLASSES:
            raise ValueError(
                f"A worker holds a normaliser for each pair of classes; use at most {MAX_CLASSES}."
            )

    @property
    def n_classes(self) -> int:
        return UNKNOWN_CLASS + 1 + self.frequent_words + self.ending_classes


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model: the vocabulary (`word`, `count`, `word_class`), raw and smoothed token totals, and network."""

    vocabulary: DataFrame
    train_tokens: int
    total_mass: float
    network: LogBilinear

    @classmethod
    def fit_and_score(
        cls,
        docs_df: DataFrame,
        learn_from: Column | None = None,
        settings: LanguageModelConfig = LanguageModelConfig(),
    ) -> tuple["LanguageModel", DataFrame]:
        """Train on every token of the rows matching `learn_from` (all rows by default), then `score` every row.

        Training and scoring share a single scan of the texts. Rows are not deduplicated. With no training rows, every
        token is out of vocabulary and all scores are 0.
        """
        blocks_df = _stage_blocks(
            docs_df,
            lit(True) if learn_from is None else coalesce(learn_from, lit(False)),
        )
        vocab_df = _build_vocabulary(blocks_df, settings)
        masses, train_tokens = _compute_class_masses(vocab_df, settings)
        encoded_df = _encode_token_classes(
            blocks_df, vocab_df, masses.sum(), settings.shares
        )
        network = LogBilinear.untrained(
            masses / masses.sum(), settings.dimensions, settings.seed
        )
        for split_id in range(settings.shares):
            network = _train(
                network,
                encoded_df.where(col("share") == split_id),
                split_id,
                settings.seed,
            )
        model = cls(vocab_df, train_tokens, masses.sum(), network)
        return model, model._scores(encoded_df)

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return the unigram and neural log10 probabilities of the full text for each input row.

        Output columns are `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
        `base_score` (smoothed unigram model) and `score` (neural model). Both scores are normalised over the
        training vocabulary plus one unknown token.

        Null or empty texts contain only the end-of-text token, and long texts are not truncated. Null ids, duplicate
        ids and duplicate rows are preserved. Empty input returns no rows.
        """
        return self._scores(
            _encode_token_classes(
                _stage_blocks(docs_df, lit(False)),
                self.vocabulary,
                self.total_mass,
                n_shares=1,
            )
        )

    def _scores(self, encoded_df: DataFrame) -> DataFrame:
        get_network = broadcast_to_workers(encoded_df.sparkSession, self.network)

        @arrow_udf("double")
        def compute_context_gain(packed_classes: pa.Array) -> pa.Array:
            gains = []
            for rows in slice_by_bytes(packed_classes, BATCH_BYTES):
                classes, bounds = unpack_binary(packed_classes[rows], np.int16)
                gains.append(
                    np.add.reduceat(
                        get_network().log_ratios(build_trigrams(classes, bounds)),
                        bounds[:-1],
                        dtype=float,
                    )
                )
            return pa.array(np.concatenate(gains) / math.log(10))

        return encoded_df.select(
            "doc_id",
            (~col("learn")).alias("held_out"),
            "n_tokens",
            "n_known",
            lit(self.train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            (col("base_score") + compute_context_gain("classes")).alias("score"),
        )


def _stage_blocks(docs_df: DataFrame, is_train: Column) -> DataFrame:
    """Tokenize the documents and materialise them as a staging table with `BLOCK_SCHEMA`."""
    texts_df = repartition_across_cores(
        docs_df.select(doc_id(), is_train.alias("learn"), valid_utf8_text())
    )
    return storage.stage(
        texts_df.mapInArrow(_tokenize_into_blocks, from_arrow_schema(BLOCK_SCHEMA)),
        "blocks",
        compression="zstd",
    )


def _tokenize_into_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's texts as dictionary indices (`slots`), followed by its dictionary with training counts."""
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, block in enumerate(
        split_batches(batches, "text", BLOCK_BYTES), first_block_id
    ):
        words, indices, n_tokens = _dictionary_encode_tokens(block["text"])
        train_mask = np.repeat(block["learn"].to_numpy(zero_copy_only=False), n_tokens)
        counts = np.bincount(indices[train_mask], minlength=len(words))
        packed_indices = pack_binary(indices, lengths_to_offsets(n_tokens))
        text_rows = _build_block_batch(
            block_id, doc_id=block["doc_id"], learn=block["learn"], slots=packed_indices
        )
        yield from split_batches([text_rows], "slots", BATCH_BYTES)
        word_rows = _build_block_batch(
            block_id,
            slot=np.arange(len(words), dtype=np.int32),
            word=words,
            count=counts,
        )
        yield from split_batches([word_rows], "word", BATCH_BYTES // 4)


def _dictionary_encode_tokens(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize the texts and return the token dictionary, each token's index in it, and the token count per text."""
    words, bounds = zip(
        *(
            split_words(pc.ascii_lower(texts[rows]))
            for rows in slice_by_bytes(texts, BATCH_BYTES)
        )
    )
    encoded = pa.chunked_array([[END_TOKEN], *words], pa.string()).dictionary_encode()
    n_words = np.concatenate(list(map(np.diff, bounds)))
    end_token_index, indices = np.split(
        np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks]), [1]
    )
    return (
        encoded.chunks[-1].dictionary,
        np.insert(indices, np.cumsum(n_words), end_token_index),
        n_words + 1,
    )


def _build_block_batch(
    block_id: int, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    columns["block"] = np.full(n_rows, block_id)
    arrays = [
        columns[field.name] if field.name in columns else pa.nulls(n_rows, field.type)
        for field in BLOCK_SCHEMA
    ]
    return pa.record_batch(arrays, schema=BLOCK_SCHEMA)


def _build_vocabulary(blocks_df: DataFrame, settings: LanguageModelConfig) -> DataFrame:
    """Return each `word` in the training data with its `count` and `word_class`."""
    counts_df = storage.stage(
        blocks_df.where("count > 0").groupBy("word").agg(F.sum("count").alias("count")),
        "vocabulary",
    )
    candidates_df = counts_df.where(length("word") <= MAX_FREQUENT_WORD_LENGTH)
    frequent_df = get_top_n_rows(
        candidates_df, [desc("count"), "word"], settings.frequent_words
    ).select("word", "place")
    suffix_bucket = pmod(
        xxhash64(right("word", lit(SUFFIX_LENGTH))), settings.ending_classes
    )
    word_class = UNKNOWN_CLASS + coalesce(
        "place", settings.frequent_words + 1 + suffix_bucket
    )
    ranked_df = counts_df.join(
        broadcast(storage.stage(frequent_df, "frequent-words")), "word", "left"
    )
    return ranked_df.select(
        "word", "count", word_class.cast("short").alias("word_class")
    )


def _compute_class_masses(
    vocab_df: DataFrame, settings: LanguageModelConfig
) -> tuple[np.ndarray, int]:
    """Return the sum of smoothed counts per class and the total number of training tokens."""
    totals = (
        vocab_df.groupBy("word_class")
        .agg(F.sum("count").alias("tokens"), count("*").alias("words"))
        .collect()
    )
    masses = np.zeros(settings.n_classes)
    masses[UNKNOWN_CLASS] = SMOOTHING
    for row in totals:
        masses[row.word_class] = row.tokens + SMOOTHING * row.words
    return masses, sum(row.tokens for row in totals)


def _encode_token_classes(
    blocks_df: DataFrame, vocab_df: DataFrame, total_mass: float, n_shares: int
) -> DataFrame:
    """Encode texts as token `classes` with unigram statistics, and save them partitioned by split (`share`)."""

    def encode_block(texts: pa.Table, words: pa.Table) -> pa.Table:
        # Add a sentinel entry after the last known word. Higher indices are clipped to it and treated as unknown.
        indices = words["slot"].to_numpy()
        counts = np.zeros(indices.max(initial=0) + 2)
        classes = np.full(len(counts), UNKNOWN_CLASS, np.int16)
        counts[indices], classes[indices] = (
            words["count"].to_numpy(),
            words["word_class"].to_numpy(),
        )
        log_probs = np.log10((counts + SMOOTHING) / total_mass)

        def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            tokens, bounds = unpack_binary(batch["slots"], np.int32)
            token_classes = classes.take(tokens, mode="clip")
            return pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "learn": batch["learn"],
                    "n_tokens": np.diff(bounds),
                    "n_known": np.add.reduceat(
                        token_classes != UNKNOWN_CLASS, bounds[:-1], dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(
                        log_probs.take(tokens, mode="clip"), bounds[:-1]
                    ),
                    "classes": pack_binary(token_classes, bounds),
                }
            )

        return pa.Table.from_batches(
            map(encode_batch, split_batches(texts.to_batches(), "slots", BATCH_BYTES))
        )

    known_words_df = (
        blocks_df.select(col("block").alias("of_block"), "slot", "word")
        .join(vocab_df, "word")
        .drop("word")
    )
    texts_df = blocks_df.where("learn IS NOT NULL").select(
        "block", "doc_id", "learn", "slots"
    )
    schema = "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, classes binary"
    encoded_df = (
        texts_df.groupBy("block")
        .cogroup(known_words_df.groupBy("of_block"))
        .applyInArrow(encode_block, schema)
    )
    split_id = when(
        col("learn"), pmod(F.hash("doc_id", "classes"), n_shares)
    ).otherwise(n_shares)
    folder = storage.generate_temp_path(blocks_df.sparkSession, "classed-texts")
    return storage.save(
        encoded_df.withColumn("share", split_id),
        folder,
        partition_by="share",
        compression="zstd",
    )


def _train(
    network: LogBilinear, train_df: DataFrame, split_id: int, seed: int
) -> LogBilinear:
    """Train a replica of the network on each partition, then average the parameters, weighted by token count."""
    get_network = broadcast_to_workers(train_df.sparkSession, network)
    weight_cols = [f"entry_{i}" for i in range(network.weights.shape[1])]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            unpack_binary(batch["classes"], np.int16)
            for batch in split_batches(batches, "classes", BATCH_BYTES)
        )
        rng = np.random.default_rng([seed, split_id, TaskContext.get().partitionId()])
        replica, n_tokens = get_network().train(
            (build_trigrams(*chunk) for chunk in chunks),
            LEARNING_RATE / (1 + split_id),
            rng,
        )
        if n_tokens:
            columns = [
                np.arange(len(replica.weights)),
                np.full(len(replica.weights), n_tokens),
                *replica.weights.T,
            ]
            yield pa.record_batch(columns, ["line", "tokens", *weight_cols])

    schema = ", ".join(
        ["line long", "tokens long", *(f"{name} float" for name in weight_cols)]
    )
    weighted_means = [
        expr(f"sum(double({name}) * tokens) / sum(tokens) AS {name}")
        for name in weight_cols
    ]
    averaged = (
        train_df.select("classes")
        .mapInArrow(train_partition, schema)
        .groupBy("line")
        .agg(*weighted_means)
        .toArrow()
    )
    if not averaged.num_rows:
        return network
    return replace(
        network,
        weights=np.column_stack(
            averaged.sort_by("line").select(weight_cols).columns
        ).astype(np.float32),
    )
