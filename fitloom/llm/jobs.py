"""Job entry points that run each operator on a directory of tables, using the corpus build settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from fitloom import storage
from fitloom.llm import bpe, exact_dedup, sharding, simhash, token_files, warc
from fitloom.llm.decontamination import BenchmarkIndex
from fitloom.llm.language_id import LanguageIdentifier
from fitloom.llm.language_model import LanguageModel
from fitloom.llm.pii.detection import Detector
from fitloom.llm.pii.rules import RULES
from fitloom.llm.rows import text_or_empty
from fitloom.llm.word_tokenizer import WordTokenizer

__all__ = [
    "balanced_shards",
    "benchmark_leaks",
    "bpe_round_trip",
    "exact_copies",
    "language_model_scores",
    "languages",
    "near_copies",
    "personal_data",
    "token_store",
    "web_archive",
]

NUM_SHARDS = 8
NUM_FOLDS = 5
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table from the input directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def tokenize_with_digests(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE `ids`, token count, and SHA-256 digests of the ids and decoded text."""
    tokenizer = bpe.ByteBpe.load(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return bpe.encode_documents(docs_df, tokenizer, with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def in_fold(fold: int) -> Column:
    """Check whether the CRC-32 of the decimal `doc_id`, modulo `NUM_FOLDS`, equals `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        fold
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a log-bilinear model and a unigram baseline, both trained on 80% of the corpus."""
    _, scores_df = LanguageModel.fit_and_score(
        read(spark, data_dir, "documents"), learn_from=~in_fold(1)
    )
    return scores_df


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of both results."""
    return tokenize_with_digests(
        read(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def web_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files, using revisit records for duplicate payloads, then read back the record metadata."""
    folder = output_dir or storage.generate_temp_path(spark, "warc")
    warc.write_archive(read(spark, data_dir, "pages"), folder)
    return warc.read_archive(spark, folder).drop("payload")


def token_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to Huffman-encoded files, then read back each document's location and checksum."""
    folder = output_dir or storage.generate_temp_path(spark, "token-files")
    tokenizer = WordTokenizer.load(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    token_files.write_tokens(
        read(spark, data_dir, "documents"), tokenizer, END_OF_DOCUMENT, folder
    )
    return token_files.read_tokens(spark, folder, with_ids=False)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark contamination: list items with at least 80% of their five-word shingles in a document."""
    index = BenchmarkIndex.build(read(spark, data_dir, "benchmark"))
    return index.find_leaks(read(spark, data_dir, "documents")).drop("key")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, and report counts and a digest of the rule-based matches."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs_df = read(spark, data_dir, "documents")
    rule_spans = F.filter("spans", lambda span: span.by_rule)
    spans_df = Detector.for_corpus(docs_df).detect(docs_df)
    digest = sha2(serialize_spans(rule_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_matches, RULES),
        digest,
        serialize_spans(col("spans")).alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, using centroids fitted on 80% of the corpus."""
    docs_df = read(spark, data_dir, "documents")
    predictions_df = LanguageIdentifier.fit(docs_df.filter(~in_fold(0))).predict(
        docs_df
    )
    return predictions_df.select(
        "doc_id", in_fold(0).alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (edges: Hamming distance <= 2)."""
    components_df = simhash.find_near_duplicates(read(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return components_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, ordered by id, to eight shards of roughly equal size in bytes."""
    sharded_df = sharding.assign_shards(read(spark, data_dir, "documents"), NUM_SHARDS)
    # Size-based sharding does not guarantee where a row is assigned when a shard is added.
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, after whitespace normalisation."""
    digest = sha2(exact_dedup.squeeze_spaces(text_or_empty()), 256)
    duplicates_df = exact_dedup.find_exact_duplicates(
        read(spark, data_dir, "documents"), tag=digest
    )
    return duplicates_df.withColumnRenamed("tag", "text_sha256")
