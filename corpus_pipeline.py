"""Corpus pipeline: filter by language, remove exact and near duplicates, decontaminate, and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except
the last preserve the input schema. See each stage's operator for its handling of edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from fitloom import cli, storage
from fitloom.llm import exact_dedup, jobs, simhash
from fitloom.llm.decontamination import BenchmarkIndex
from fitloom.llm.language_id import LanguageIdentifier


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not match any language labelled in the corpus."""
    return LanguageIdentifier.fit(docs).drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest id in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 2, keeping the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any benchmark item."""
    return BenchmarkIndex.build(
        jobs.read(spark, sf_dir, "benchmark"), shingle_words=5, threshold=0.8
    ).drop_leaks(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as byte-level BPE token ids, with digests of the ids and the decoded text."""
    return jobs.tokenize_with_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = storage.stage(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    cli.main(available={"run": run})
