"""Streaming classification of pulsar candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.columns import count_nulls
from fitloom.functions.scores import sigmoid
from fitloom.operators.linear import with_scores
from fitloom.plans.pulsar.stored import load_stored_models
from fitloom.sources.catalog import PULSAR_FEATURES, PULSAR_TEST
from fitloom.sources.sinks import resolve_output_folder
from fitloom.sources.tables import stream_table
from fitloom.streaming.runner import ONCE, Pace, run_stream

CURRENT_MODEL = "pulsar_current"


def score_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, pace: Pace = ONCE
) -> DataFrame:
    """Classify incoming candidates with the current stored model, appending each to `scores` exactly once."""
    folder = resolve_output_folder(spark, output_dir, "pulsar-scores")
    model = load_stored_models(spark, data_dir).named(CURRENT_MODEL)
    candidates_df = stream_table(spark, data_dir, PULSAR_TEST, pace.files_per_batch)
    score = col("score")
    scored_df = with_scores(
        candidates_df.withColumn("n_gaps", count_nulls(PULSAR_FEATURES)), [model]
    ).select(
        "candidate_id",
        score,
        sigmoid(score).alias("probability"),
        (score > 0).alias("is_pulsar"),
        "n_gaps",
    )
    run_stream(
        spark,
        scored_df.writeStream.format("parquet").option("path", f"{folder}/scores"),
        folder,
        pace,
    )
    return spark.read.schema(scored_df.schema).parquet(f"{folder}/scores")
