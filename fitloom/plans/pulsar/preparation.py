"""Imputation, sampling, label noise injection and scaling for pulsar candidates."""

from pyspark.sql import DataFrame, SparkSession

from fitloom import storage
from fitloom.functions.columns import count_nulls, signed_label
from fitloom.operators import sampling
from fitloom.operators.imputation import (
    compute_approximate_medians,
    compute_medians,
    fill_nulls,
)
from fitloom.plans.pulsar.experiment import (
    FEATURES,
    LABEL,
    SAMPLE_SIZE,
    MarginExperiment,
    union_train_and_test,
    read_train_and_test,
)
from fitloom.sources.catalog import PULSAR_TRAIN
from fitloom.sources.sinks import resolve_output_folder
from fitloom.sources.tables import read_table


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the train and test files with the train file's exact medians, which are robust to outliers."""
    train_df, test_df = read_train_and_test(spark, data_dir)
    return fill_nulls(
        union_train_and_test(train_df, test_df), compute_medians(train_df, FEATURES)
    )


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null features per row in the train file, then impute them with approximate medians from a single scan."""
    candidates = read_table(spark, data_dir, PULSAR_TRAIN).drop(LABEL)
    return fill_nulls(
        candidates.withColumn("n_gaps", count_nulls(FEATURES)),
        compute_approximate_medians(candidates, FEATURES),
    )


def row_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of exactly 3000 candidates for inspection."""
    return sampling.sample_rows(
        read_table(spark, data_dir, PULSAR_TRAIN), "candidate_id", SAMPLE_SIZE
    )


def label_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed labels (+1 or -1) and a copy with a random 5% flipped, for robustness experiments."""
    labels_df = read_table(spark, data_dir, PULSAR_TRAIN).select(
        "candidate_id", signed_label(LABEL).alias("y")
    )
    return sampling.flip_labels(labels_df, "candidate_id", "y")


def design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, split and scale the train and test files, and write them to `design`, partitioned by split."""
    train_df, test_df = read_train_and_test(spark, data_dir)
    design_df = (
        MarginExperiment(train_df)
        .with_test(test_df)
        .select("split", "candidate_id", *FEATURES, "y")
    )
    return storage.save(
        design_df,
        f"{resolve_output_folder(spark, output_dir, 'pulsar-design')}/design",
        partition_by="split",
    )
