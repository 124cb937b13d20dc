"""Batch scoring with the stored kernel models, each using its own scaler."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fitloom.functions.columns import all_not_null
from fitloom.functions.scores import positive_class
from fitloom.operators import surfaces
from fitloom.operators.blocks import repartition_across_cores
from fitloom.operators.kernels import with_kernel_scores
from fitloom.sources.catalog import HEART_EXAMS, HEART_FEATURES
from fitloom.sources.models import load_kernel_registry
from fitloom.sources.tables import read_table


def kernel_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every exam with every stored model. A `bias_gap` near 0 means that no RBF centre lies near the exam."""
    exams_df = repartition_across_cores(read_table(spark, data_dir, HEART_EXAMS))
    score = col("score")
    output_columns = (
        score,
        positive_class(score).alias("predicted"),
        F.abs(score - col("bias")).alias("bias_gap"),
    )
    return load_kernel_registry(spark, model_dir or data_dir, HEART_FEATURES).apply(
        lambda models: with_kernel_scores(exams_df, HEART_FEATURES, models).select(
            "model", "exam_id", *output_columns
        )
    )


def decision_surfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decision regions and margins of every stored model on a fine grid over the feature ranges."""
    exams_df = read_table(spark, data_dir, HEART_EXAMS).filter(
        all_not_null(HEART_FEATURES)
    )
    ranges = surfaces.compute_feature_ranges(exams_df, HEART_FEATURES)
    registry = load_kernel_registry(spark, data_dir, HEART_FEATURES)
    return registry.apply(
        lambda models: surfaces.decision_surfaces(spark, models, ranges)
    )
