"""Data profiling jobs for the heart exams."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators import profiling
from fitloom.plans.heart.experiment import FEATURES, LABEL, HeartExperiment, is_usable
from fitloom.sources.catalog import HEART_EXAMS
from fitloom.sources.tables import read_table


def count_points_by_class(exams_df: DataFrame) -> DataFrame:
    """Count the valid exams in each class for each distinct pair of feature values."""
    return profiling.class_points(
        exams_df.filter(is_usable()), FEATURES, LABEL, {"n_healthy": 0, "n_diseased": 1}
    )


def count_train_points_by_class(experiment: HeartExperiment) -> DataFrame:
    """Apply `count_points_by_class` to the training set, in the decision surface coordinates `u` and `v`."""
    return count_points_by_class(experiment.train).withColumnsRenamed(
        dict(zip(FEATURES, "uv"))
    )


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of both features and the label."""
    return profiling.describe(
        read_table(spark, data_dir, HEART_EXAMS), [*FEATURES, LABEL]
    )


def class_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts per point for a scatter plot of class overlap."""
    return count_points_by_class(read_table(spark, data_dir, HEART_EXAMS))


def surface_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts per standardised training point, to overlay on the boundaries from `trained_surfaces`."""
    return count_train_points_by_class(
        HeartExperiment(read_table(spark, data_dir, HEART_EXAMS), holdout=True)
    )


def scaled_train_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training exam with its label, in the standardised coordinates `u` and `v` of `trained_surfaces`."""
    train_df = HeartExperiment(
        read_table(spark, data_dir, HEART_EXAMS), holdout=True
    ).train
    return train_df.select("exam_id", *FEATURES, LABEL).withColumnsRenamed(
        dict(zip(FEATURES, "uv"))
    )
