"""Data profiling for the combined pulsar train and test files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from fitloom.operators import distributions, profiling
from fitloom.plans.pulsar.experiment import (
    FEATURES,
    LABEL,
    union_train_and_test,
    read_train_and_test,
)
from fitloom.plans.pulsar.preparation import median_imputation

# Number of bins per histogram.
BINS = 40


def summary_statistics(imputed_df: DataFrame) -> DataFrame:
    """Compute summary statistics for the features and label of the combined train and test data."""
    return profiling.describe(imputed_df, [*FEATURES, "label"])


def compute_feature_densities(imputed_df: DataFrame) -> DataFrame:
    """Compute a density histogram per feature and class for the combined train and test data."""
    return distributions.class_densities(imputed_df, FEATURES, "label", [0, 1], BINS)


def compute_class_balance_by_file(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute class counts and rates per `origin` ('train', 'test' and 'all'), scanning each file once."""
    train_counts_df, test_counts_df = (
        profiling.compute_class_counts(df, LABEL).withColumn(
            "origin", explode(lit([origin, "all"]))
        )
        for origin, df in (("train", train_df), ("test", test_df))
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in train_counts_df.columns if name != "origin"
    )
    return profiling.with_class_rates(
        train_counts_df.unionByName(test_counts_df).groupBy("origin").agg(*sum_exprs)
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pulsar rate and the baseline accuracy of always predicting the negative class."""
    return compute_class_balance_by_file(*read_train_and_test(spark, data_dir))


def combined_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics across both files after imputing missing values with the train file's medians."""
    return summary_statistics(median_imputation(spark, data_dir))


def class_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pulsar and non-pulsar feature distributions, normalised so the minority class stays visible."""
    return compute_feature_densities(median_imputation(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quartiles with quantile sketches in one scan, and count its values in a second."""
    stats_df = profiling.describe(
        union_train_and_test(*read_train_and_test(spark, data_dir)),
        FEATURES,
        exact=False,
    )
    return stats_df.drop("mean", "std").withColumnRenamed("column_name", "feature")
