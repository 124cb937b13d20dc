"""Data profiling for the concrete samples. Nulls are ignored per column; no rows are dropped."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators import correlation, distributions, profiling
from fitloom.operators.correlation import Correlations
from fitloom.plans.concrete.experiment import FEATURES, MEASUREMENTS, STRENGTH
from fitloom.sources.catalog import CONCRETE_TESTS
from fitloom.sources.tables import read_table

# Bins per histogram, zero rate above which a feature is flagged, and number of features in the scatter plots.
BINS = 30
HIGH_ZERO_RATE_THRESHOLD = 0.1
TOP_FEATURES = 3


def compute_measurement_histograms(
    samples_df: DataFrame, summary_df: DataFrame | None = None
) -> DataFrame:
    """Compute a histogram for each feature and for strength."""
    return distributions.compute_histograms(samples_df, MEASUREMENTS, BINS, summary_df)


def compute_feature_zero_rates(
    samples_df: DataFrame, summary_df: DataFrame | None = None
) -> DataFrame:
    """Compute the count and fraction of zero values for each feature."""
    return profiling.compute_value_frequencies(
        samples_df, FEATURES, 0, summary_df
    ).selectExpr(
        "column_name AS feature",
        "n_equal AS n_zero",
        "share AS zero_share",
        f"share > {HIGH_ZERO_RATE_THRESHOLD}D AS many_zeros",
    )


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each measurement column."""
    return profiling.describe(read_table(spark, data_dir, CONCRETE_TESTS), MEASUREMENTS)


def zero_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag optional ingredients: features that are zero in more than 10% of samples."""
    return compute_feature_zero_rates(read_table(spark, data_dir, CONCRETE_TESTS))


def age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per age to show the skew towards a few standard ages."""
    return profiling.value_counts(read_table(spark, data_dir, CONCRETE_TESTS), "age")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the measurement columns to identify collinear ingredients."""
    return Correlations.of(
        read_table(spark, data_dir, CONCRETE_TESTS), MEASUREMENTS
    ).to_frame(spark)


def target_correlation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by absolute correlation with strength."""
    return Correlations.of(
        read_table(spark, data_dir, CONCRETE_TESTS), MEASUREMENTS
    ).ranking(spark, STRENGTH)


def top_feature_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for strength against its three most correlated features."""
    samples_df = read_table(spark, data_dir, CONCRETE_TESTS)
    return correlation.top_feature_points(
        samples_df, "sample_id", FEATURES, STRENGTH, TOP_FEATURES
    )
