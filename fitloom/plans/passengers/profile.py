"""Data profiling for the passenger table."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators import distributions, profiling
from fitloom.operators.ranking import get_top_n_rows
from fitloom.plans.passengers.design import LABEL, ROLES
from fitloom.sources.catalog import PASSENGERS, SPENDS
from fitloom.sources.tables import read_table

# Number of bins per histogram and rows per preview.
BINS = 40
PREVIEW_ROWS = 5


def preview_passengers(passengers: DataFrame) -> DataFrame:
    """Return the first `PREVIEW_ROWS` passengers ordered by ID."""
    return get_top_n_rows(passengers, ["passengerid"], PREVIEW_ROWS)


def compute_numeric_histograms(
    passengers: DataFrame, summary: DataFrame | None = None
) -> DataFrame:
    """Compute histograms for age and each spend column."""
    return distributions.compute_histograms(passengers, ROLES.numbers, BINS, summary)


def compute_transport_rates(passengers: DataFrame) -> DataFrame:
    """Compute the passenger count and transport rate for each value of the boolean and categorical features."""
    rates_df = profiling.category_rates(
        passengers, [*ROLES.categories, *ROLES.flags], LABEL
    )
    return rates_df.withColumnsRenamed(
        {"column_name": "feature", "rate": "transported_rate"}
    )


def compute_spend_boxplot_statistics(passengers: DataFrame) -> DataFrame:
    """Compute box plot statistics for each spend column, grouped by label."""
    return distributions.compute_boxplot_statistics(
        passengers, SPENDS, LABEL, [False, True]
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five passengers, ordered by ID so the result is deterministic."""
    return preview_passengers(read_table(spark, data_dir, PASSENGERS))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns with missing values, highest count first, to guide imputation."""
    return profiling.missing_report(read_table(spark, data_dir, PASSENGERS))


def approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish identifiers from categorical features before encoding."""
    return profiling.estimate_distinct_counts(read_table(spark, data_dir, PASSENGERS))


def category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and transport rate per category, to show which categorical features are predictive."""
    return compute_transport_rates(read_table(spark, data_dir, PASSENGERS))


def spend_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of each spend column for transported and non-transported passengers."""
    return compute_spend_boxplot_statistics(read_table(spark, data_dir, PASSENGERS))
