"""Data profiling jobs that span several datasets."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitloom.operators import profiling
from fitloom.plans.concrete.profile import compute_measurement_histograms
from fitloom.plans.passengers.profile import compute_numeric_histograms
from fitloom.sources.catalog import (
    CONCRETE_TESTS,
    HEART_EXAMS,
    PASSENGERS,
    PULSAR_TEST,
    PULSAR_TRAIN,
)
from fitloom.sources.tables import read_table

__all__ = ["numeric_histograms", "table_overview"]


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, column types and missing values of every dataset."""
    datasets = (CONCRETE_TESTS, PASSENGERS, HEART_EXAMS, PULSAR_TRAIN, PULSAR_TEST)
    tables = {
        dataset.name: read_table(spark, data_dir, dataset, as_stored=True)
        for dataset in datasets
    }
    return _union_table_reports(
        {name: profiling.build_column_overview(df) for name, df in tables.items()}
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of every numeric concrete and passenger column to show skew and spikes at zero."""
    return _union_table_reports(
        {
            CONCRETE_TESTS.name: compute_measurement_histograms(
                read_table(spark, data_dir, CONCRETE_TESTS)
            ),
            PASSENGERS.name: compute_numeric_histograms(
                read_table(spark, data_dir, PASSENGERS)
            ),
        }
    )


def _union_table_reports(reports: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        report_df.select(lit(name).alias("table_name"), "*")
        for name, report_df in reports.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
