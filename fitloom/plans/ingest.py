"""Jobs that ingest raw CSV lines and files into typed tables.

Each line-based job maintains the tables of an `IncrementalCsvLoader` in its output folder and returns every line
loaded so far with its status and values. These loads are idempotent: reloading the same lines adds no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.columns import create_local_dataframe
from fitloom.sources import csv_lines
from fitloom.sources.catalog import (
    CONCRETE_CSV_DATASET,
    CSV_LINES,
    PASSENGER_CSV_DATASET,
    PULSAR_CSV_DATASET,
    Dataset,
)
from fitloom.sources.csv_inference import read_csv_with_inferred_schema
from fitloom.sources.deliveries import IncrementalCsvLoader
from fitloom.sources.sinks import Reports, resolve_output_folder
from fitloom.sources.tables import read_table

__all__ = [
    "infer_schemas",
    "load_concrete",
    "load_inferred",
    "load_passengers",
    "load_pulsars",
]

COLUMN_REPORT_SCHEMA = "ordinal int, column_name string, header string, inferred_type string, n_missing bigint"
SHAPE_REPORT_SCHEMA = "n_files int, n_rows bigint, n_columns int"


def load_concrete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest concrete test CSV lines, matching columns by header and quarantining invalid lines."""
    return _load(spark, data_dir, output_dir, CONCRETE_CSV_DATASET)


def load_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest passenger CSV lines, handling quoted text, boolean flags and an optional label column."""
    return _load(spark, data_dir, output_dir, PASSENGER_CSV_DATASET)


def load_pulsars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest pulsar candidate CSV lines, mapping the long headers to short column names."""
    return _load(spark, data_dir, output_dir, PULSAR_CSV_DATASET)


def _load(
    spark: SparkSession, data_dir: str, output_dir: str | None, delivery: Dataset
) -> DataFrame:
    loader = IncrementalCsvLoader(
        spark,
        resolve_output_folder(spark, output_dir, f"{delivery.name}-deliveries"),
        delivery,
    )
    loader.load(
        read_table(spark, data_dir, CSV_LINES).filter(col("dataset") == delivery.name)
    )
    return loader.outcomes()


def infer_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's columns, inferred types and missing values from a full scan, to help declare a schema."""
    return csv_lines.infer_schemas(
        csv_lines.clean_lines(read_table(spark, data_dir, CSV_LINES))
    )


def load_inferred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of CSV files with headers into a typed `table`, and report its inferred `schema` and `shape`."""
    with Reports(
        spark, resolve_output_folder(spark, output_dir, "inferred-load")
    ) as reports:
        table = read_csv_with_inferred_schema(spark, data_dir)
        columns = [
            (ordinal, *column) for ordinal, column in enumerate(table.columns, start=1)
        ]
        reports.start(
            schema=lambda: create_local_dataframe(spark, columns, COLUMN_REPORT_SCHEMA),
            shape=lambda: create_local_dataframe(
                spark,
                [(table.n_files, table.n_rows, len(columns))],
                SHAPE_REPORT_SCHEMA,
            ),
        )
        return reports.save("table", table.rows)
