"""Read a dataset from `<name>.parquet` or `<name>.csv` (with a header row). Either may be a file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from fitloom import storage
from fitloom.functions.columns import finite_or_null, format_boolean_sql, quote
from fitloom.sources.catalog import Dataset, SchemaError
from fitloom.sources.csv_files import read_csv


def read_table(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    as_stored: bool = False,
    where: str = "true",
) -> DataFrame:
    """Read the dataset's declared columns, or all columns if `as_stored`, replacing NaN and infinity with null.

    The `where` filter is applied before that replacement to allow predicate pushdown.
    """
    parquet_path, csv_path = (
        f"{data_dir}/{dataset.name}.{suffix}" for suffix in ("parquet", "csv")
    )
    if not storage.exists(spark, parquet_path) and storage.exists(spark, csv_path):
        return read_csv(spark, csv_path, dataset).filter(where)
    raw_df = spark.read.parquet(parquet_path)
    return nullify_non_finite(
        (raw_df if as_stored else conform(raw_df, dataset)).filter(where)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet dataset like `read_table`, but as a stream that also picks up new files and partitions."""
    path = f"{data_dir}/{dataset.name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if storage.is_file(spark, path):
        # The file stream source rejects a single-file path but accepts a glob that matches one file.
        path = f"{data_dir}/{dataset.name}[.]parquet"
    return nullify_non_finite(conform(reader.parquet(path), dataset))


def conform(frame: DataFrame, dataset: Dataset) -> DataFrame:
    """Validate required columns, then rename, reorder and cast columns to match the dataset schema."""
    source_types = dict(frame.dtypes)
    source_columns = {
        name: next(
            (
                candidate
                for candidate in (name, dataset.header(name))
                if candidate in source_types
            ),
            None,
        )
        for name in dataset.columns
    }
    if missing_columns := [
        name
        for name, source in source_columns.items()
        if source is None and name not in dataset.optional
    ]:
        raise SchemaError(
            f"{dataset.name} lacks the columns {missing_columns}; it has {frame.columns}."
        )

    def build_select_expr(name: str, data_type: str) -> str:
        value = quote(source_columns[name]) if source_columns[name] else "NULL"
        if (source_types.get(source_columns[name]), data_type) == ("boolean", "string"):
            value = format_boolean_sql(value)
        # CAST matches struct fields by position, so leave structs uncast and access their fields by name.
        return f"{value if 'struct' in data_type else f'CAST({value} AS {data_type})'} AS {quote(name)}"

    return frame.selectExpr(
        *(build_select_expr(*column_spec) for column_spec in dataset.columns.items())
    )


def nullify_non_finite(frame: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return frame.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in frame.dtypes
            if dtype in ("float", "double")
        }
    )
