"""Streaming ingestion of heart exam CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.sources.catalog import CSV_LINES, HEART_CSV_DATASET
from fitloom.sources.deliveries import IncrementalCsvLoader
from fitloom.sources.sinks import resolve_output_folder
from fitloom.sources.tables import stream_table
from fitloom.streaming.runner import ONCE, Pace, run_stream


def ingest_exams(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, pace: Pace = ONCE
) -> DataFrame:
    """Append incoming exam lines to `accepted` or `quarantine`, and return the status of every line.

    Lines that arrive before their header are buffered in a separate table. Keeping them in streaming state would
    require all lines of a file to fit in a single task.
    """
    folder = resolve_output_folder(spark, output_dir, "heart-deliveries")
    lines_df = stream_table(spark, data_dir, CSV_LINES, pace.files_per_batch)

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        IncrementalCsvLoader(batch_df.sparkSession, folder, HEART_CSV_DATASET).load(
            batch_df
        )

    run_stream(
        spark,
        lines_df.filter(
            col("dataset") == HEART_CSV_DATASET.name
        ).writeStream.foreachBatch(load_batch),
        folder,
        pace,
    )
    return IncrementalCsvLoader(spark, folder, HEART_CSV_DATASET).outcomes()
