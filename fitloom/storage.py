"""Utilities for storage shared by all executors, on any file system that Spark supports."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_SETTING = "fitloom.localFolder"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared working folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    if not spark.conf.get(LOCAL_FOLDER_SETTING, None):
        spark.conf.set(LOCAL_FOLDER_SETTING, tempfile.mkdtemp(prefix="fitloom-"))
    return spark.conf.get(LOCAL_FOLDER_SETTING)


def generate_temp_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/fitloom/{label}-{uuid.uuid4().hex}"


def save(
    frame: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write a new Parquet table and read it back. Raise an error if the path already exists."""
    frame.write.parquet(path, partitionBy=partition_by, compression=compression)
    saved_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return saved_df.select(*frame.columns) if partition_by else saved_df


def stage(frame: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Materialise a DataFrame in the shared folder so it survives executor loss."""
    return save(
        frame, generate_temp_path(frame.sparkSession, label), compression=compression
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves to the same location on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
