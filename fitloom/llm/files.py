"""Deterministic file output from Spark tasks, partitioned by sort key ranges independent of the cluster and the run.

Each file is renamed to its final name only once complete, and that name includes a content hash, so task retries and
duplicate attempts are idempotent. Readers discover files only through the manifest, which is committed last.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, greatest, lit, lpad

from fitloom import storage
from fitloom.llm.prefix_sums import with_prefix_sums

MAX_RANGES = 100_000
READ_BUFFER_BYTES = 1 << 20


class ManifestEntry(NamedTuple):
    """The name, size and checksum of a file listed in a manifest."""

    file: str
    bytes: int
    sha256: str


def write_file(
    folder: str, stem: str, suffix: str, chunks: Iterable[bytes]
) -> ManifestEntry:
    """Stream chunks to a hidden temporary file in `folder` (a full URI), then rename it to its final name."""
    file_system, root = _resolve_filesystem(folder)
    file_system.create_dir(root)
    temp_path = f"{root}/.{stem}-{uuid.uuid4().hex}.open"
    digest = hashlib.sha256()
    size = 0
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            size += stream.write(chunk)
            digest.update(chunk)
    name = f"{stem}-{digest.hexdigest()[:16]}{suffix}"
    file_system.move(temp_path, f"{root}/{name}")
    return ManifestEntry(name, size, digest.hexdigest())


def open_file(folder: str, name: str, expected_bytes: int) -> pa.NativeFile:
    """Open a file listed in a manifest, raising ValueError if its size does not match."""
    file_system, root = _resolve_filesystem(folder)
    if (size := file_system.get_file_info(f"{root}/{name}").size) != expected_bytes:
        raise ValueError(
            f"{name} has {size} bytes, but its manifest says {expected_bytes}."
        )
    return file_system.open_input_stream(
        f"{root}/{name}", compression=None, buffer_size=READ_BUFFER_BYTES
    )


def commit_manifest(files_df: DataFrame, folder: str) -> DataFrame:
    """Trigger the file writes and commit their manifest. Fails without writing if the folder already has a manifest."""
    files_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(f"{folder}/manifest")
    return read_manifest(files_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest, raising FileNotFoundError if it has not been committed."""
    if not storage.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} has no complete manifest.")
    return spark.read.parquet(f"{folder}/manifest")


def repartition_manifest(manifest_df: DataFrame) -> DataFrame:
    """Repartition a manifest by `range` so that read parallelism matches write parallelism."""
    return manifest_df.repartitionById(
        (manifest_df.agg(F.max("range")).first()[0] or 0) + 1, "range"
    )


def encode_sort_key(value: Column) -> Column:
    """Encode a long as an order-preserving 16-character string, with nulls last."""
    return coalesce(lpad(F.hex(value.bitwiseXOR(-(1 << 63))), 16, "0"), lit("Z" * 16))


@dataclass(frozen=True, eq=False)
class KeyRanges:
    """Range partitioning on an ASCII sort key. `starts` holds the lower bound of every range except the first."""

    starts: np.ndarray

    @classmethod
    def cut(cls, key_sizes_df: DataFrame, range_bytes: int) -> "KeyRanges":
        """Split unique `key` values into ranges wherever their cumulative `bytes` crosses a multiple of `range_bytes`.

        Ranges are widened if there would be more than `MAX_RANGES`, which limits the data collected to the driver.
        """
        range_width = greatest(lit(range_bytes), ceil(col("total") / MAX_RANGES))
        offsets_df = with_prefix_sums(
            key_sizes_df.select("key", "bytes"), ["key"], "bytes"
        )
        min_keys = (
            offsets_df.groupBy(floor(col("offset") / range_width))
            .agg(F.min("key").alias("key"))
            .collect()
        )
        return cls(np.array(sorted(row.key for row in min_keys)[1:], np.bytes_))

    def locate(self, keys: pa.Array) -> pa.Array:
        """Return the range id for each key."""
        return pa.array(
            np.searchsorted(
                self.starts, np.array(keys.to_pylist(), np.bytes_), side="right"
            ),
            pa.int32(),
        )

    def sort(self, df: DataFrame, *tie_breakers: str) -> DataFrame:
        """Repartition to one partition per `range` and sort each partition by `key`."""
        return df.repartitionById(len(self.starts) + 1, "range").sortWithinPartitions(
            "key", *tie_breakers
        )


def group_batches_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group the batches of a `KeyRanges.sort` partition by range id. An empty partition yields no groups."""
    return groupby(
        (batch for batch in batches if batch.num_rows),
        lambda batch: batch["range"][0].as_py(),
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path. Local, HDFS and GCS URIs work as is; S3 needs `s3:`."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))
