"""Restart-safe Parquet sinks. Existing files are never deleted or overwritten."""

import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fitloom import storage
from fitloom.functions.columns import create_local_dataframe
from fitloom.operators.blocks import cached
from fitloom.operators.ranking import get_latest_rows, merge_latest_rows

logger = logging.getLogger(__name__)

CONCURRENT_REPORTS = 8


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if set, otherwise a unique path in the shared folder."""
    folder = output_dir or storage.generate_temp_path(spark, job_name)
    logger.info("%s writes to %s", job_name, folder)
    return folder


class Reports:
    """Write a job's reports to a folder, one table per report.

    Reports run in background threads to use the cores left idle by short training stages.
    Exiting the `with` block waits for all reports and re-raises any failure.
    """

    def __init__(self, spark: SparkSession, folder: str):
        if storage.glob_paths(spark, f"{folder}/*/_SUCCESS"):
            raise FileExistsError(
                f"{folder} already holds tables; give each run a folder of its own."
            )
        self.spark = spark
        self.folder = folder
        self._pool = ThreadPoolExecutor(CONCURRENT_REPORTS)
        self._shared = ExitStack()
        self._started: dict[str, Future[DataFrame]] = {}

    def __enter__(self) -> "Reports":
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_) -> None:
        self._pool.shutdown(cancel_futures=exc_type is not None)
        self._shared.close()
        if exc_type is None:
            for future in self._started.values():
                future.result()

    def __getitem__(self, name: str) -> DataFrame:
        """Wait for a submitted report and return a DataFrame backed by its output files."""
        return self._started[name].result()

    def share(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame used by multiple reports until all reports are written."""
        return self._shared.enter_context(cached(df))

    def save(self, name: str, report_df: DataFrame) -> DataFrame:
        """Write a report synchronously and read it back, so reusing it avoids recomputation."""
        return storage.save(report_df, f"{self.folder}/{name}")

    def start(self, **builders: Callable[[], DataFrame]) -> None:
        """Build and write the named reports in the background."""

        def build_and_save(name: str) -> DataFrame:
            return self.save(name, builders[name]())

        for name in builders:
            self._started[name] = self._pool.submit(
                inheritable_thread_target(self.spark)(build_and_save), name
            )


def generate_load_id() -> str:
    """Generate a unique load ID that sorts by timestamp."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class AppendTable:
    """A plain, append-only Parquet table deduplicated by key.

    Each append writes to its own `load` partition. If appends shared a folder, Hadoop would commit the partial
    output of a killed append along with the next one, producing duplicate rows.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    @property
    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def read(self, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the table. If `load_ids` is given, only those partitions are listed and read."""
        folders = (
            [self.path]
            if load_ids is None
            else [f"{self.path}/load={load_id}" for load_id in load_ids]
        )
        if existing_folders := [
            folder for folder in folders if storage.exists(self.spark, folder)
        ]:
            return self.spark.read.schema(self.schema).parquet(
                *existing_folders, recursiveFileLookup=True
            )
        return create_local_dataframe(self.spark, [], self.schema)

    def append_new(
        self,
        df: DataFrame,
        load_id: str | None = None,
        prior_load_ids: Sequence[str] | None = None,
    ) -> None:
        """Append one row per new key. If `prior_load_ids` is given, check only those loads for existing keys."""
        df = df.dropDuplicates(list(self.keys))
        if self.exists and prior_load_ids != []:
            df = df.join(
                self.read(prior_load_ids), list(self.keys), "left_anti"
            ).select(*df.columns)
        df.write.parquet(f"{self.path}/load={load_id or generate_load_id()}")


@dataclass(frozen=True)
class VersionedTable:
    """A versioned, single-writer Parquet table. A version is committed once Spark writes its `_SUCCESS` marker."""

    spark: SparkSession
    folder: str

    def complete(self) -> list[str]:
        """Return the paths of committed versions, oldest first."""
        markers = storage.glob_paths(self.spark, f"{self.folder}/[0-9]*/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in markers]

    def latest(self) -> DataFrame | None:
        """Return the latest committed version, if any."""
        paths = self.complete()
        return self.spark.read.parquet(paths[-1]) if paths else None

    def publish(self, df: DataFrame, version_type: str = "full") -> None:
        """Write the next version. Version numbers from incomplete writes are not reused."""
        version_paths = storage.glob_paths(self.spark, f"{self.folder}/[0-9]*")
        next_version = (
            int(version_paths[-1].rpartition("/")[2].partition("-")[0]) + 1
            if version_paths
            else 0
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.folder}/{next_version:010d}-{version_type}")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the row with the highest `precedence` values for each key.

    Each upsert writes a delta, which readers merge with the latest full snapshot. Once there are more than
    `max_changes` deltas, they are compacted into a new snapshot. Conflicts are resolved by precedence, so upserts
    are idempotent and order-independent.
    """

    versions: VersionedTable
    schema: str
    keys: Sequence[str]
    precedence: Sequence[str]
    max_changes: int = 16

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with any subsequent deltas."""
        paths = self._current_paths()
        snapshot_df = self._rows(paths[:1])
        return (
            merge_latest_rows(
                snapshot_df, self._rows(paths[1:]), self.keys, self.precedence
            )
            if paths[1:]
            else snapshot_df
        )

    def upsert(self, df: DataFrame, initial: DataFrame | None = None) -> None:
        """Upsert rows atomically. A new table is seeded from `initial`, which must have unique keys."""
        n_versions = len(self._current_paths())
        if not n_versions and initial is not None:
            self.versions.publish(
                merge_latest_rows(initial, df, self.keys, self.precedence)
            )
        else:
            self.versions.publish(
                get_latest_rows(df, self.keys, self.precedence),
                "changes" if n_versions else "full",
            )
        if n_versions > self.max_changes:
            self.versions.publish(self.read())

    def _current_paths(self) -> list[str]:
        """Return the paths of the latest full snapshot and its subsequent deltas, in order."""
        paths = self.versions.complete()
        return paths[
            max(
                (index for index, path in enumerate(paths) if path.endswith("-full")),
                default=0,
            ) :
        ]

    def _rows(self, paths: Sequence[str]) -> DataFrame:
        spark = self.versions.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_local_dataframe(spark, [], self.schema)
        )
