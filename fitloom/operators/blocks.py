"""Single-pass matrix aggregation over a table: summarise each Arrow batch, then merge the summaries."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.functions.columns import assemble_vector

Block = dict[str, np.ndarray]
# A job's strategy for materialising a DataFrame that it reads repeatedly.
RepartitionFn = Callable[[DataFrame], DataFrame]

# Approximate limits on the number and total size of partition summaries merged by one process.
FAN_IN = 32
FAN_IN_BYTES = 128 << 20
# If summaries could exceed this total size, executors merge them into one, at the cost of an extra stage.
MAX_COLLECTED_BYTES = 4 << 20
MIN_CACHED_BLOCK_ROWS = 8192
# Intermediate matrices with this many elements fit in a core's CPU cache.
TILE_SIZE = 32_768
# Split large inputs into several tasks per core so that a straggler does not delay the whole pass.
MIN_TASK_ROWS, MAX_TASKS_PER_CORE = 125_000, 4


def choose_task_count(frame: DataFrame, n_rows: int) -> int:
    """Return a task count that keeps all cores busy: one task per core, or several if `n_rows` is large."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return cores * min(max(n_rows // (cores * MIN_TASK_ROWS), 1), MAX_TASKS_PER_CORE)


def repartition_across_cores(
    frame: DataFrame, tasks_per_core: float = 0.5, n_rows: int = 0
) -> DataFrame:
    """Repartition evenly across all cores, unless the input already has over `tasks_per_core` partitions per core.

    If `n_rows` is large, each core gets several tasks and the threshold scales by the same factor.
    """
    n_tasks = choose_task_count(frame, n_rows)
    return (
        frame.repartition(n_tasks)
        if frame.rdd.getNumPartitions() <= tasks_per_core * n_tasks
        else frame
    )


def unshared(frame: DataFrame) -> DataFrame:
    """Return the DataFrame unchanged, so it is recomputed on each use. This is the no-op `RepartitionFn`."""
    return frame


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk within the context. Lineage is kept to recompute lost partitions."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def iter_tiles(length: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `size` elements that cover `range(length)`."""
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def vectors_to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow vectors to a matrix of shape `(width, len(vectors))`, with nulls as NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).T.copy()


def as_matrix(block: Block) -> np.ndarray:
    """Convert a block to a matrix with one row per input column."""
    return np.array(list(block.values()))


def add_parts(left: tuple, right: tuple) -> tuple:
    """Merge two additive summaries by summing them element-wise."""
    return tuple(a + b for a, b in zip(left, right))


@dataclass(frozen=True)
class RowBlocks:
    """Numeric and boolean columns exposed to tasks as blocks of NumPy float64 arrays, with nulls as NaN."""

    names: Sequence[str]
    frame: DataFrame

    @classmethod
    def of(cls, frame: DataFrame) -> "RowBlocks":
        """Wrap all columns of a DataFrame as one array, which transfers from the JVM several times faster."""
        return cls(
            frame.columns, frame.select(assemble_vector(frame.columns).alias("row"))
        )

    @cached_property
    def partitions(self) -> int:
        return self.frame.rdd.getNumPartitions()

    def cached(self) -> AbstractContextManager["RowBlocks"]:
        """Cache the rows as matrices so that repeated passes avoid row-by-row conversion."""
        return self.derived(as_matrix, self.names)

    @contextmanager
    def derived(
        self,
        transform: Callable[[Block], np.ndarray],
        names: Sequence[str],
        share: float = 1.0,
    ) -> Iterator["RowBlocks"]:
        """Apply `transform` to each block and cache the resulting matrices, which have one row per name.

        `share` is the approximate fraction of input rows that `transform` retains.
        """
        source_names, source = self.names, self.frame
        if share < 1:
            cores = source.sparkSession.sparkContext.defaultParallelism
            source = source.coalesce(max(cores, math.ceil(share * self.partitions)))

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for matrix in _coalesce_matrices(
                map(transform, _iter_blocks(batches, source_names))
            ):
                yield pa.record_batch({"matrix": [matrix.tobytes()]})

        with cached(
            source.mapInArrow(transform_partition, "matrix binary")
        ) as matrices:
            yield RowBlocks(names, matrices)

    def reduce[Summary, Result](
        self,
        summarise: Callable[[Block], Summary],
        merge: Callable[[Summary, Summary], Summary],
        summary_bytes: int = 0,
        finalise: Callable[[Summary], Result] = lambda summary: summary,
    ) -> Result | None:
        """Aggregate all rows in one pass and apply `finalise` to the merged summary. Return None for empty input.

        If summaries are large, pass the size of one as `summary_bytes`. They are then merged and finalised on the
        executors, so only the result is collected to the driver, regardless of the partition count.
        """
        names = self.names

        def summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
            return map(summarise, _iter_blocks(batches, names))

        def merge_within_partitions(
            frame: DataFrame, get_summaries: Callable, is_last: bool
        ) -> DataFrame:
            def merge_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                if (summary := _merge_all(get_summaries(batches), merge)) is not None:
                    pickled = pickle.dumps(finalise(summary) if is_last else summary)
                    yield pa.record_batch(
                        {
                            "part": [TaskContext.get().partitionId()],
                            "summary": [pickled],
                        }
                    )

            return frame.mapInArrow(merge_partition, "part long, summary binary")

        fan_in = min(max(FAN_IN_BYTES // (summary_bytes + 1), 2), FAN_IN)
        n_partitions = self.partitions
        partials = merge_within_partitions(self.frame, summarise_batches, is_last=False)
        while (
            n_partitions > fan_in or n_partitions * summary_bytes > MAX_COLLECTED_BYTES
        ):
            n_partitions = math.ceil(n_partitions / fan_in)
            repartitioned = partials.repartitionById(
                n_partitions, expr(f"int(part div {fan_in})")
            )
            partials = merge_within_partitions(
                repartitioned, _unpack_summaries, is_last=n_partitions == 1
            )
            if n_partitions == 1:
                return next(_unpack_summaries(partials.toArrow().to_batches()), None)
        summary = _merge_all(_unpack_summaries(partials.toArrow().to_batches()), merge)
        return None if summary is None else finalise(summary)


def _unpack_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator:
    """Deserialise summaries in partition order, so floating-point rounding does not depend on arrival order."""
    by_partition = {
        partition_id: value
        for batch in batches
        for partition_id, value in zip(batch["part"].to_pylist(), batch["summary"])
    }
    return (
        pickle.loads(by_partition[partition_id].as_buffer())
        for partition_id in sorted(by_partition)
    )


def _merge_all[Summary](
    summaries: Iterator[Summary], merge: Callable[[Summary, Summary], Summary]
) -> Summary | None:
    non_null = (summary for summary in summaries if summary is not None)
    return reduce(merge, non_null, next(non_null, None))


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> Iterator[Block]:
    """Yield one block per non-empty batch of rows or per cached matrix."""
    for batch in batches:
        if "matrix" in batch.schema.names:
            for packed_matrix in batch["matrix"]:
                yield dict(
                    zip(
                        names,
                        np.frombuffer(packed_matrix.as_buffer()).reshape(
                            len(names), -1
                        ),
                    )
                )
        elif batch.num_rows:
            yield dict(zip(names, vectors_to_matrix(batch["row"], len(names))))


def _coalesce_matrices(matrices: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small matrices horizontally, dropping empty ones."""
    pending, n_rows = [], 0
    for matrix in matrices:
        pending.append(matrix)
        n_rows += matrix.shape[1]
        if n_rows >= MIN_CACHED_BLOCK_ROWS:
            yield np.hstack(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield np.hstack(pending)
