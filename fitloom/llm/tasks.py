"""Helpers that bound memory use in Python tasks by slicing their input and loading each model once per worker."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


def broadcast_to_workers[Value](
    spark: SparkSession, value: Value
) -> Callable[[], Value]:
    """Broadcast an object of bounded size. Each worker deserialises it once, so its tasks share the object's caches."""
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
        return cache["value"]

    return get_value


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of `values` of at most `max_bytes` each. An oversized value gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    start, byte_offset = 0, 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, byte_offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start, byte_offset = stop, end_offsets[stop - 1]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of `column`, using `slice_by_bytes`."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch[column], max_bytes)
    )


def make_batched_text_udf(
    batch_fn: Callable[[list[str]], pa.Array], data_type: str, max_bytes: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `batch_fn` to texts in batches of about `max_bytes`."""

    @arrow_udf(data_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(texts[rows].to_pylist())
                for rows in slice_by_bytes(texts, max_bytes)
            ]
        )

    # Mark as nondeterministic so Spark does not evaluate the UDF once for a filter and again for the projection.
    return process_texts.asNondeterministic()


def sum_counts(
    df: DataFrame,
    update_counts: Callable[[pa.RecordBatch, np.ndarray], None],
    size: int,
) -> np.ndarray:
    """Accumulate `size` counters by calling `update_counts` on every batch. Only non-zero counts are shuffled."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(size, np.int64)
        for batch in batches:
            update_counts(batch, partition_counts)
        yield pa.record_batch(
            {
                "place": np.flatnonzero(partition_counts),
                "count": partition_counts[partition_counts > 0],
            }
        )

    partial_counts = df.mapInArrow(count_partition, "place long, count long")
    totals = (
        partial_counts.groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(size, np.int64)
    counts[totals["place"].to_numpy()] = totals["count"].to_numpy()
    return counts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, for consecutive runs of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def unpack_binary(
    values: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat NumPy view of an Arrow binary or string array, and the element offsets of its values."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def pack_binary(
    flat_values: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow binary or string array from flat values and offsets. The inverse of `unpack_binary`."""
    offsets_buffer = (
        pa.array(offsets * flat_values.itemsize).cast(pa.int32()).buffers()[1]
    )
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(flat_values)]
    )
