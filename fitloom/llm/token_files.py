"""Stores the token ids of a corpus as Huffman-coded binary files, sorted by document id.

Each file is self-contained, and all numbers are little-endian:

    file   = "HUFTOK01", vocabulary size (u32), code length per token id (u8), then frames until EOF
    frame  = document, block and encoded byte counts (u64 each), CRC-32 of the body (u32), body
    body   = id, token count and byte count per document (three i64 arrays), checkpoint per block (i64),
             null flag per document id (u8), encoded bytes
"""

import struct
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, xxhash64

from fitloom import storage
from fitloom.llm import files
from fitloom.llm.huffman import (
    DEFAULT_MAX_BITS,
    EncodedDocuments,
    HuffmanCode,
    count_blocks,
)
from fitloom.llm.rows import doc_id, stage_with_row_ids, valid_utf8_text
from fitloom.llm.tasks import (
    lengths_to_offsets,
    pack_binary,
    broadcast_to_workers,
    split_batches,
    sum_counts,
    unpack_binary,
)
from fitloom.llm.word_tokenizer import WordTokenizer
from fitloom.operators.blocks import repartition_across_cores

MAGIC = b"HUFTOK01"
FILE_HEADER = "<8sI"
FRAME_HEADER = "<QQQI"
FRAME_BYTES = 1 << 20
TEXT_BATCH_BYTES = 8 << 20
ID_BATCH_BYTES = 1 << 18
INDEX_BYTES_PER_DOCUMENT = 33
MANIFEST_SCHEMA = (
    "range int, file string, bytes long, sha256 string, documents long, tokens long"
)


def write_tokens(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    eos_id: int,
    folder: str,
    range_bytes: int = 32 << 20,
    max_bits: int = DEFAULT_MAX_BITS,
) -> DataFrame:
    """Write each document's token ids, followed by `eos_id`, and return the file manifest.

    A single Huffman code, limited to `max_bits` per token, is built from corpus-wide counts. Texts are tokenized
    once, and only their encoded form is shuffled. Each file holds about `range_bytes` of ids before compression.

    A null or empty text produces only `eos_id`, and long texts are never truncated. Null document ids sort last,
    ties are broken by content, and duplicate rows are preserved. An empty table produces no files.
    """
    if not 0 <= eos_id < tokenizer.vocabulary_size:
        raise ValueError(f"The end id {eos_id} is not in the vocabulary.")
    folder = storage.get_qualified_uri(docs.sparkSession, folder)
    tokens = _tokenize(docs, tokenizer, eos_id)
    code = HuffmanCode.from_counts(
        _count_ids(tokens, tokenizer.id_type, tokenizer.vocabulary_size), max_bits
    )
    ranges = files.KeyRanges.cut(tokens, range_bytes)
    id_type = tokenizer.id_type

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", ID_BATCH_BYTES):
            encoded = code.encode(*unpack_binary(batch["ids"], id_type))
            yield pa.record_batch(
                {
                    "range": ranges.locate(batch["key"]),
                    "key": batch["key"],
                    "doc_id": batch["doc_id"],
                    "n_tokens": encoded.n_tokens,
                    "checkpoints": pack_binary(
                        encoded.checkpoints,
                        lengths_to_offsets(count_blocks(encoded.n_tokens)),
                    ),
                    "data": pack_binary(
                        encoded.data, lengths_to_offsets(encoded.n_bytes)
                    ),
                }
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id, range_batches in files.group_batches_by_range(batches):
            totals = Counter()
            file_info = files.write_file(
                folder,
                f"tokens-{range_id:06d}",
                ".huf",
                _iter_file_chunks(code, range_batches, totals),
            )
            yield pa.RecordBatch.from_pylist(
                [{"range": np.int32(range_id), **file_info._asdict(), **totals}]
            )

    schema = "range int, key string, doc_id long, n_tokens long, checkpoints binary, data binary"
    sorted_docs = ranges.sort(
        tokens.select("key", "doc_id", "ids").mapInArrow(encode_partition, schema)
    )
    return files.commit_manifest(
        sorted_docs.mapInArrow(write_partition, MANIFEST_SCHEMA), folder
    )


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decode `write_tokens` output into one row per document: `doc_id`, `start`, `n_tokens`, `ids_crc32`, `ids`.

    `start` is the document's token offset in the corpus. The checksum covers the token ids as little-endian 32-bit
    integers. A missing, truncated or corrupt file raises an error.
    """
    folder = storage.get_qualified_uri(spark, folder)
    manifest = files.read_manifest(spark, folder)
    token_offset = F.sum("tokens").over(Window.orderBy("range")) - col("tokens")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            start = entry["start"]
            with files.open_file(folder, entry["file"], entry["bytes"]) as stream:
                for doc_ids, ids, offsets in read_frames(stream):
                    checksums = [
                        zlib.crc32(doc_tokens)
                        for doc_tokens in np.split(
                            ids.astype("<i4", copy=False), offsets[1:-1]
                        )
                    ]
                    frame = pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": start + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids_crc32": checksums,
                            "ids": pa.ListArray.from_arrays(
                                pa.array(offsets, pa.int32()), ids
                            ),
                        }
                    )
                    yield frame if with_ids else frame.drop_columns("ids")
                    start += len(ids)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return files.repartition_manifest(
        manifest.withColumn("start", token_offset)
    ).mapInArrow(read_partition, schema)


def read_frames(stream: BinaryIO) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, concatenated token ids and per-document offsets of each frame in a file."""
    magic, vocabulary_size = struct.unpack(
        FILE_HEADER, stream.read(struct.calcsize(FILE_HEADER))
    )
    if magic != MAGIC:
        raise ValueError("This is not a file of coded token ids.")
    code = HuffmanCode(np.frombuffer(stream.read(vocabulary_size), np.uint8))
    while header := stream.read(struct.calcsize(FRAME_HEADER)):
        n_documents, n_blocks, n_bytes, checksum = struct.unpack(FRAME_HEADER, header)
        index_length = 3 * n_documents + n_blocks
        body = stream.read(8 * index_length + n_documents + n_bytes)
        if _checksum(code, body) != checksum:
            raise ValueError("A frame of coded token ids is damaged.")
        index = np.frombuffer(body, "<i8", index_length)
        tail = np.frombuffer(body, np.uint8, offset=8 * index_length)
        doc_ids, n_tokens, sizes, checkpoints = np.split(
            index, n_documents * np.arange(1, 4)
        )
        ids = code.decode(
            EncodedDocuments(tail[n_documents:], sizes, n_tokens, checkpoints)
        )
        yield pa.array(doc_ids, mask=tail[:n_documents] > 0), ids, lengths_to_offsets(
            n_tokens
        )


def _iter_file_chunks(
    code: HuffmanCode, batches: Iterable[pa.RecordBatch], totals: Counter
) -> Iterator[bytes]:
    """Yield the serialised file header and frames, adding document and token counts to `totals`."""
    yield struct.pack(FILE_HEADER, MAGIC, len(code.lengths)) + code.lengths.tobytes()
    for frame in split_batches(batches, "data", FRAME_BYTES):
        (data, offsets), (checkpoints, _) = unpack_binary(frame["data"]), unpack_binary(
            frame["checkpoints"], np.int64
        )
        n_tokens = frame["n_tokens"].to_numpy()
        index = np.concatenate(
            [
                frame["doc_id"].fill_null(0).to_numpy(),
                n_tokens,
                np.diff(offsets),
                checkpoints,
            ]
        )
        body = b"".join(
            [
                index.astype("<i8"),
                frame["doc_id"].is_null().to_numpy(zero_copy_only=False),
                data,
            ]
        )
        totals.update(documents=frame.num_rows, tokens=int(n_tokens.sum()))
        yield struct.pack(
            FRAME_HEADER,
            frame.num_rows,
            len(checkpoints),
            len(data),
            _checksum(code, body),
        ) + body


def _checksum(code: HuffmanCode, body: bytes) -> int:
    """Compute the CRC-32 of a frame body, seeded with the code lengths to detect corruption in them too."""
    return zlib.crc32(body, zlib.crc32(code.lengths))


def _tokenize(docs: DataFrame, tokenizer: WordTokenizer, eos_id: int) -> DataFrame:
    """Tokenize documents into a staged table with `doc_id`, packed `ids`, size in `bytes` and a unique sort `key`."""
    get_tokenizer = broadcast_to_workers(docs.sparkSession, tokenizer)
    eos_bytes = np.array([eos_id], tokenizer.id_type).tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", TEXT_BATCH_BYTES):
            ids = pc.binary_join_element_wise(
                get_tokenizer().encode(batch["text"]), eos_bytes, b""
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    tokens = repartition_across_cores(
        docs.select(doc_id(), valid_utf8_text())
    ).mapInArrow(tokenize_partition, "doc_id long, ids binary")
    with_metadata = tokens.withColumns(
        {"bytes": length("ids") + INDEX_BYTES_PER_DOCUMENT, "hash": xxhash64("ids")}
    )
    sort_key = concat(
        *(files.encode_sort_key(col(name)) for name in ("doc_id", "hash", "row"))
    )
    return stage_with_row_ids(with_metadata, "tokens", compression="zstd").withColumn(
        "key", sort_key
    )


def _count_ids(
    tokens: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> np.ndarray:
    """Count the occurrences of each token id in the corpus."""

    def update_counts(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for chunk in split_batches([batch], "ids", 4 * ID_BATCH_BYTES):
            counts += np.bincount(
                unpack_binary(chunk["ids"], id_type)[0], minlength=vocabulary_size
            )

    return sum_counts(tokens.select("ids"), update_counts, vocabulary_size)
