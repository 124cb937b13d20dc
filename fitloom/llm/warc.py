"""Reads and writes web pages as sharded WARC files with deduplicated payloads."""

import gzip
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sha1,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fitloom import storage
from fitloom.llm import files, warc_records
from fitloom.llm.rows import join_groups, stage_with_row_ids, text_or_empty
from fitloom.operators.blocks import iter_tiles

RECORD_OVERHEAD_BYTES = 600
RECORD_BATCH_SIZE = 64
# Revisits refer to a response with a longer URL by record id only, which bounds the broadcast size.
MAX_REPEATED_URL_BYTES = 2048
MANIFEST_SCHEMA = (
    "range int, serial long, file string, bytes long, sha256 string, records long"
)
PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    min_revisit_bytes: int = 0,
    range_bytes: int = 64 << 20,
    file_bytes: int = 16 << 20,
    compression_level: int = 6,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row in ascending id order, and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes the response and
    the others become revisits. Each task writes about `range_bytes` of records, rolling over to a new file once the
    compressed size reaches `file_bytes`. The output is deterministic regardless of input partitioning.

    A null `html` becomes an empty payload, and payloads are never split or truncated. A null `url` is written as
    about:blank, and spaces and control characters in URLs are percent-encoded. Null ids are written last and rank
    lowest when choosing the response, with ties going to the largest `url`. Duplicate rows each get a record.
    An empty table produces no files.
    """
    folder = storage.get_qualified_uri(pages.sparkSession, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = text_or_empty("html").cast("binary")
    page_id = col("page_id").cast("long")
    digest = sha2(payload, 256)
    pages = pages.select(
        concat(files.encode_sort_key(page_id), digest).alias("key"),
        page_id.alias("page_id"),
        make_valid_utf8(text_or_empty("url")).alias("url"),
        digest.alias("digest"),
        payload.alias("payload"),
    )
    plan = _plan_records(pages, min_revisit_bytes)
    ranges = files.KeyRanges.cut(
        plan.groupBy("key").agg(F.sum("bytes").alias("bytes")), range_bytes
    )

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_deduplicate_payloads, batches):
            yield batch.append_column("range", ranges.locate(batch["key"]))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id, range_batches in files.group_batches_by_range(batches):
            members = (
                record.compressed(compression_level)
                for record in _iter_page_records(range_batches, range_id, date)
            )
            for file_index, first_member in enumerate(members):
                stem = f"pages-{range_id:06d}-{file_index:05d}"
                totals = Counter()
                warcinfo = warc_records.build_warcinfo_record(
                    warc_records.compute_warc_digest(first_member), date
                ).compressed(compression_level)
                chunks = _iter_file_chunks(
                    warcinfo, chain([first_member], members), file_bytes, totals
                )
                file_info = files.write_file(folder, stem, ".warc.gz", chunks)._asdict()
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "range": np.int32(range_id),
                            "serial": file_index,
                            **file_info,
                            **totals,
                        }
                    ]
                )

    # Sort each payload directly before the records that use it, so it is shuffled only once and needs no join.
    rows = pages.select("key", "payload").unionByName(
        plan.select("key", "page"), allowMissingColumns=True
    )
    rows_with_range = rows.mapInArrow(
        assign_ranges, rows.withColumn("range", lit(0)).schema
    )
    return files.commit_manifest(
        ranges.sort(rows_with_range, "page").mapInArrow(
            write_partition, MANIFEST_SCHEMA
        ),
        folder,
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read `write_archive` output into one row per page, with the columns of `PAGE_SCHEMA`.

    Revisits have the original payload's size and digest, the response's page id in `refers_to`, and a null
    `payload`. Files not listed in the manifest are ignored. A missing, truncated or corrupt file raises an error.
    """
    folder = storage.get_qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with files.open_file(
                folder, entry["file"], entry["bytes"]
            ) as compressed, gzip.open(compressed) as stream:
                records = (
                    record
                    for record in warc_records.read_records(stream)
                    if record.fields["WARC-Type"] != "warcinfo"
                )
                for pages in batched(
                    map(warc_records.describe_page, records), RECORD_BATCH_SIZE
                ):
                    yield pa.RecordBatch.from_pylist(
                        [page | {"file": entry["file"]} for page in pages], PAGE_SCHEMA
                    )

    return files.repartition_manifest(files.read_manifest(spark, folder)).mapInArrow(
        read_partition, from_arrow_schema(PAGE_SCHEMA)
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each row's sort `key`, estimated record size in `bytes` and `page` metadata, without its payload."""
    payload_stats = {
        "payload_bytes": length("payload").cast("long"),
        "sha1": unhex(sha1("payload")),
    }
    index = stage_with_row_ids(
        pages.withColumns(payload_stats).drop("payload"), "page-digests"
    )
    by_digest = index.where(col("payload_bytes") >= min_revisit_bytes).groupBy(
        col("digest").alias("key")
    )
    groups = by_digest.agg(
        count("*").alias("size"),
        F.max(struct("page_id", "url", "row")).alias("response"),
    )
    short_url = when(
        octet_length("response.url") <= MAX_REPEATED_URL_BYTES, col("response.url")
    )
    groups = groups.withColumn("response", col("response").withField("url", short_url))
    joined = join_groups(
        index,
        storage.stage(groups.where("size > 1"), "shared-payloads"),
        "digest",
        spread_by="row",
    )

    is_revisit = col("row") != col("group.response.row")
    # Only responses referenced by revisits need a record name before writing, and their digests are unique.
    record_name = col("digest").alias("name")
    original = when(
        is_revisit, struct("group.response.page_id", "group.response.url", record_name)
    )
    page = struct(
        "page_id",
        "url",
        *payload_stats,
        when(~is_revisit, record_name).alias("name"),
        original.alias("original"),
    )
    # Revisits need no payload, so they get unique keys, which lets even duplicate rows span multiple ranges.
    revisit_key = concat(
        "key", files.encode_sort_key(xxhash64("url")), files.encode_sort_key(col("row"))
    )
    plan = joined.select(
        when(is_revisit, revisit_key).otherwise(col("key")).alias("key"),
        (
            when(is_revisit, 0).otherwise(col("payload_bytes")) + RECORD_OVERHEAD_BYTES
        ).alias("bytes"),
        page.alias("page"),
    )
    return storage.stage(plan, "records")


def _deduplicate_payloads(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Drop all but the first payload row per key in a batch, since records with the same key share a payload."""
    is_payload = batch["payload"].is_valid().to_numpy(zero_copy_only=False)
    _, first_indices = np.unique(
        batch["key"].filter(is_payload).dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    keep_mask = ~is_payload
    keep_mask[np.flatnonzero(is_payload)[first_indices]] = True
    return batch if keep_mask.all() else batch.filter(keep_mask)


def _iter_page_records(
    batches: Iterable[pa.RecordBatch], range_id: int, date: str
) -> Iterator[warc_records.Record]:
    """Yield the WARC records for a key range from its sorted payload and page rows."""
    chunks = (
        batch[rows]
        for batch in batches
        for rows in iter_tiles(batch.num_rows, RECORD_BATCH_SIZE)
    )
    payload_row, position = {"key": None}, 0
    for row in (row for chunk in chunks for row in chunk.to_pylist()):
        if (page := row["page"]) is None:
            payload_row = row
            continue
        if not page["original"] and payload_row["key"] != row["key"]:
            raise ValueError(
                f"Page {page['page_id']} changed while it was being archived."
            )
        position += 1
        record_name = (
            page["name"]
            or f"{range_id} {position} {page['page_id']} {page['url']} {page['sha1'].hex()}"
        )
        yield warc_records.build_page_record(
            page | {"name": record_name}, payload_row.get("payload"), date
        )


def _iter_file_chunks(
    warcinfo: bytes, members: Iterator[bytes], file_bytes: int, totals: Counter
) -> Iterator[bytes]:
    """Yield `warcinfo`, then gzip members until the file reaches `file_bytes`, counting the members in `totals`."""
    size = len(warcinfo)
    yield warcinfo
    for member in members:
        yield member
        totals["records"] += 1
        if (size := size + len(member)) >= file_bytes:
            return
