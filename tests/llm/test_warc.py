"""Test that WARC files round-trip exactly and are byte-identical across runs."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark import TaskContext

from fitloom.llm import files, warc_records
from fitloom.llm.warc import read_archive, write_archive
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents, id_order, generate_text

FILE_BYTES = 4000
# All URLs and pages are synthetic. Two rows attempt WARC header injection.
PAGES = [
    *(
        (page_id, html, f"https://example.org/{page_id}")
        for page_id, html in EDGE_CASE_DOCUMENTS
    ),
    *(
        (100 + i, f"<p>{generate_text(i % 40, 50)}</p>", f"https://example.org/é/{i}")
        for i in range(70)
    ),
    *[(50, "<p>often</p>", "https://example.org/often")] * 250,
    (60, "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n", None),
    (61, "b", "https://example.org/a b\r\nWARC-Type: revisit"),
    (61, "b", "https://example.org/c"),
    (62, "c", ""),
    (63, "c", "https://example.org/" + "long/" * 500),
]


def write_test_archive(pages, output_dir, **options):
    return write_archive(
        pages, str(output_dir), range_bytes=30_000, file_bytes=FILE_BYTES, **options
    ).collect()


def expected_records(min_revisit_bytes):
    ids_by_payload = defaultdict(list)
    for page_id, html, _ in PAGES:
        ids_by_payload[(html or "").encode()].append(page_id)
    for payload, ids in ids_by_payload.items():
        ids.sort(key=lambda page_id: (page_id is not None, page_id), reverse=True)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for rank, page_id in enumerate(ids):
            record_fields = (
                ("revisit", ids[0], None)
                if rank and len(payload) >= min_revisit_bytes
                else ("response", None, payload)
            )
            yield page_id, len(payload), digest, *record_fields


def read_stored_records(spark, archive_dir):
    return Counter(
        map(tuple, read_archive(spark, str(archive_dir)).drop("url", "file").collect())
    )


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        record = decompressor.decompress(content)
        yield record, len(content) - len(decompressor.unused_data)
        content = decompressor.unused_data


@pytest.fixture(scope="module")
def pages(spark):
    return documents(spark, PAGES, ", url string").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )


@pytest.fixture(scope="module")
def written(pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc")
    return archive_dir, sorted(write_test_archive(pages, archive_dir))


def test_round_trip_preserves_pages_and_ignores_orphan_files(spark, written):
    archive_dir, _ = written
    (archive_dir / "pages-999999-00000-left-by-a-lost-task.warc.gz").write_bytes(
        b"made up"
    )
    assert read_stored_records(spark, archive_dir) == Counter(expected_records(0))


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, pages, tmp_path):
    write_test_archive(pages, tmp_path, min_revisit_bytes=13)
    assert read_stored_records(spark, tmp_path) == Counter(expected_records(13))


def test_files_are_sorted_rotated_and_well_formed(written):
    archive_dir, manifest = written
    assert max(entry.serial for entry in manifest) > 1 and not list(
        archive_dir.glob(".*.open")
    )
    assert (
        max(
            Counter(
                entry.range for entry in manifest for _ in range(entry.records)
            ).values()
        )
        < 100
    )
    headers = []
    for entry in manifest:
        content = (archive_dir / entry.file).read_bytes()
        (warcinfo, _), *records = iter_gzip_members(content)
        assert (entry.bytes, entry.sha256) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        assert b"WARC-Type: warcinfo" in warcinfo and len(records) == entry.records
        assert len(content) - records[-1][1] < FILE_BYTES
        for record, _ in records:
            header, _, block = record.partition(b"\r\n\r\n")
            headers.append(
                fields := dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode()))
            )
            assert (
                record.startswith(b"WARC/1.1\r\n")
                and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )

    page_ids = [
        int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None
        for fields in headers
    ]
    assert page_ids == sorted((page[0] for page in PAGES), key=id_order)
    headers_by_record_id = {fields["WARC-Record-ID"]: fields for fields in headers}
    assert len(headers_by_record_id) == len(PAGES)
    for revisit in (fields for fields in headers if fields["WARC-Type"] == "revisit"):
        response = headers_by_record_id[revisit["WARC-Refers-To"]]
        assert (response["WARC-Type"], response["WARC-Payload-Digest"]) == (
            "response",
            revisit["WARC-Payload-Digest"],
        )
        target_uri = response["WARC-Target-URI"]
        assert revisit.get("WARC-Refers-To-Target-URI") == (
            target_uri if len(target_uri) < 2000 else None
        )


def test_output_is_byte_identical_after_repartitioning(
    pages, written, setting, tmp_path
):
    setting("spark.sql.shuffle.partitions", "3")
    assert sorted(write_test_archive(pages.repartition(5), tmp_path)) == written[1]


def test_task_retries_after_partial_writes_are_idempotent(
    spark, pages, written, monkeypatch, tmp_path
):
    original_write_file = files.write_file

    def fail_after_first_chunk(chunks):
        yield next(chunks)
        raise OSError("This failure is made up for the test.")

    def write_with_injected_failure(output_dir, stem, suffix, chunks):
        should_fail = stem.endswith("1") and TaskContext.get().attemptNumber() == 0
        return original_write_file(
            output_dir,
            stem,
            suffix,
            fail_after_first_chunk(chunks) if should_fail else chunks,
        )

    monkeypatch.setattr(files, "write_file", write_with_injected_failure)
    assert sorted(write_test_archive(pages, tmp_path)) == written[1]
    assert list(tmp_path.glob(".*.open")) and len(
        list(tmp_path.glob("*.warc.gz"))
    ) == len(written[1])


def test_rejects_corrupted_records():
    record_bytes = gzip.decompress(
        warc_records.build_warcinfo_record("name", "2020-01-01T00:00:00Z").compressed(6)
    )
    assert len(list(warc_records.read_records(io.BytesIO(record_bytes * 2)))) == 2
    for corrupted in (
        record_bytes.replace(b"software", b"hardware"),
        record_bytes[:-9],
        b"x" + record_bytes,
    ):
        with pytest.raises(ValueError):
            list(warc_records.read_records(io.BytesIO(corrupted)))


def test_empty_table_and_incomplete_archive(spark, pages, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    assert write_test_archive(pages.limit(0), tmp_path) == []
    assert read_archive(spark, str(tmp_path)).count() == 0
