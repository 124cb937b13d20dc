"""Test that shards are contiguous, balanced and numbered without gaps."""

import zlib
from collections import Counter

import pytest

from fitloom.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents, id_order, generate_text

VARIABLE_LENGTH_ROWS = [(i * 7 % 601, generate_text(i, 1 + i % 90)) for i in range(600)]
SKEWED_ID_ROWS = [*VARIABLE_LENGTH_ROWS[:200], *[(5, generate_text(5, 60))] * 400]


@pytest.mark.parametrize(
    "rows",
    [
        VARIABLE_LENGTH_ROWS,
        SKEWED_ID_ROWS,
        EDGE_CASE_DOCUMENTS,
        VARIABLE_LENGTH_ROWS[:2],
    ],
    ids=["uneven", "hot", "odd", "few"],
)
def test_assigns_shards_by_document_byte_midpoint(spark, setting, rows):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assignments = sorted(
        assign_shards(documents(spark, rows), 8).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(
        (row.doc_id, row.size, row.text_crc32) for row in assignments
    ) == Counter(
        (doc_id, len(content) + 1, zlib.crc32(content))
        for doc_id, content in encoded_rows
    )
    assert [row.doc_id for row in assignments] == sorted(
        (doc_id for doc_id, _ in rows), key=id_order
    )

    total_bytes = sum(row.size for row in assignments)
    offset = 0
    next_slots = Counter()
    shard_sizes = Counter()
    for row in assignments:
        assert (row.shard, row.slot) == (
            (2 * offset + row.size) * 8 // (2 * total_bytes),
            next_slots[row.shard],
        )
        offset += row.size
        next_slots[row.shard] += 1
        shard_sizes[row.shard] += row.size
    assert all(
        abs(shard_sizes[shard] - total_bytes / 8)
        <= max(row.size for row in assignments)
        for shard in range(8)
    )


def test_write_shards_preserves_all_documents(spark, tmp_path):
    stored_rows = write_shards(
        documents(spark, EDGE_CASE_DOCUMENTS), 3, str(tmp_path / "shards")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in stored_rows) == Counter(
        (i, text or "") for i, text in EDGE_CASE_DOCUMENTS
    )
    assert len({(row.shard, row.slot) for row in stored_rows}) == len(stored_rows)


def test_accepts_empty_table_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 8).count() == 0
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
