"""Test exact deduplication against a dictionary-based reference implementation."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from fitloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents, id_order

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \x0b\x0cb",
    " a b",
    "\na b",
    "a b ",
    "a b",
    "A b",
    "ab",
]
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *enumerate(WHITESPACE_VARIANTS, 100),
    *((doc_id, "very common") for doc_id in range(200, 600)),
]


def expected_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    sorted_groups = [sorted(ids, key=id_order) for ids in groups.values()]
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in sorted_groups
        for rank, doc_id in enumerate(ids)
    )


def colliding_hash(content):
    return (length(content) % 2).cast("string").cast("binary")


@pytest.mark.parametrize("content_hash", [md5_bytes, colliding_hash])
def test_groups_equal_texts_regardless_of_hash_collisions(spark, content_hash):
    actual_df = find_exact_duplicates(
        documents(spark, ROWS), content_hash=content_hash
    ).drop("tag")
    assert Counter(map(tuple, actual_df.collect())) == expected_duplicates(ROWS)


def test_keeps_one_unchanged_row_per_duplicate_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    rows = deduplicated_df.collect()
    expected_ids = [
        doc_id
        for doc_id, _, _, is_canonical in expected_duplicates(ROWS).elements()
        if is_canonical
    ]
    assert Counter(row.doc_id for row in rows) == Counter(expected_ids)
    assert set(rows) <= set(docs_df.collect())


def test_empty_table(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )
