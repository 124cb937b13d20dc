"""Test SimHash fingerprints, pigeonring candidates and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fitloom.llm.simhash import (
    Ring,
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
)
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents, id_order, generate_text

NEAR_DUPLICATES = [
    (100 + i, f"{generate_text(i % 3, 900)} {generate_text(i, i % 7)}")
    for i in range(60)
]
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *NEAR_DUPLICATES,
    *((doc_id, "The same short text") for doc_id in range(300, 600)),
]


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@given(st.text(st.sampled_from("aBÉ é\t\n\x0b\x1c "), max_size=40))
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode()) == brute_force.simhash(text)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
@pytest.mark.parametrize("equal", [0, 0xFFFF_00FF_FF00_0FFF])
def test_pigeonring_filter_has_no_false_negatives(max_distance, equal):
    ring = Ring(max_distance)
    chains = list(ring.chains(equal))
    for bits in combinations(
        [1 << bit for bit in range(64) if not equal >> bit & 1], max_distance
    ):
        diff_mask = sum(bits)
        assert any(
            all(
                (diff_mask & prefix).bit_count() <= budget
                for prefix, budget in zip(chain.prefixes, ring.budgets)
            )
            for chain in chains
            if not diff_mask & chain.fixed
        )


@pytest.mark.parametrize("max_bucket", [32, 10_000])
def test_finds_all_close_pairs_in_skewed_buckets(spark, max_bucket):
    rng = random.Random(0)
    cluster = {
        -12345 ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 4)))
        for _ in range(900)
    }
    fingerprints = sorted(
        cluster
        | set(range(300))
        | {rng.getrandbits(63) for _ in range(300)}
        | {-(2**63)}
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    actual = set(map(tuple, find_close_pairs(fingerprints_df, 2, max_bucket).collect()))
    assert actual == {
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 2
    }


@pytest.fixture(scope="module")
def expected():
    members = [(doc_id, brute_force.simhash(text)) for doc_id, text in ROWS]
    fingerprints = {value for _, value in members}
    edges = [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 2]
    assert len(edges) > 20
    roots = {
        value: value for value in fingerprints
    } | brute_force.find_connected_components(edges)
    first_ids = {}
    for doc_id, value in sorted(members, key=lambda member: id_order(member[0])):
        first_ids.setdefault(roots[value], doc_id)
    return Counter(
        (doc_id, value, first_ids[roots[value]]) for doc_id, value in members
    ), Counter(first_ids.values())


def test_components_match_all_pairs_comparison(spark, expected):
    actual = find_near_duplicates(documents(spark, ROWS)).collect()
    expected_members, expected_retained_ids = expected
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected_members
    )
    assert Counter(row.doc_id for row in actual if row.kept) == expected_retained_ids


def test_deduplication_keeps_one_row_per_component(spark, expected):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected[1]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
