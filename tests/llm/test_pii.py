"""Test PII rules against reference regexes, CRF marginals against enumeration, and detection on held-out texts.

All names, addresses and numbers here are synthetic test data.
"""

import re
import time
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.pii.crf import N_LABELS, FeatureIndex, SkipChainField
from fitloom.llm.pii.detection import Detector
from fitloom.llm.pii.examples import make_examples
from fitloom.llm.pii.graph import TokenGraphBuilder
from fitloom.llm.pii.rules import find_by_rules
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.+- (é٣0",
    "x@y.z",
    "1.2.",
    "255",
    "256",
    "0007",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "1.2.3.4",
]


def find_reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(divmod(digit * (1 + position % 2), 10))
                for position, digit in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                yield kind, *match.span(), True


@pytest.fixture(scope="module")
def detector(spark):
    return Detector.for_corpus(
        documents(
            spark,
            [*EDGE_CASE_DOCUMENTS, *((n, generate_text(n, 100)) for n in range(300))],
        )
    )


def detect_pii(detector, text):
    return [
        (span.kind, text[span.start : span.end]) for span in detector.find([text])[0]
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
def test_rules_match_reference_patterns(text):
    assert find_by_rules(text) == sorted(
        find_reference_spans(text), key=lambda span: span[1]
    )


def test_rules_scan_long_character_runs_in_linear_time():
    start_time = time.process_time()
    assert (
        find_by_rules("a" * 300_000 + " @ " + "7" * 300_000 + " 1.2.3." + "9" * 10_000)
        == []
    )
    assert time.process_time() - start_time < 5


def test_loopy_belief_propagation_approximates_exact_marginals():
    graph = TokenGraphBuilder().build(["Anna met the Anna", "", "Anna"], [[], [], []])
    assert [pairs.tolist() for pairs in graph.links] == [[[0], [3]], [[], []]]
    index = FeatureIndex.of([graph])
    rng = np.random.default_rng(0)
    crf = SkipChainField(
        index,
        rng.normal(0, 0.3, (len(index.keys), N_LABELS)),
        rng.normal(0, 0.5, (3, 6, 6)),
    )
    scores, (chain_weights, skip_weights, _) = crf.scores(graph), crf.tables
    exact_marginals = np.zeros_like(scores)
    for labels in product(range(N_LABELS), repeat=5):
        total = (
            scores[labels, range(5)].sum()
            + chain_weights[labels[:3], labels[1:4]].sum()
            + skip_weights[labels[0], labels[3]]
        )
        exact_marginals[labels, range(5)] += np.exp(total)
    exact_marginals /= exact_marginals.sum(axis=0)
    assert np.abs(crf.infer(graph).marginals - exact_marginals).max() < 0.01
    chain_only_graph = replace(graph, links=[pairs[:, :0] for pairs in graph.links])
    assert np.abs(crf.infer(chain_only_graph).marginals - exact_marginals).max() > 0.03


@pytest.mark.parametrize("mentions", [1, 3, 40])
def test_titled_name_propagates_label_to_distant_mentions(detector, mentions):
    untitled_text = " ".join(
        f"{generate_text(i, 200)} Then we saw Zorvath at the door."
        for i in range(mentions)
    )
    titled_text = f"It was Dr. Zorvath who came. {untitled_text}"
    assert detect_pii(detector, titled_text) == [("name", "Zorvath")] * (mentions + 1)
    assert detect_pii(detector, untitled_text) == []
    chain_only_detector = Detector(
        replace(detector.field, tables=detector.field.tables * [[[1]], [[0]], [[0]]])
    )
    assert len(detect_pii(chain_only_detector, titled_text)) <= 1


def test_detects_held_out_pii_with_few_false_positives(detector):
    clean_texts = [generate_text(9000 + i, 150) for i in range(300)]
    assert sum(map(bool, detector.find(clean_texts))) <= 1
    texts, annotations = zip(*make_examples(clean_texts, 300, seed=5))
    detected_spans = {
        (i, span) for i, spans in enumerate(detector.find(texts)) for span in spans
    }
    rule_spans = {(i, span[:3]) for i, span in detected_spans if span.by_rule}
    assert rule_spans == {
        (i, span[:3])
        for i, text in enumerate(texts)
        for span in find_reference_spans(text)
    }
    crf_spans = {(i, span[:3]) for i, span in detected_spans} - rule_spans
    expected_spans = {
        (i, span[:3]) for i, spans in enumerate(annotations) for span in spans
    } - rule_spans
    assert len(crf_spans & expected_spans) > 0.9 * len(crf_spans) and len(
        crf_spans & expected_spans
    ) > 0.75 * len(expected_spans)


def test_edge_case_documents(spark, detector):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "😀 a@b.example"),
        (21, f"{generate_text(1, 30_000)} 10.0.0.1"),
    ]
    actual = detector.detect(documents(spark, rows)).collect()
    assert Counter(
        (row.doc_id, *(tuple(span) for span in row.spans if span.by_rule))
        for row in actual
    ) == Counter(
        (doc_id, *find_reference_spans((text or "").replace("x" * 30_000, "")))
        for doc_id, text in rows
    )


def test_empty_table(spark):
    assert (
        Detector.for_corpus(documents(spark, []), sample_size=20)
        .detect(documents(spark, []))
        .count()
        == 0
    )
