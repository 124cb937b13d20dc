"""Test language identification on held-out texts, and rejection of out-of-distribution texts."""

import random
import string
from collections import Counter

import numpy as np
import pytest

from fitloom.llm.language_id import LanguageIdentifier, count_ngrams
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents, generate_text

# One label covers two scripts, which a single centroid could not represent.
LABELS = {"north": "one", "east": "one", "south": "two"}
TRAINING_ROWS = [
    *(
        (doc_id, generate_text(doc_id, 20 + doc_id, style), LABELS[style])
        for doc_id, style in enumerate([*LABELS] * 80)
    ),
    *[(7, generate_text(7, 30, "south"), "two")] * 20,
    (None, None, "two"),
    (1, "12345", "digits only"),
    (2, "unlabelled", None),
]


def create_labelled_df(spark, rows):
    return documents(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(
        create_labelled_df(spark, TRAINING_ROWS), sample_size=60
    )


def test_ngram_counts_match_normalized_padded_text():
    padded = " ab é ab "
    expected = Counter(
        padded[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(padded) - size + 1)
    )
    del expected[" "]
    assert sorted(count_ngrams("Ab, 12 É\n ab", 16).values) == sorted(expected.values())


def test_document_frequencies_cover_all_labelled_rows(identifier):
    texts = [text or "" for _, text, lang in TRAINING_ROWS if lang]
    doc_freqs = np.bincount(
        np.concatenate([count_ngrams(text, 16).features for text in texts]),
        minlength=1 << 16,
    )
    np.testing.assert_allclose(
        identifier.idf, 1 + np.log((1 + len(texts)) / (1 + doc_freqs)), rtol=1e-6
    )


@pytest.mark.parametrize("style", LABELS)
def test_classifies_held_out_texts_of_any_length(identifier, style):
    results = [
        identifier.classify(generate_text(5000 + size, size, style))
        for size in (*range(3, 60), 200, 20_000)
    ]
    assert {(result.lang_pred, result.rejected) for result in results} == {
        (LABELS[style], False)
    }
    assert (
        0.85 < results[-2].score <= 1 and identifier.languages.count(LABELS[style]) > 1
    )


def test_rejects_out_of_distribution_texts_but_reports_nearest_language(identifier):
    random_text = "".join(
        random.Random(0).choices(string.ascii_lowercase + "    ", k=2000)
    )
    for text in (
        random_text,
        "Το γρήγορο καφέ αλεπουδάκι πηδά πάνω από τον σκύλο",
        "漢字かな交じり文",
    ):
        result = identifier.classify(text)
        assert (
            result.rejected
            and result.lang_pred in LABELS.values()
            and 0 <= result.score < 0.4
        )


def test_edge_case_documents(spark, identifier):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    expected = [
        (doc_id, *identifier.classify(text or ""))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert expected[:3] == [(doc_id, "und", 0.0, True) for doc_id in (1, 2, 3)]
    actual = Counter(
        (row.doc_id, row.lang_pred, row.rejected)
        for row in identifier.predict(docs_df).collect()
    )
    assert actual == Counter(
        (doc_id, lang, rejected) for doc_id, lang, _, rejected in expected
    )
    accepted_df = identifier.drop_rejected(docs_df)
    assert accepted_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in accepted_df.collect()) == Counter(
        row[0] for row in expected if not row[3]
    )
    assert identifier.predict(documents(spark, [])).count() == 0


def test_empty_training_set(spark):
    empty_model = LanguageIdentifier.fit(create_labelled_df(spark, []))
    assert [empty_model.classify("words"), empty_model.classify("1² ½")] == [
        ("und", 0, False),
        ("und", 0, True),
    ]
