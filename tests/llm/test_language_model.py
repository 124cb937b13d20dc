"""Test the log-bilinear network against its formulas, and document scores against token counts and held-out texts."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fitloom.llm.language_model import LanguageModel, LanguageModelConfig
from fitloom.llm.log_bilinear import START_CLASS, LogBilinear, build_trigrams
from tests.llm.brute_force import tokenize_ascii
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents

SMALL_MODEL_SETTINGS = LanguageModelConfig(
    frequent_words=20, ending_classes=30, dimensions=8, shares=2
)
N_CLASSES, WIDTH = 6, 3


@pytest.fixture
def network():
    weights = np.random.default_rng(0).normal(size=(2 * N_CLASSES + 2 * WIDTH, WIDTH))
    return LogBilinear(np.array([0, 0.1, 0.2, 0.3, 0.15, 0.25]), weights)


def score_documents(docs_df, train_filter, settings):
    return LanguageModel.fit_and_score(docs_df, train_filter, settings)[1]


def energy(weights, prev2, prev1, target):
    predicted = (
        np.concatenate([weights[prev2], weights[prev1]]) @ weights[2 * N_CLASSES :]
    )
    return np.append(predicted[:-1], 1) @ weights[N_CLASSES + target]


def test_trigrams_do_not_cross_document_boundaries():
    trigrams = build_trigrams(np.array([5, 6, 7, 8, 9, 4]), np.array([0, 3, 4, 6]))
    assert trigrams.T.tolist() == [
        [START_CLASS, START_CLASS, 5],
        [START_CLASS, 5, 6],
        [5, 6, 7],
        [0, 0, 8],
        [0, 0, 9],
        [0, 9, 4],
    ]


def test_probabilities_match_full_softmax(network):
    for prev2, prev1 in product(range(N_CLASSES), repeat=2):
        unnormalized = network.shares * np.exp(
            [
                energy(network.weights, prev2, prev1, target)
                for target in range(N_CLASSES)
            ]
        )
        examples = np.array([(prev2, prev1, target) for target in range(N_CLASSES)]).T
        np.testing.assert_allclose(
            network.shares * np.exp(network.log_ratios(examples)),
            unnormalized / unnormalized.sum(),
        )


def test_contrastive_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    groups = rng.integers(0, N_CLASSES, (3, 2, 5))
    noise = rng.integers(0, N_CLASSES, (2, 4))

    def compute_objective(weights):
        total = 0.0
        for group, position in product(range(2), range(5)):
            prev2, prev1, target = groups[:, group, position]
            total -= np.logaddexp(
                0, math.log(4) - energy(weights, prev2, prev1, target)
            )
            total -= sum(
                np.logaddexp(0, energy(weights, prev2, prev1, negative) - math.log(4))
                for negative in noise[group]
            )
        return total

    row_indices, gradients = network.contrastive_gradients(groups, noise)
    step = 1e-6 * rng.normal(size=network.weights.shape)
    central_difference = (
        compute_objective(network.weights + step)
        - compute_objective(network.weights - step)
    ) / 2
    assert (gradients * step[row_indices]).sum() == pytest.approx(
        central_difference, rel=1e-6
    )


def test_counts_and_base_scores_for_edge_cases_across_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [
        (doc_id, doc_id is None or doc_id % 2 == 1, [*tokenize_ascii(text), None])
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = Counter(
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            round(
                sum(
                    math.log10((counts[token] + 0.5) / smoothed_total)
                    for token in tokens
                ),
                4,
            ),
        )
        for doc_id, held_out, tokens in rows
    )
    scored = score_documents(
        documents(spark, EDGE_CASE_DOCUMENTS),
        col("doc_id") % 2 == 0,
        SMALL_MODEL_SETTINGS,
    ).collect()
    assert Counter((*row[:5], round(row.base_score, 4)) for row in scored) == expected
    assert all(-math.inf < row.score < 0 for row in scored)


def test_learns_word_order_from_training_rows_only(spark):
    rng = random.Random(0)

    def generate_word_sequence(step):
        start = rng.randrange(30)
        return " ".join(f"w{(start + step * position) % 30}" for position in range(200))

    rows = [
        (doc_id, generate_word_sequence(1 if doc_id < 520 else 7))
        for doc_id in range(1000)
    ]
    scored = score_documents(
        documents(spark, rows),
        col("doc_id") < 500,
        replace(SMALL_MODEL_SETTINGS, dimensions=24),
    ).collect()
    for row in scored:
        gain = (row.score - row.base_score) / row.n_tokens
        assert gain > 0.8 if row.doc_id < 520 else gain < 0


def test_text_probabilities_sum_to_one_for_tiny_vocabulary(spark):
    train_df = documents(spark, enumerate(["", "", "", "a", "a", "b a"] * 300))
    model, train_scores_df = LanguageModel.fit_and_score(
        train_df, settings=LanguageModelConfig(1, 1, 4, 1)
    )
    texts = [
        " ".join(words)
        for length in range(8)
        for words in product(["a", "b", "unknown"], repeat=length)
    ]
    scores = {
        texts[row.doc_id]: row.score
        for row in model.score(documents(spark, enumerate(texts))).collect()
    }
    assert 0.995 < sum(10**score for score in scores.values()) < 1 + 1e-5
    assert train_scores_df.filter("doc_id = 5").first().score == pytest.approx(
        scores["b a"]
    )


def test_empty_training_set_and_empty_table(spark):
    scored = score_documents(
        documents(spark, [(1, "a b")]), lit(False), SMALL_MODEL_SETTINGS
    ).collect()
    assert list(map(tuple, scored)) == [(1, True, 3, 0, 0, 0.0, 0.0)]
    assert (
        score_documents(documents(spark, []), None, SMALL_MODEL_SETTINGS).count() == 0
    )
