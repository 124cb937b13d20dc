"""A log-bilinear model of the next word class, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the previous two classes are multiplied by position-specific matrices and summed to give a predicted
vector. The probability of a class is proportional to its prior times exp(dot(target embedding, predicted vector)).
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from fitloom.operators.blocks import iter_tiles

START_CLASS = 0
BATCH_TOKENS = 1024
# Tokens in a group share their noise samples, so scoring becomes a batch of small matrix multiplications.
GROUP_TOKENS, NOISE_SAMPLES = 32, 16
LEARNING_RATE = 0.2
INITIAL_WEIGHT_SCALE = 0.1
# A non-zero initial Adagrad accumulator damps early updates, so that rare classes do not overfit to noise.
INITIAL_ACCUMULATOR_VALUE = 1.0


def build_trigrams(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build a (3, n_tokens) array of the classes at positions t-2, t-1 and t from concatenated texts."""
    rows = [classes]
    for _ in range(2):
        rows.insert(0, np.roll(rows[0], 1))
        rows[0][bounds[:-1]] = START_CLASS
    return np.array(rows)


@dataclass(frozen=True, eq=False)
class LogBilinear:
    """Class priors (`shares`) and row-stacked `weights`: context embeddings, target embeddings, two position matrices.

    The last element of a predicted vector is fixed at 1, so the last element of a target embedding acts as its bias.
    """

    shares: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, priors: np.ndarray, dimensions: int, seed: int) -> "LogBilinear":
        """Initialise a model that predicts the class priors regardless of context."""
        context_embeddings = np.random.default_rng(seed).normal(
            0, INITIAL_WEIGHT_SCALE, (len(priors), dimensions)
        )
        position_matrices = [np.eye(dimensions) / 2, np.eye(dimensions)]
        return cls(
            priors,
            np.vstack(
                [
                    context_embeddings,
                    np.zeros_like(context_embeddings),
                    *position_matrices,
                ],
                dtype=np.float32,
            ),
        )

    def log_ratios(self, trigrams: np.ndarray) -> np.ndarray:
        """Return ln(P(class | context) / P(class)) for each trigram, using exact normalisation."""
        prev2, prev1, target = trigrams
        prev2_scores, prev1_scores, log_normalisers = self._tables
        return (
            prev2_scores[prev2, target]
            + prev1_scores[prev1, target]
            - log_normalisers[prev2, prev1]
        )

    def train(
        self,
        chunks: Iterable[np.ndarray],
        learning_rate: float,
        rng: np.random.Generator,
    ) -> tuple["LogBilinear", int]:
        """Run one Adagrad epoch over chunks from `build_trigrams`, and return a new model and the token count."""
        model = replace(self, weights=self.weights.copy())
        n_tokens = 0
        accumulators = np.full(len(self.weights), INITIAL_ACCUMULATOR_VALUE, np.float32)
        for trigrams in chunks:
            n_groups = math.ceil(trigrams.shape[1] / GROUP_TOKENS)
            groups = trigrams[
                :,
                np.resize(rng.permutation(trigrams.shape[1]), (n_groups, GROUP_TOKENS)),
            ]
            samples = np.repeat(
                np.arange(len(self.shares)),
                rng.multinomial(n_groups * NOISE_SAMPLES, self.shares),
            )
            noise = rng.permutation(samples).reshape(n_groups, NOISE_SAMPLES)
            for batch in iter_tiles(n_groups, BATCH_TOKENS // GROUP_TOKENS):
                rows, gradients = model.contrastive_gradients(
                    groups[:, batch], noise[batch]
                )
                accumulators[rows] += np.square(gradients).mean(axis=1)
                model.weights[rows] += (
                    gradients * (learning_rate / np.sqrt(accumulators[rows]))[:, None]
                )
            n_tokens += trigrams.shape[1]
        return model, n_tokens

    def contrastive_gradients(
        self, groups: np.ndarray, noise: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the affected row indices of `weights` and their gradients of the noise-contrastive log-likelihood."""
        prev2, prev1, target = groups
        context_embeddings, target_embeddings, position_matrices = self._parts
        n_classes, dim = target_embeddings.shape
        context_rows = np.stack([prev2, prev1], axis=-1)
        features = context_embeddings.take(context_rows, axis=0).reshape(-1, 2 * dim)
        predicted = (features @ position_matrices).reshape(*target.shape, dim)
        predicted[..., -1] = 1
        true_vectors = target_embeddings.take(target, axis=0)
        noise_vectors = target_embeddings.take(noise, axis=0)
        noise_log_odds = math.log(noise.shape[1])
        true_error = _sigmoid(
            noise_log_odds - np.einsum("gtd,gtd->gt", predicted, true_vectors)
        )[..., None]
        noise_error = _sigmoid(predicted @ noise_vectors.mT - noise_log_odds)

        predicted_grad = (
            true_error * true_vectors - noise_error @ noise_vectors
        ).reshape(-1, dim)
        predicted_grad[:, -1] = 0
        rows = [
            context_rows,
            n_classes + target,
            n_classes + noise,
            np.arange(2 * n_classes, len(self.weights)),
        ]
        gradients = [
            predicted_grad @ position_matrices.T,
            true_error * predicted,
            -noise_error.mT @ predicted,
            features.T @ predicted_grad,
        ]
        return _sum_by_row(
            np.concatenate(rows, axis=None),
            np.concatenate(gradients, axis=None).reshape(-1, dim),
        )

    @property
    def _parts(self) -> list[np.ndarray]:
        return np.split(self.weights, [len(self.shares), 2 * len(self.shares)])

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score and log-normaliser tables. Scores add across positions, so one matmul normalises all contexts."""
        context_embeddings, target_embeddings, position_matrices = self._parts
        prev2_scores, prev1_scores = (
            (context_embeddings @ matrix)[:, :-1] @ target_embeddings[:, :-1].T
            for matrix in np.split(position_matrices, 2)
        )
        prev1_scores += target_embeddings[:, -1]
        for scores in (prev2_scores, prev1_scores):
            scores -= scores.max(axis=1, keepdims=True)
        return (
            prev2_scores,
            prev1_scores,
            np.log(
                (np.exp(prev2_scores) * self.shares.astype(prev2_scores.dtype))
                @ np.exp(prev1_scores).T
            ),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group `values` by row index and return the distinct indices with their sums."""
    is_present = np.bincount(rows) > 0
    dim = values.shape[1]
    group_ids = (np.cumsum(is_present) - 1)[rows]
    sums = np.bincount(
        (dim * group_ids[:, None] + np.arange(dim)).ravel(), values.ravel()
    )
    return np.flatnonzero(is_present), sums.reshape(-1, dim).astype(values.dtype)
