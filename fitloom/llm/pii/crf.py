"""A skip-chain conditional random field (Sutton and McCallum, 2004), with loopy belief propagation.

Adjacent tokens share one table of pairwise potentials, and each type of skip edge between distant mentions has its own.
Skip edges introduce cycles, so beliefs are approximated with a fixed number of sum-product iterations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from fitloom.llm.pii.graph import TokenGraph
from fitloom.llm.pii.rules import PII_KINDS

N_LABELS = 1 + len(PII_KINDS)
PROPAGATION_ITERATIONS = 6
# Clip log odds relative to the best label so that products of messages stay within float32 range.
MAX_LOG_ODDS = 30
# Mentions are not independent, so their combined influence on the first mention is capped at this many messages.
MAX_SUPPORTING_MENTIONS = 3
FEATURE_HASH_BITS = 20
MIN_FEATURE_COUNT = 10
LEARNING_RATE = 4.0
CHANCE_EVIDENCE = 1.5


class Beliefs(NamedTuple):
    """Marginals (one column per token) and, per table, the endpoint beliefs excluding each edge's own message."""

    marginals: np.ndarray
    cavities: list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True, eq=False)
class FeatureIndex:
    """Maps features seen in training to 1-based ids. Unknown features map to id 0, which has zero weight."""

    keys: np.ndarray

    @classmethod
    def of(cls, graphs: Sequence[TokenGraph]) -> "FeatureIndex":
        """Index the features that occur in enough graphs. On a hash collision, keep the more frequent feature."""
        keys, counts = np.unique(
            np.concatenate([np.unique(graph.features) for graph in graphs]),
            return_counts=True,
        )
        is_frequent = counts >= min(MIN_FEATURE_COUNT, len(graphs))
        keys = keys[is_frequent][np.argsort(-counts[is_frequent], kind="stable")]
        _, first_indices = np.unique(_to_feature_indices(keys), return_index=True)
        return cls(np.append(np.uint64(0), keys[first_indices]))

    def numbers(self, features: np.ndarray) -> np.ndarray:
        feature_ids = self._table[_to_feature_indices(features)]
        return feature_ids * (self.keys[feature_ids] == features)

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(1 << FEATURE_HASH_BITS, np.intp)
        table[_to_feature_indices(self.keys[1:])] = np.arange(1, len(self.keys))
        return table


@dataclass(frozen=True, eq=False)
class SkipChainField:
    """CRF log potentials: one row of `weights` per feature, and `tables` for the chain and each skip edge type."""

    index: FeatureIndex
    weights: np.ndarray
    tables: np.ndarray

    @classmethod
    def fit(
        cls,
        graphs: Sequence[TokenGraph],
        labels: Sequence[np.ndarray],
        epochs: int,
        seed: int,
    ) -> "SkipChainField":
        """Maximise the label likelihood with one gradient step per graph, approximating expectations with beliefs.

        Skip edges accumulate weight noise across mentions, so training reduces it in two ways: adaptive dual averaging
        keeps a weight at zero until its cumulative gradient is significant, and the later iterates are averaged.
        """
        index = FeatureIndex.of(graphs)
        tables = np.zeros((1 + len(graphs[0].links), N_LABELS, N_LABELS), np.float32)
        model = cls(index, np.zeros((len(index.keys), N_LABELS), np.float32), tables)
        parameters = (model.weights, model.tables)
        grad_sums, sq_sums, means = (
            list(map(np.zeros_like, parameters)) for _ in range(3)
        )
        rng = np.random.default_rng(seed)
        batches = np.concatenate([rng.permutation(len(graphs)) for _ in range(epochs)])
        for averaging_step, batch in enumerate(batches, 1 - len(batches) // 2):
            gradients = model.gradients(graphs[batch], labels[batch])
            for param, grad_sum, sq_sum, mean, gradient in zip(
                parameters, grad_sums, sq_sums, means, gradients
            ):
                grad_sum += gradient
                sq_sum += gradient**2
                z_score = grad_sum / np.sqrt(1 + sq_sum)
                param[:] = LEARNING_RATE * (
                    z_score - z_score.clip(-CHANCE_EVIDENCE, CHANCE_EVIDENCE)
                )
                mean += (param - mean) / max(averaging_step, 1)
        return cls(index, *means)

    def scores(self, graph: TokenGraph) -> np.ndarray:
        """Return the unary log potentials, with one row per label and one column per token."""
        return sum(
            self.weights.take(self.index.numbers(features), axis=0)
            for features in graph.features
        ).T.copy()

    def infer(
        self, graph: TokenGraph, iterations: int = PROPAGATION_ITERATIONS
    ) -> Beliefs:
        """Run loopy belief propagation, updating all chain and skip edge messages in each iteration."""
        scores, (chain_table, *link_tables) = self.scores(graph), np.exp(self.tables)
        local = _stable_exp(scores)
        from_left = np.ones_like(local)
        from_right = np.ones_like(local)
        linked, receivers = np.unique(
            np.concatenate([pairs.ravel() for pairs in graph.links]),
            return_inverse=True,
        )
        messages = [
            np.ones((2, N_LABELS, pairs.shape[1]), np.float32) for pairs in graph.links
        ]
        exponents = [
            np.minimum(MAX_SUPPORTING_MENTIONS / np.bincount(sources)[sources], 1)
            for sources, _ in graph.links
        ]
        for _ in range(iterations):
            backward = (local * from_right)[:, 1:]
            forward = (local * from_left)[:, :-1]
            from_left[:, 1:], from_right[:, :-1] = _normalise_columns(
                chain_table.T @ forward
            ), _normalise_columns(chain_table @ backward)
            from_left[:, graph.openers] = from_right[:, graph.openers - 1] = 1
            beliefs, cavities = local * from_left * from_right, [(forward, backward)]
            for pairs, table, incoming, exponent in zip(
                graph.links, link_tables, messages, exponents
            ):
                first, later = (
                    beliefs.take(tokens, axis=1) / message
                    for tokens, message in zip(pairs, incoming)
                )
                incoming[:] = _normalise_columns(
                    table @ later
                ) ** exponent, _normalise_columns(table.T @ first)
                cavities.append((first, later))
            log_messages = np.log(
                np.hstack([message for incoming in messages for message in incoming])
            )
            local[:, linked] = _stable_exp(
                scores[:, linked]
                + [np.bincount(receivers, row) for row in log_messages]
            )
        return Beliefs(_normalise_columns(local * from_left * from_right), cavities)

    def gradients(
        self, graph: TokenGraph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for `weights` and `tables`: observed minus expected counts."""
        marginals, cavities = self.infer(graph)
        one_hot = np.eye(N_LABELS, dtype=np.float32)[:, labels]
        feature_ids = self.index.numbers(graph.features)
        residuals = np.tile(one_hot - marginals, len(feature_ids))
        weight_grads = np.column_stack(
            [
                np.bincount(feature_ids.ravel(), row, len(self.weights))
                for row in residuals
            ]
        )
        weight_grads[0] = 0

        successors = np.delete(np.arange(len(labels)), graph.openers)
        cavities[0] = tuple(cavity[:, successors - 1] for cavity in cavities[0])
        table_grads = []
        for (sources, targets), cavity_pair, table in zip(
            [(successors - 1, successors), *graph.links], cavities, np.exp(self.tables)
        ):
            first, second = map(_normalise_columns, cavity_pair)
            expected = table * (
                (first / (first * (table @ second)).sum(axis=0)) @ second.T
            )
            table_grads.append(one_hot[:, sources] @ one_hot[:, targets].T - expected)
        return weight_grads, np.array(table_grads)


def _to_feature_indices(features: np.ndarray) -> np.ndarray:
    return (features >> np.uint64(64 - FEATURE_HASH_BITS)).view(np.int64)


def _stable_exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=0), -MAX_LOG_ODDS))


def _normalise_columns(columns: np.ndarray) -> np.ndarray:
    return columns / columns.sum(axis=0)
