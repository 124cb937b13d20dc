"""Builds the skip-chain CRF graph from texts: tokens with features, and skip edges between distant mentions."""

import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from fitloom.llm.pii.rules import PII_KINDS, Span
from fitloom.llm.tasks import lengths_to_offsets

SPACE, SIGN, DIGIT, LETTER = range(4)
# Skip edge types: a repeated token, or the same token in a different case, such as a name in an email address.
REPEATED, SIMILAR = range(2)
ALONE, FIRST_MENTION, LATER_MENTION, STUTTER = range(4)
OUTSIDE_LABEL = 0
MIN_LINKED_LENGTH = 3
# A token repeated within this many tokens is an adjacent repeat (`STUTTER`), not a separate mention.
ADJACENT_REPEAT_WINDOW = 2
MAX_NUMBER_SHAPE_LENGTH = 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each template combines token attributes at the given relative offsets.
FEATURE_TEMPLATES = (
    (("shape", 0),),
    (("shape", -1), ("shape", 0)),
    (("shape", 0), ("shape", 1)),
    (("shape", -2), ("shape", -1), ("shape", 0)),
    (("shape", 0), ("shape", 1), ("shape", 2)),
    (("shape", -3), ("shape", -1), ("shape", 0), ("shape", 1)),
    (("shape", -1), ("shape", 0), ("shape", 1), ("shape", 3)),
    (("word", 0),),
    (("word", -1), ("shape", 0)),
    (("word", -2), ("shape", -1), ("shape", 0)),
    (("word", -3), ("shape", -1), ("shape", 0)),
    (("word", 1), ("shape", 0)),
    (("rule", 0), ("recurs", 0)),
    (("recurs", 0), ("shape", -1), ("shape", 0)),
)


@dataclass(frozen=True, eq=False)
class TokenGraph:
    """The ordered tokens of a batch of texts. Offsets are code point positions in the newline-joined texts."""

    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Index of each text's first token, which has no chain edge to the previous token.
    openers: np.ndarray
    # One row of hashed features per template.
    features: np.ndarray
    # Two rows of token indices per skip edge type: first mentions and later mentions.
    links: Sequence[np.ndarray]
    rule_labels: np.ndarray

    def labels_of(self, spans: Iterable[Iterable[Span]]) -> np.ndarray:
        """Convert each text's spans to token labels: `OUTSIDE_LABEL`, or 1 + the kind's index in `PII_KINDS`."""
        return _label_tokens(self.text_starts, self.starts, self.ends, spans)

    def spans_of(self, labels: np.ndarray, is_sure: np.ndarray) -> list[list[Span]]:
        """Invert `labels_of`: return each text's runs of same-label tokens that include a confident token."""
        is_boundary = np.diff(labels, prepend=OUTSIDE_LABEL, append=OUTSIDE_LABEL) != 0
        is_boundary[self.openers] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = [[] for _ in self.text_starts]
        for run_start, run_end in zip(boundaries, boundaries[1:]):
            if labels[run_start] != OUTSIDE_LABEL and is_sure[run_start:run_end].any():
                text_id = (
                    np.searchsorted(
                        self.text_starts, self.starts[run_start], side="right"
                    )
                    - 1
                )
                start, end = (
                    int(offset - self.text_starts[text_id])
                    for offset in (self.starts[run_start], self.ends[run_end - 1])
                )
                spans[text_id].append(
                    Span(PII_KINDS[labels[run_start] - 1], start, end)
                )
        return spans


class TokenGraphBuilder:
    """Builds token graphs. A token is a run of letters, a run of digits, or any other non-whitespace character."""

    def __init__(self):
        codes = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = codes.view("<U1")
        masks = [
            np.strings.isspace(characters),
            np.strings.isdecimal(characters),
            np.strings.isalpha(characters),
        ]
        self.kinds = np.select(masks, [SPACE, DIGIT, LETTER], SIGN).astype(np.uint8)
        self.is_upper = np.strings.isupper(characters)
        self.folded = np.where(self.kinds == SPACE, 0, codes)
        self.folded[self.is_upper] = [
            ord(letter.lower()[0]) for letter in characters[self.is_upper]
        ]
        self.place_factors = np.cumprod(np.full(64, HASH_MULTIPLIER))

    def build(
        self, texts: Sequence[str], rule_spans: Sequence[Sequence[Span]]
    ) -> TokenGraph:
        """Build the graph from texts and their rule matches. Features and edges never cross text boundaries."""
        codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in texts]))[:-1] + 1
        )
        kinds = self.kinds[codes]
        boundaries = np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == SIGN)) + 1
        starts = boundaries[kinds[boundaries] != SPACE]
        ends = boundaries[kinds[boundaries - 1] != SPACE]
        token_bounds = np.append(np.searchsorted(starts, text_starts), len(starts))
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.uint64), np.diff(token_bounds)
        )

        word_hashes = self._words(codes, starts)
        shapes = self._shapes(codes, starts, ends)
        rule_labels = _label_tokens(text_starts, starts, ends, rule_spans)
        is_candidate = (
            self.is_upper[codes[starts]]
            | (kinds[starts] == DIGIT)
            | (rule_labels == 1 + PII_KINDS.index("email"))
        )
        pairs, mention_types = _link_mentions(
            is_candidate & (ends - starts >= MIN_LINKED_LENGTH),
            word_hashes * HASH_MULTIPLIER + text_ids,
        )
        link_types = np.where(
            codes[starts[pairs[0]]] == codes[starts[pairs[1]]], REPEATED, SIMILAR
        )

        features = _extract_features(
            {
                "word": word_hashes,
                "shape": shapes,
                "rule": rule_labels,
                "recurs": mention_types,
            },
            text_ids,
        )
        first_tokens = token_bounds[:-1][np.diff(token_bounds) > 0]
        links = [pairs[:, link_types == link_type] for link_type in (REPEATED, SIMILAR)]
        return TokenGraph(
            text_starts, starts, ends, first_tokens, features, links, rule_labels
        )

    def _words(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash each lowercased token. Trailing whitespace does not affect the hash."""
        run_starts = np.append(0, starts)
        positions = np.arange(len(codes)) - np.repeat(
            run_starts, np.diff(run_starts, append=len(codes))
        )
        return np.add.reduceat(
            self.folded[codes] * self.place_factors[positions & 63], starts
        )

    def _shapes(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Encode each token's shape: its symbol, digit count or casing, plus any preceding space or newline."""
        first_codes = codes[starts]
        prev_codes = codes[starts - 1]
        lengths = ends - starts
        kinds = self.kinds[first_codes]
        case = (
            self.is_upper[first_codes]
            + 2 * self.is_upper[codes[ends - 1]]
            + 4 * (lengths == 1)
        )
        detail = np.select(
            [kinds == SIGN, kinds == DIGIT],
            [first_codes, np.minimum(lengths, MAX_NUMBER_SHAPE_LENGTH)],
            case,
        )
        return (
            16 * detail
            + 4 * kinds
            + (self.kinds[prev_codes] == SPACE)
            + (prev_codes == ord("\n"))
        )


def _label_tokens(
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    spans: Iterable[Iterable[Span]],
) -> np.ndarray:
    labels = np.full(len(starts), OUTSIDE_LABEL, np.int8)
    for offset, text_spans in zip(offsets, spans):
        for span in text_spans:
            overlapping = slice(
                ends.searchsorted(offset + span.start, "right"),
                starts.searchsorted(offset + span.end),
            )
            labels[overlapping] = 1 + PII_KINDS.index(span.kind)
    return labels


def _link_mentions(
    is_linkable: np.ndarray, token_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the skip edges and each token's mention type.

    Each mention links to the first one, so the edge count is linear in text length and mentions are within two hops.
    """
    mention_types = np.full(len(token_keys), ALONE, np.uint8)
    for distance in range(1, ADJACENT_REPEAT_WINDOW + 1):
        repeats = np.flatnonzero(token_keys[distance:] == token_keys[:-distance])
        mention_types[repeats] = mention_types[repeats + distance] = STUTTER
    tokens = np.flatnonzero(is_linkable & (mention_types == ALONE))
    _, first_indices, groups = np.unique(
        token_keys[tokens], return_index=True, return_inverse=True
    )
    pairs = np.array([tokens[first_indices[groups]], tokens])
    pairs = pairs[:, pairs[0] != pairs[1]]
    mention_types[pairs[0]], mention_types[pairs[1]] = FIRST_MENTION, LATER_MENTION
    return pairs, mention_types


def _extract_features(
    attributes: dict[str, np.ndarray], text_ids: np.ndarray
) -> np.ndarray:
    """Apply the feature templates, padding between texts so that no feature crosses a text boundary."""
    padding = max(
        abs(offset) for template in FEATURE_TEMPLATES for _, offset in template
    )
    positions = np.arange(len(text_ids)) + padding * text_ids.astype(np.intp)
    size = positions.max(initial=0) + 1
    padded = {name: np.zeros(size + 2 * padding, np.uint64) for name in attributes}
    for name, values in attributes.items():
        padded[name][positions + padding] = values
    features = np.empty((len(FEATURE_TEMPLATES), len(text_ids)), np.uint64)
    for i, template in enumerate(FEATURE_TEMPLATES):
        hashes = np.full(size, (i + 1) << 40, np.uint64)
        for name, offset in template:
            hashes ^= padded[name][padding + offset :][:size]
            hashes *= HASH_MULTIPLIER
        features[i] = hashes[positions]
    return features
