"""Length-limited canonical Huffman coding for token ids, with independently decodable blocks."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from fitloom.llm.tasks import lengths_to_offsets, positions_in_runs

DEFAULT_MAX_BITS = 18
# A code must fit in a 32-bit window even when it starts seven bits into the first byte.
MAX_CODE_BITS = 25
BLOCK_TOKENS = 256


class EncodedDocuments(NamedTuple):
    """A Huffman-encoded bitstream in which each document is byte-aligned.

    Documents are split into blocks of `BLOCK_TOKENS` ids. A block's checkpoint is its bit offset within the document.
    """

    data: np.ndarray
    n_bytes: np.ndarray
    n_tokens: np.ndarray
    checkpoints: np.ndarray


def count_blocks(n_tokens: np.ndarray) -> np.ndarray:
    """Return the number of blocks in each document, given its token count."""
    return -(-n_tokens // BLOCK_TOKENS)


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge. Ids with a count of 0 get no code."""
    used_ids = np.flatnonzero(counts)
    if len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} different ids do not fit into codes of {max_bits} bits."
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    packages, levels = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[ids_by_count], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_symbol in reversed(levels):
        n_symbols = int(is_symbol[:n_selected].sum())
        lengths[ids_by_count[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


@dataclass(frozen=True, eq=False)
class HuffmanCode:
    """A canonical Huffman code, defined by each id's code length. Codes are assigned in order of length, then id."""

    lengths: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, max_bits: int = DEFAULT_MAX_BITS
    ) -> "HuffmanCode":
        """Build the optimal code for the given id frequencies. The decode table has at most 2 ** `max_bits` entries."""
        if not 1 <= max_bits <= MAX_CODE_BITS:
            raise ValueError(
                f"Codes can have 1 to {MAX_CODE_BITS} bits, not {max_bits}."
            )
        return cls(compute_code_lengths(counts, max_bits))

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> EncodedDocuments:
        """Encode the concatenated token ids of one or more non-empty documents delimited by `bounds`."""
        bit_widths = self.lengths[ids]
        if not bit_widths.all():
            raise ValueError(f"The id {ids[bit_widths.argmin()]} has no code.")
        n_tokens = np.diff(bounds)
        n_bits = np.add.reduceat(bit_widths, bounds[:-1], dtype=np.int64)
        n_bytes = -(-n_bits // 8)
        bit_widths[bounds[1:] - 1] += (8 * n_bytes - n_bits).astype(np.uint8)
        offsets = lengths_to_offsets(bit_widths)[:-1]

        # A padded code is at most 32 bits, so a code starts in every word and may overflow into the next word.
        shifted_codes = self._codes[ids] >> (offsets & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, np.flatnonzero(np.diff(offsets >> 5, prepend=-1))
        )
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0)).astype(np.uint32)
        words[1:] |= word_pairs.astype(np.uint32)

        n_blocks = count_blocks(n_tokens)
        doc_starts = np.repeat(bounds[:-1], n_blocks)
        checkpoints = (
            offsets[doc_starts + BLOCK_TOKENS * positions_in_runs(n_blocks)]
            - offsets[doc_starts]
        )
        return EncodedDocuments(
            words.astype(">u4").view(np.uint8)[: n_bytes.sum()],
            n_bytes,
            n_tokens,
            checkpoints,
        )

    def decode(self, encoded: EncodedDocuments) -> np.ndarray:
        """Decode all documents into a flat array of token ids."""
        n_blocks = count_blocks(encoded.n_tokens)
        offsets = (
            8 * np.repeat(lengths_to_offsets(encoded.n_bytes)[:-1], n_blocks)
            + encoded.checkpoints
        )
        remaining_tokens = np.repeat(
            encoded.n_tokens, n_blocks
        ) - BLOCK_TOKENS * positions_in_runs(n_blocks)
        return self.decode_blocks(
            encoded.data, offsets, np.minimum(remaining_tokens, BLOCK_TOKENS)
        )

    def decode_blocks(
        self, data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode arbitrary blocks given their bit offsets and token counts. Each step is vectorised across blocks."""
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)
        longest_first = np.argsort(-sizes, kind="stable")
        offsets = offsets[longest_first]
        output_offsets = lengths_to_offsets(sizes)[longest_first]
        ids = np.empty(sizes.sum(), np.int32)
        unused_bits = 32 - self._longest
        for step, n_active in enumerate(
            len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        ):
            cursors = offsets[:n_active]
            decoded_ids = self._table[
                (windows[cursors >> 3] << (cursors & 7).astype(np.uint32))
                >> unused_bits
            ]
            ids[output_offsets[:n_active] + step] = decoded_ids
            cursors += self.lengths[decoded_ids]
        return ids

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _table(self) -> np.ndarray:
        """Decode table mapping each `_longest`-bit pattern to the id whose code is its prefix."""
        ids = np.flatnonzero(self.lengths)
        ids = ids[np.argsort(self.lengths[ids], kind="stable")]
        return np.repeat(
            ids, 1 << (self._longest - self.lengths[ids].astype(np.int64))
        ).astype(np.int32)

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id (its first pattern in the decode table), left-aligned in 64 bits."""
        ids, patterns = np.unique(self._table, return_index=True)
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = patterns.astype(np.uint64) << np.uint64(64 - self._longest)
        return codes
