"""Splits texts into words so that each distinct word only needs to be tokenized once."""

import string
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.tasks import lengths_to_offsets, pack_binary, unpack_binary

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_UNICODE = {byte: byte for byte in PRINTABLE_BYTES} | {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(0x100)) - set(PRINTABLE_BYTES)))
}

# Latin-1 letters, which are handled consistently across Unicode versions and normalisation forms.
PLAIN_STEM_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# The second-to-last byte of each multi-byte UTF-8 whitespace character.
MULTIBYTE_WHITESPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
MAX_CACHE_BYTES = 48 << 20
NEW_WORD_BATCH_SIZE = 16_384

WordEncoderFn = Callable[[list[str]], Iterable[Sequence[int]]]


def spell_bytes(word: str) -> str:
    """Map a word's UTF-8 bytes to the characters used by byte-level vocabularies."""
    return word.encode().decode("latin-1").translate(BYTE_TO_UNICODE)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split like `split_words`, but keep each word's leading whitespace and never split a whitespace run."""
    data, text_offsets = unpack_binary(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    after_multibyte_space = (data[starts - 1] >= 0x80) & np.isin(
        data[starts - 2], MULTIBYTE_WHITESPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[starts[~after_multibyte_space]] = is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return pack_binary(data, word_offsets, pa.string()), np.searchsorted(
        word_offsets, text_offsets
    )


class WordCache:
    """Caches packed token ids by word. When full, it evicts the newer half, as frequent words tend to appear early."""

    def __init__(
        self, encode: WordEncoderFn, id_type: np.dtype, max_bytes: int = MAX_CACHE_BYTES
    ):
        self.encode = encode
        self.id_type = id_type
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())

    def lookup(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word. Cache misses are passed to the encoder in sorted order."""
        dict_array = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self.words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(dict_array.dictionary.take(misses)).to_numpy()]
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self._add(dict_array.dictionary.take(misses))
        token_ids = self.ids.take(cache_indices[dict_array.indices.to_numpy()])
        while len(self.words) and self.words.nbytes + self.ids.nbytes > self.max_bytes:
            self.words, self.ids = (
                self.words[: len(self.words) // 2],
                self.ids[: len(self.ids) // 2],
            )
        return token_ids

    def _add(self, words: pa.Array) -> None:
        packed = [self.ids]
        for start in range(0, len(words), NEW_WORD_BATCH_SIZE):
            encoded = list(
                self.encode(words[start : start + NEW_WORD_BATCH_SIZE].to_pylist())
            )
            ids = np.fromiter(chain.from_iterable(encoded), self.id_type)
            packed.append(
                pack_binary(
                    ids, lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
                )
            )
        self.words, self.ids = pa.concat_arrays([self.words, words]), pa.concat_arrays(
            packed
        )


def encode_words(
    words: pa.Array,
    text_offsets: np.ndarray,
    encode_stems: Callable[[pa.Array], pa.Array],
    encode_remainders: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Encode words and return the packed token ids of each text.

    Most words are plain letters followed by punctuation, which tokenizers never merge. For these, the letters go to
    `encode_stems` and the punctuation to `encode_remainders`. All other words go to `encode_remainders` unsplit.
    """
    dict_array = words.dictionary_encode()
    trimmed = pc.ascii_rtrim(dict_array.dictionary, string.punctuation)
    is_plain = pc.match_substring_regex(trimmed, PLAIN_STEM_PATTERN).to_numpy(
        zero_copy_only=False
    )
    data, word_offsets = unpack_binary(dict_array.dictionary)
    part_offsets = np.repeat(word_offsets, 2)[:-1]
    part_offsets[1::2] += pc.binary_length(trimmed).to_numpy() * is_plain
    parts = pack_binary(data, part_offsets, pa.string())
    stem_indices = 2 * np.arange(len(dict_array.dictionary))
    distinct_ids = pc.binary_join_element_wise(
        encode_stems(parts.take(stem_indices)),
        encode_remainders(parts.take(stem_indices + 1)),
        b"",
    )
    ids, id_offsets = unpack_binary(distinct_ids.take(dict_array.indices))
    return pack_binary(ids, id_offsets[text_offsets])
