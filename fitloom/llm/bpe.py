"""Encode documents with a byte-level BPE vocabulary and decode token ids back to text."""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers.pre_tokenizers import ByteLevel

from fitloom.llm.bpe_trie import TrieEncoder
from fitloom.llm.rows import doc_id, valid_utf8_text
from fitloom.llm.tasks import (
    lengths_to_offsets,
    pack_binary,
    broadcast_to_workers,
    split_batches,
    unpack_binary,
)
from fitloom.llm.words import (
    BYTE_TO_UNICODE,
    WordCache,
    encode_words,
    spell_bytes,
    split_before_spaces,
)
from fitloom.operators.blocks import repartition_across_cores

ID_TYPE = np.dtype(np.int32)
TEXT_BATCH_BYTES = 1 << 20
CACHE_BYTES = 16 << 20


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer with a vocabulary, merge rules, and added tokens matched verbatim in the text."""

    vocabulary: dict[str, int]
    merges: list[list[str]]
    added_tokens: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> "ByteBpe":
        """Load a Hugging Face `tokenizers` JSON file, rejecting unsupported settings that would change token ids."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported = [
            model["type"] != "BPE"
            or not all(
                chr(codepoint) in model["vocab"]
                for codepoint in BYTE_TO_UNICODE.values()
            ),
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True),
            spec["normalizer"],
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
            *(re.search(r"\s|^\w", token["content"]) for token in added_tokens),
        ]
        if any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            model["vocab"],
            merges,
            {token["content"]: token["id"] for token in added_tokens},
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        packed = encode_words(
            *split_before_spaces(texts), self._stems.lookup, self._rests.lookup
        )
        ids, offsets = unpack_binary(packed, ID_TYPE)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, skipping unknown and null ids and replacing invalid UTF-8 with U+FFFD."""
        unknown_id = len(self._token_bytes) - 1
        token_ids = np.minimum(
            ids.flatten().fill_null(-1).to_numpy().view(np.uint32), unknown_id
        )
        data, token_offsets = unpack_binary(self._token_bytes.take(token_ids))
        contents = pack_binary(
            data,
            token_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [content.decode(errors="replace") for content in contents.to_pylist()],
            pa.string(),
        )

    @cached_property
    def _trie_encoder(self) -> TrieEncoder:
        return TrieEncoder(self.vocabulary, self.merges)

    @cached_property
    def _stems(self) -> WordCache:
        return WordCache(
            lambda stems: self._trie_encoder.encode(list(map(spell_bytes, stems))),
            ID_TYPE,
            CACHE_BYTES,
        )

    @cached_property
    def _rests(self) -> WordCache:
        return WordCache(self._encode_mixed, ID_TYPE, CACHE_BYTES)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        unicode_to_byte = {
            codepoint: byte for byte, codepoint in BYTE_TO_UNICODE.items()
        }
        bytes_by_id = {
            token_id: token.translate(unicode_to_byte).encode("latin-1")
            for token, token_id in self.vocabulary.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self.added_tokens.items()
        }
        return pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 2)
            ],
            pa.binary(),
        )

    def _encode_mixed(self, words: list[str]) -> list[list[int]]:
        """Encode arbitrary words, splitting on added tokens and then at letter, digit and punctuation boundaries."""
        added_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.added_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        pre_tokenizer = ByteLevel(add_prefix_space=False)

        def pre_tokenize(word: str) -> Iterator[str | int]:
            for part in added_pattern.split(word):
                if part in self.added_tokens:
                    yield self.added_tokens[part]
                else:
                    yield from (
                        piece for piece, _ in pre_tokenizer.pre_tokenize_str(part)
                    )

        split_words = [list(pre_tokenize(word)) for word in words]
        text_pieces = [
            piece for word in split_words for piece in word if isinstance(piece, str)
        ]
        encodings = dict(zip(text_pieces, self._trie_encoder.encode(text_pieces)))
        return [
            [token_id for piece in word for token_id in encodings.get(piece, (piece,))]
            for word in split_words
        ]


def encode_documents(
    docs: DataFrame, tokenizer: ByteBpe, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each input row, returning `doc_id`, token `ids` and, if `with_decoded` is set, the `decoded` text.

    Encoding requires no shuffle. Each worker encodes unseen words with a trie and stores their ids in a bounded
    cache. Null and empty texts produce empty lists, and long texts are never truncated. Null ids, duplicate ids and
    duplicate rows are preserved. Empty input returns no rows.
    """
    get_tokenizer = broadcast_to_workers(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", TEXT_BATCH_BYTES):
            encoded = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": get_tokenizer().encode(batch["text"]),
                }
            )
            yield (
                encoded.append_column("decoded", get_tokenizer().decode(encoded["ids"]))
                if with_decoded
                else encoded
            )
            pa.default_memory_pool().release_unused()

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return repartition_across_cores(
        docs.select(doc_id(), valid_utf8_text())
    ).mapInArrow(encode, schema)


def decode_documents(encoded_docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`. A null list decodes to an empty string."""
    get_tokenizer = broadcast_to_workers(encoded_docs.sparkSession, tokenizer)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return get_tokenizer().decode(ids)

    return encoded_docs.select(
        doc_id(), decode(col("ids").cast("array<int>")).alias("text")
    )
