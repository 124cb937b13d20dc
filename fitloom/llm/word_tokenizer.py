"""Wraps Hugging Face tokenizers, caching token ids per distinct word when that does not change the output."""

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fitloom.llm.words import WordCache, encode_words, spell_bytes, split_words

# Configuration of lower-casing word-level BPE tokenizers, which tokenize each word independently.
SUPPORTED_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


@dataclass(frozen=True)
class WordTokenizer:
    """Wraps any Hugging Face tokenizer without truncation, padding or templates. Faster when `wordwise` is true."""

    definition: str
    vocabulary_size: int
    wordwise: bool

    @classmethod
    def load(cls, path: str | Path) -> "WordTokenizer":
        """Load a tokenizer from a file."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(definition := tokenizer.to_str())
        added_tokens = [token["content"] for token in config["added_tokens"]]
        wordwise = all(
            config[key] == expected
            for key, expected in SUPPORTED_TOKENIZER_CONFIG.items()
        ) and all(
            content.split() == [content] and not content[0].isalpha()
            for content in added_tokens
        )
        return cls(definition, max(tokenizer.get_vocab().values()) + 1, wordwise)

    @property
    def id_type(self) -> np.dtype:
        """The smallest unsigned dtype that can hold every token id."""
        return np.min_scalar_type(self.vocabulary_size - 1)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as `id_type`."""
        if not self.wordwise:
            return self._whole.lookup(texts)
        words, offsets = split_words(texts)
        return encode_words(
            words,
            offsets,
            lambda stems: self._stems.lookup(pc.utf8_lower(stems)),
            self._whole.lookup,
        )

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _whole(self) -> WordCache:
        encode = self._library.encode
        return WordCache(
            lambda texts: (
                encode(text, add_special_tokens=False).ids for text in texts
            ),
            self.id_type,
        )

    @cached_property
    def _stems(self) -> WordCache:
        """Cache for plain lower-case stems, which need no normalisation or splitting and go directly to the model."""
        tokenize = self._library.model.tokenize

        def encode_stems(stems: list[str]) -> list[tuple[int, ...]]:
            return [
                (
                    tuple([token.id for token in tokenize(spell_bytes(stem))])
                    if stem
                    else ()
                )
                for stem in stems
            ]

        return WordCache(encode_stems, self.id_type)
