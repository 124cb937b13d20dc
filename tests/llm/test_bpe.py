"""Test the trie-based BPE encoder against the tokenizers library."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from fitloom.llm.bpe import ByteBpe, decode_documents, encode_documents
from fitloom.llm.bpe_trie import TrieEncoder
from fitloom.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from fitloom.llm.words import WordCache
from tests.llm.made_up import EDGE_CASE_TEXTS, EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.load(resolve_tokenizer_path(BYTE_TOKENIZER))


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=6))
def test_edge_case_texts_match_library_ids_and_round_trip(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


def test_decode_and_encode_match_library_on_random_token_sequences(tokenizer, library):
    sequences = np.random.default_rng(0).permutation(50_400).reshape(-1, 8).tolist()
    texts = tokenizer.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert texts.to_pylist() == [
        library.decode(ids, skip_special_tokens=False) for ids in sequences
    ]
    joined_texts = [text.replace(" ", "", 4) for text in texts.to_pylist()]
    assert tokenizer.encode(pa.array(joined_texts)).to_pylist() == [
        library.encode(text).ids for text in joined_texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_lists_with_ties_and_unreachable_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = tuple(rng.choices(tokens, k=2))
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    words = ["".join(rng.choices("aab", k=rng.randint(0, 16))) for _ in range(500)]
    model = BPE(vocabulary, merges)
    expected = [tuple(token.id for token in model.tokenize(word)) for word in words]
    assert TrieEncoder(vocabulary, merges).encode(words) == expected


def test_shared_prefix_is_encoded_once(monkeypatch):
    encoder = TrieEncoder({"a": 0, "b": 1, "ab": 2}, [("a", "b")])
    visited = []
    original_last_token = encoder._last_token

    def last_token_spy(word, depth, path):
        visited.append(word[:depth])
        return original_last_token(word, depth, path)

    monkeypatch.setattr(encoder, "_last_token", last_token_spy)
    assert encoder.encode(["abab", "ab", "abb", "abab"]) == [
        (2, 2),
        (2,),
        (2, 1),
        (2, 2),
    ]
    assert visited == ["a", "ab", "aba", "abab", "abb"]


def test_full_cache_respects_size_limit_and_returns_correct_ids():
    cache = WordCache(
        lambda words: [list(word.encode()) for word in words],
        np.dtype(np.uint8),
        max_bytes=500,
    )
    for seed in range(5):
        words = [
            str(number) for number in np.random.default_rng(seed).integers(0, 300, 200)
        ]
        assert cache.lookup(pa.array(words)).to_pylist() == [
            word.encode() for word in words
        ]
        assert 0 < cache.words.nbytes + cache.ids.nbytes <= 500


def test_edge_case_documents_round_trip(spark, library):
    tokenizer = ByteBpe.load(resolve_tokenizer_path(BYTE_TOKENIZER))
    encoded_df = encode_documents(
        documents(spark, EDGE_CASE_DOCUMENTS), tokenizer, with_decoded=True
    )
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    expected = Counter(
        (doc_id, tuple(library.encode(text).ids), text) for doc_id, text in texts
    )
    assert (
        Counter(
            (row.doc_id, tuple(row.ids), row.decoded) for row in encoded_df.collect()
        )
        == expected
    )
    assert Counter(
        map(tuple, decode_documents(encoded_df, tokenizer).collect())
    ) == Counter(texts)

    invalid_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -5, 60_000, 65])], "doc_id long, ids array<int>"
    )
    assert sorted(map(tuple, decode_documents(invalid_df, tokenizer).collect())) == [
        (1, ""),
        (2, "ab"),
    ]
    assert encode_documents(documents(spark, []), tokenizer).count() == 0


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe.load(resolve_tokenizer_path(WORD_TOKENIZER))
