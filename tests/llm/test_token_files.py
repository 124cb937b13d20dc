"""Test Huffman codes against exhaustive search, and token files with an exact round trip."""

import heapq
import json
import zlib
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fitloom.llm.huffman import BLOCK_TOKENS, HuffmanCode, compute_code_lengths
from fitloom.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from fitloom.llm.tasks import lengths_to_offsets
from fitloom.llm.token_files import read_frames, read_tokens, write_tokens
from fitloom.llm.word_tokenizer import WordTokenizer
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_DOCUMENTS,
    documents,
    id_order,
    generate_text,
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizers(request):
    path = resolve_tokenizer_path(request.param)
    tokenizer = WordTokenizer.load(path)
    assert tokenizer.wordwise == (request.param == WORD_TOKENIZER)
    assert json.loads(tokenizer.definition)["truncation"] is None
    return tokenizer, Tokenizer.from_file(str(path))


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    tokenizer, reference_tokenizer = tokenizers
    actual = [
        np.frombuffer(ids, tokenizer.id_type).tolist()
        for ids in tokenizer.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 1, 2, 3, 8, 50, 1000]), min_size=1, max_size=6),
    st.integers(3, 4),
)
def test_length_limited_codes_are_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    assert (
        1 <= lengths.min() and lengths.max() <= max_bits and (0.5**lengths).sum() <= 1
    )
    assert (
        lengths @ np.array(counts)
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_high_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 500, 3000)
    heap, expected_bits = sorted(counts.tolist()), 0
    while len(heap) > 1:
        heapq.heappush(heap, merged := heapq.heappop(heap) + heapq.heappop(heap))
        expected_bits += merged
    assert compute_code_lengths(counts, 25) @ counts == expected_bits


def test_codes_are_canonical():
    code = HuffmanCode.from_counts(np.array([1, 0, 9, 1, 4]))
    assert code.lengths.tolist() == [3, 0, 1, 3, 2]
    assert code.encode(np.array([2, 4, 0, 3]), np.array([0, 4])).data.tolist() == [
        0b0_10_110_11,
        0b1_0000000,
    ]
    with pytest.raises(ValueError, match="no code"):
        code.encode(np.array([1]), np.array([0, 1]))
    with pytest.raises(ValueError, match="do not fit"):
        HuffmanCode.from_counts(np.ones(5, int), max_bits=2)


@pytest.mark.parametrize("n_ids, max_bits", [(1, 18), (2, 1), (40, 6), (40, 25)])
def test_decodes_full_stream_and_individual_blocks(n_ids, max_bits):
    code = HuffmanCode.from_counts(2 ** np.arange(n_ids), max_bits)
    offsets = lengths_to_offsets(
        np.array([3 * BLOCK_TOKENS + 5, 1, BLOCK_TOKENS, 1, 1, BLOCK_TOKENS + 1])
    )
    ids = np.random.default_rng(1).integers(0, n_ids, offsets[-1])
    encoded = code.encode(ids, offsets)
    assert code.decode(encoded).tolist() == ids.tolist()
    third_block = code.decode_blocks(
        encoded.data, encoded.checkpoints[2:3], np.array([BLOCK_TOKENS])
    )
    assert third_block.tolist() == ids[2 * BLOCK_TOKENS : 3 * BLOCK_TOKENS].tolist()


def test_round_trip_preserves_documents_in_id_order(spark, tmp_path):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((500 - i, generate_text(i, 60)) for i in range(99)),
        *[(77, generate_text(7, 60))] * 300,
    ]
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    output_dir = tmp_path / "token files"
    manifest_df = write_tokens(
        documents(spark, rows),
        WordTokenizer.load(tokenizer_path),
        1,
        str(output_dir),
        range_bytes=20_000,
    )
    assert max(entry.documents for entry in manifest_df.collect()) < 100

    stored_rows = sorted(
        read_tokens(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected = Counter(
        (
            doc_id,
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        )
        for doc_id, text in rows
    )
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == expected
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=id_order
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert all(
        row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        for row in stored_rows
    )

    content = bytearray(min(output_dir.glob("*.huf")).read_bytes())
    content[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(read_frames(pa.BufferReader(content)))


def test_empty_table(spark, tmp_path):
    tokenizer = WordTokenizer.load(resolve_tokenizer_path(WORD_TOKENIZER))
    assert write_tokens(documents(spark, []), tokenizer, 1, str(tmp_path)).count() == 0
    assert read_tokens(spark, str(tmp_path)).count() == 0
