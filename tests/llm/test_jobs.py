"""Test the jobs on the sample tables, and the pipeline on a synthetic corpus with known bad documents."""

import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fitloom.llm import jobs, sql
from fitloom.llm.pii.rules import find_by_rules
from tests.compare import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    generate_text,
)

REFERENCE_SQL_BY_JOB = {
    jobs.exact_copies: sql.EXACT_DEDUP_SQL,
    jobs.benchmark_leaks: sql.BENCHMARK_CONTAMINATION_SQL,
}
BENCHMARK_QUESTION = generate_text(77, 30)
CLEAN_DOCUMENTS = {doc_id: generate_text(doc_id, 150) for doc_id in range(100, 160)} | {
    160: generate_text(160, 9000)
}
DIRTY_DOCUMENTS = {
    200: CLEAN_DOCUMENTS[100].replace(" ", "\n "),
    201: CLEAN_DOCUMENTS[160].replace("s", "S") + " more",
    202: f"{generate_text(202, 3000)} {BENCHMARK_QUESTION} {generate_text(203, 50)}",
    203: "1234 5678 !!!",
    204: "Το γρήγορο καφέ αλεπουδάκι πηδά πάνω από τον σκύλο",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(data_dir, rows):
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    langs = ["north" if doc_id in CLEAN_DOCUMENTS else None for doc_id in ids]
    columns = {
        "text": texts,
        "lang": langs,
        **{name: [name] * len(rows) for name in CONFLICTING_COLUMN_NAMES},
    }
    string_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    pq.write_table(
        pa.table({"doc_id": pa.array(ids, pa.int64()), **string_columns}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def sample(sample_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, sample_dir, job):
    expected = run_sql(sample_dir, REFERENCE_SQL_BY_JOB[job])
    assert expected.num_rows
    assert_same_rows(job(spark, sample_dir), expected)


def test_language_id_holdout_split_and_accuracy(spark, sample_dir, sample):
    rows = jobs.languages(spark, sample_dir).collect()
    assert {row.doc_id for row in rows if row.held_out} == {
        n for n in sample if zlib.crc32(b"%d" % n) % 5 == 0
    }
    assert sum(
        row.lang_pred == sample[row.doc_id]["lang"] and not row.rejected for row in rows
    ) > 0.98 * len(sample)


def test_neural_model_outperforms_word_count_baseline_on_held_out_documents(
    spark, sample_dir, sample
):
    held_out = (
        jobs.language_model_scores(spark, sample_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == {
        n for n in sample if zlib.crc32(b"%d" % n) % 5 == 1
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_pii_digests_and_counts_match_rule_based_detection(spark, sample_dir, sample):
    rows = jobs.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(sample) and any(row.spans for row in rows)
    for row in rows:
        spans = find_by_rules(sample[row.doc_id]["text"])
        span_strings = [f"{span.kind}:{span.start}:{span.end}" for span in spans]
        assert row.base_sha256 == sha256(",".join(span_strings)) and set(
            span_strings
        ) <= set(row.spans.split(","))
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )


def test_hex_fingerprints_match_reference_simhash(spark, sample_dir, sample):
    actual = {
        row.doc_id: row.fingerprint
        for row in jobs.near_copies(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: f"{brute_force.simhash(row['text']):016x}"
        for doc_id, row in sample.items()
    }


def test_pipeline_keeps_clean_documents_and_drops_dirty_ones(spark, tmp_path):
    encoded_df = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path,
            [*CLEAN_DOCUMENTS.items(), *DIRTY_DOCUMENTS.items(), *EDGE_CASE_DOCUMENTS],
        ),
    )
    rows = encoded_df.collect()
    assert [row.doc_id for row in rows].count(10) == 1 and not {1, 2, 3} & {
        row.doc_id for row in rows
    }
    reference_tokenizer = Tokenizer.from_file(
        str(jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    )
    expected = [
        (doc_id, reference_tokenizer.encode(text).ids, text)
        for doc_id, text in CLEAN_DOCUMENTS.items()
    ]
    assert sorted(
        tuple(row) for row in rows if row.doc_id in CLEAN_DOCUMENTS | DIRTY_DOCUMENTS
    ) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text), ids)
        for doc_id, ids, text in expected
    ]


def test_every_stage_handles_empty_input(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [])
    docs_df = jobs.read(spark, data_dir, "documents")
    *filtered_dfs, encoded_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        all(df.dtypes == docs_df.dtypes and df.isEmpty() for df in filtered_dfs)
        and encoded_df.isEmpty()
    )
