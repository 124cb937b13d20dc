"""Tests for incremental CSV loading. All input lines, including the malformed ones, are synthetic."""

import csv
import io

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit, transform

from fitloom.functions.columns import create_local_dataframe
from fitloom.functions.csv_fields import split_fields, unquoted
from fitloom.plans import ingest
from fitloom.sources.catalog import HEART_CSV_DATASET
from fitloom.sources.csv_lines import infer_schemas
from fitloom.sources.deliveries import IncrementalCsvLoader
from fitloom.sources.sinks import AppendTable
from tests.compare import assert_same_rows, rows_of

LINES = ["target,thalach,oldpeak", "1, 150 ,NA", "1,12..5,0", '1,"150,0', "1,150"]
EXPECTED_ROWS = [
    ("f", 2, "ok", 150.0, None, 1.0),
    ("f", 3, "bad_value", None, None, None),
    ("f", 4, "bad_shape", None, None, None),
    ("f", 5, "bad_shape", None, None, None),
]


@pytest.fixture
def lines(spark):
    rows = [("f", line_no, line) for line_no, line in enumerate(LINES, start=1)]
    return create_local_dataframe(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a," \\é', max_size=5), min_size=1, max_size=4),
        min_size=15,
        max_size=30,
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    fields_df = create_local_dataframe(
        spark, zip(buffer.getvalue().splitlines()), "line string"
    ).withColumn("f", split_fields("line"))
    assert [
        row[0] for row in fields_df.select(transform("f", unquoted)).collect()
    ] == records


def test_rejected_lines_keep_their_text_and_reason(spark, lines, tmp_path):
    loader = IncrementalCsvLoader(spark, str(tmp_path), HEART_CSV_DATASET)
    loader.load(lines.where("line_no > 1"))
    assert {row.reason for row in loader.rejected().collect()} == {"no header line"}

    loader.load(lines.where("line_no = 1"))
    assert rows_of(loader.outcomes()) == EXPECTED_ROWS
    reasons = ["unreadable value", "broken quoting", "wrong number of fields"]
    assert [row[-2:] for row in rows_of(loader.rejected())] == list(
        zip(reasons, LINES[2:])
    )


@pytest.mark.parametrize(
    "order",
    [("line_no = 1", "line_no > 1"), ("line_no > 1", "line_no = 1", "line_no > 0")],
)
def test_quarantine_table_is_independent_of_header_arrival_order(
    spark, lines, tmp_path, order
):
    for predicate in order:
        IncrementalCsvLoader(spark, str(tmp_path), HEART_CSV_DATASET).load(
            lines.where(predicate)
        )
    quarantine_pdf = pd.read_parquet(tmp_path / "quarantine").sort_values("line_no")
    assert list(zip(quarantine_pdf.line_no, quarantine_pdf.status)) == [
        row[1:3] for row in EXPECTED_ROWS[1:]
    ]
    assert pd.read_parquet(tmp_path / "accepted").line_no.tolist() == [2]


def test_loading_new_files_does_not_scan_existing_partitions(spark, lines, tmp_path):
    loader = IncrementalCsvLoader(spark, str(tmp_path), HEART_CSV_DATASET)
    loader.load(lines.withColumn("file_name", explode(lit(["a", "z"]))))
    original_contents = {
        path: path.read_bytes() for path in tmp_path.glob("*/load=*/*.parquet")
    }
    for path in original_contents:
        path.write_bytes(b"made unreadable for the test")
    loader.load(lines)
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert rows_of(loader.outcomes()) == [
        (file_name, *row[1:]) for file_name in "afz" for row in EXPECTED_ROWS
    ]


def test_infers_narrowest_compatible_types(spark):
    raw_lines = [
        "id,size,ok,note,void,huge",
        "1,2,True,x,,1",
        "-3,2.5,NA,7,NaN,1e999",
        "4,null,False,True,,2",
        "cut,short",
    ]
    rows = [("f", line_no, line) for line_no, line in enumerate(raw_lines, start=1)]
    inferred_df = infer_schemas(
        create_local_dataframe(
            spark,
            [*rows, rows[1]],
            "file_name string, line_no bigint, line_text string",
        )
    )
    assert [row[1:] for row in rows_of(inferred_df)] == [
        (1, "id", "bigint", 3, 0),
        (2, "size", "double", 3, 1),
        (3, "ok", "boolean", 3, 1),
        (4, "note", "string", 3, 0),
        (5, "void", "double", 3, 3),
        (6, "huge", "string", 3, 0),
    ]


@pytest.mark.parametrize("table", ["accepted", "quarantine", "waiting"])
def test_interrupted_load_completes_on_retry(
    spark, lines, tmp_path, monkeypatch, table
):
    loader = IncrementalCsvLoader(spark, str(tmp_path), HEART_CSV_DATASET)
    loader.load(lines.where("line_no IN (2, 3)"))
    original_append_new = AppendTable.append_new

    def interrupt_before_append(target, *args):
        if target.path.endswith(table):
            raise KeyboardInterrupt
        original_append_new(target, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(AppendTable, "append_new", interrupt_before_append)
        loader.load(lines.where("line_no NOT IN (2, 3)"))
    loader.load(lines.where("line_no NOT IN (2, 3)"))
    assert rows_of(loader.outcomes()) == EXPECTED_ROWS


def test_load_is_idempotent(spark, odd_dir, tmp_path):
    ingest.load_passengers(spark, odd_dir, str(tmp_path))
    paths = [tmp_path / table for table in ("accepted", "quarantine", "waiting")]
    snapshots = {path: pd.read_parquet(path).astype({"load": str}) for path in paths}
    ingest.load_passengers(spark, odd_dir, str(tmp_path))
    for path, expected_pdf in snapshots.items():
        assert len(expected_pdf)
        assert_same_rows(pd.read_parquet(path).astype({"load": str}), expected_pdf)
