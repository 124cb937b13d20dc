"""Tests for loading CSV files with schema inference. All test data is synthetic."""

import csv
from itertools import product

import pandas as pd
import pytest

from fitloom.plans import ingest
from fitloom.sources.catalog import SchemaError
from fitloom.sources.csv_inference import read_csv_with_inferred_schema
from tests.compare import rows_of


def write(path, records, line_ending="\n"):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_ending).writerows(records)


def test_infers_types_from_all_values_across_files(spark, tmp_path):
    column_cases = {
        "whole": (["+1", "-9223372036854775808"], "bigint", [1, -(2**63)]),
        "huge": (["1", "9223372036854775808"], "double", [1, 2**63]),
        "decimal": (["7.", ".5E-1"], "double", [7, 0.05]),
        "flag": (["True", "N/A"], "boolean", [True, None]),
        "gaps": (["NaN", "null"], "double", [None, None]),
        "lower case": (["False", "true"], "string", ["False", "true"]),
        "mixed": (["1", "True"], "string", ["1", "True"]),
        "in.finite": (["1", "1e999"], "string", ["1", "1e999"]),
        "`suffix`": (["1d", "NA"], "string", ["1d", None]),
        "padded": ([" 1", "2"], "string", [" 1", "2"]),
    }
    raw_values, expected_types, expected_values = zip(*column_cases.values())
    first_row, second_row = zip(*raw_values)
    (tmp_path / "in").mkdir()
    write(tmp_path / "in" / "a.csv", [column_cases, first_row])
    write(
        tmp_path / "in" / "b.csv", [list(column_cases)[::-1], second_row[::-1]], "\r\n"
    )
    write(tmp_path / "in" / "c.csv", [column_cases])

    df = ingest.load_inferred(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    assert df.dtypes == list(zip(column_cases, expected_types))
    assert set(map(tuple, df.collect())) == set(zip(*expected_values))
    schema_report = pd.read_parquet(tmp_path / "out" / "schema")
    assert (
        list(zip(schema_report.column_name, schema_report.inferred_type)) == df.dtypes
    )
    assert list(schema_report.n_missing) == [
        column_values.count(None) for column_values in expected_values
    ]
    assert pd.read_parquet(tmp_path / "out" / "shape").to_numpy().tolist() == [
        [3, 2, 10]
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("alphabet", ['a ,"\\\t#😀', 'a ,"\\\n\r'])
def test_strings_with_special_characters_round_trip(spark, tmp_path, ending, alphabet):
    strings = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(alphabet, repeat=length)
    ]
    records = [
        (text, index, text) for index, text in enumerate([*strings, alphabet * 20_000])
    ]
    write(tmp_path / "texts.csv", [("first", "number", "last"), *records], ending)
    assert (
        rows_of(read_csv_with_inferred_schema(spark, str(tmp_path)).rows, "number")
        == records
    )


def test_normalizes_headers_and_merges_schemas_across_files(spark, tmp_path):
    write(
        tmp_path / "a.csv", [["x", "X", "x", "", "x_1", "two\nlines"], range(6)], "\r\n"
    )
    write(tmp_path / "b.csv", [["two\nlines", "X", "new"], [7, 8, 9]])
    df = read_csv_with_inferred_schema(spark, str(tmp_path)).rows
    assert df.columns == ["x", "X_2", "x_3", "unnamed_1", "x_1", "two\nlines", "new"]
    assert set(map(tuple, df.collect())) == {
        (0, 1, 2, 3, 4, 5, None),
        (None, 8, None, None, None, 7, 9),
    }


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("a,b\n1,2\n3", "wrong number of fields in .*: 3"),
        ('a,b\n1,"2', "broken quoting"),
        ("", "no header"),
    ],
)
def test_rejects_malformed_files(spark, tmp_path, text, message):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(SchemaError, match=message):
        read_csv_with_inferred_schema(spark, str(tmp_path))
