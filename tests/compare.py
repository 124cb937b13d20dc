"""Helpers for comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Table = DataFrame | pd.DataFrame | pa.Table


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rows_of(df: DataFrame, *sort_cols: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by the given columns (all columns by default)."""
    return [
        tuple(row)
        for row in df.orderBy(*(sort_cols or range(1, len(df.columns) + 1))).collect()
    ]


def assert_same_rows(
    actual: Table, expected: Table, rtol: float = 1e-9, atol: float = 1e-9
) -> None:
    """Assert that column names, column order and rows match. Tolerances apply only to floating-point values."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = pa.table(
        {
            field.name: expected[field.name].cast(_to_nullable_type(field.type))
            for field in actual.schema
        }
    )

    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    for name, actual_col, expected_col in zip(
        actual.column_names,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), f"lengths differ in {name}"
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=rtol,
                atol=atol,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, such as {mismatches[:5]}"
            )


def _to_nullable_type(data_type: pa.DataType) -> pa.DataType:
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _to_arrow(table: Table) -> pa.Table:
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table.toArrow() if isinstance(table, DataFrame) else table
