"""Safe column names, constants, and the recoding of missing values, flags and labels."""

import json
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, lit, try_element_at, when
from pyspark.sql.types import StructType

MICROSECONDS_PER_DAY = 86_400_000_000


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, preserving dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, treating special characters literally."""
    return expr(quote(name))


def sql_double(value: float | None) -> str:
    """Format a number as a SQL double expression without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def typed_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given array, map or struct type."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup(key_col: str, mapping: Mapping[str, object], value_type: str) -> Column:
    """Look up a string column in a small mapping, returning null for missing keys."""
    return try_element_at(
        typed_literal(mapping, f"map<string, {value_type}>"), column(key_col)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from small driver-side data, such as model weights."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table([list(values) for values in columns], struct.names), struct
    ).coalesce(1)


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"IF(abs({quote(name)}) < double('inf'), {quote(name)}, NULL)")


def all_not_null(names: Iterable[str]) -> Column:
    """Return true for rows where all the given columns are non-null."""
    return expr(" AND ".join(f"{quote(name)} IS NOT NULL" for name in names))


def count_nulls(names: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(" + ".join(f"int({quote(name)} IS NULL)" for name in names))


def parse_boolean(text: Column) -> Column:
    """Parse exactly 'True' or 'False', returning null otherwise. A cast would also accept 'yes' and '0'."""
    return when(text == "True", True).when(text == "False", False)


def format_boolean_sql(bool_expr: str) -> str:
    """Return SQL that formats a boolean as 'True' or 'False', the inverse of `parse_boolean`."""
    return f"CASE {bool_expr} WHEN true THEN 'True' WHEN false THEN 'False' END"


def signed_label(name: str) -> Column:
    """Map class 1 to +1 and all other labels, including null, to -1."""
    return expr(f"IF({quote(name)} = 1, 1, -1)")


def assemble_vector(names: Iterable[str], bias: bool = False) -> Column:
    """Assemble columns into an array of doubles, prepending a constant 1 if `bias` is set."""
    elements = ["1D"] * bias + [f"double({quote(name)})" for name in names]
    return expr(f"CAST(array({', '.join(elements)}) AS array<double>)")


def to_utc_date(name: str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    micros = f"unix_micros({quote(name)})"
    midnight = f"{micros} - pmod({micros}, {MICROSECONDS_PER_DAY})"
    return expr(f"date_from_unix_date(int(({midnight}) div {MICROSECONDS_PER_DAY}))")
