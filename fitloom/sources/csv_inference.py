"""Read CSV files with schema inference, taking column names from the headers and types from a full scan."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_and, col, expr, lit, when

from fitloom.functions.csv_fields import parse_typed_value, parse_integer
from fitloom.sources.catalog import SchemaError
from fitloom.sources.csv_files import FileGroup, group_files_by_format

# Candidate types, narrowest first, each mapped to its bit in the compatible-type bitmask.
TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}
EMPTY_COLUMN_TYPE = "double"

# A header name and its 0-based occurrence index, which distinguishes duplicate names within a file.
HeaderKey = tuple[str, int]


class InferredColumn(NamedTuple):
    """A column's output name, source CSV header, inferred type and null count."""

    name: str
    header: str
    data_type: str
    n_missing: int


@dataclass(frozen=True)
class InferredTable:
    """Typed `rows` read from CSV files, with the inferred columns and the file and row counts."""

    rows: DataFrame
    columns: list[InferredColumn]
    n_files: int
    n_rows: int


def read_csv_with_inferred_schema(spark: SparkSession, path: str) -> InferredTable:
    """Read a CSV file or directory, inferring the narrowest compatible type for each column across all files.

    Columns are matched by exact header name and are null for files that lack them. Headers that are empty or
    case-insensitive duplicates get a numbered name. A record with the wrong number of fields raises `SchemaError`.
    Spark's built-in inference is not used because it parses 'tRuE' as a boolean and '1d' as a number, and assumes
    all files have the same column order.
    """
    groups = group_files_by_format(spark, path)
    header_keys = list(
        dict.fromkeys(
            key for group in groups for key in _build_header_keys(group.names)
        )
    )
    raw_df = reduce(
        DataFrame.union,
        (_read_aligned_strings(spark, group, header_keys) for group in groups),
    )
    raw_values = [col(f"text_{index}") for index in range(len(header_keys))]
    n_rows, error_message, non_null_counts, type_masks = raw_df.agg(
        F.count("*"),
        F.min("fault"),
        array(*map(F.count, raw_values)),
        array(
            *(
                bit_and(_compute_compatible_type_mask(raw_value))
                for raw_value in raw_values
            )
        ),
    ).first()
    if error_message:
        raise SchemaError(f"A record has the wrong number of fields in {error_message}")

    headers = [header for header, _ in header_keys]
    column_metadata = (
        _deduplicate_column_names(headers),
        headers,
        map(_get_narrowest_type, type_masks),
        (n_rows - n for n in non_null_counts),
    )
    columns = list(map(InferredColumn, *column_metadata))
    typed_df = raw_df.select(
        *(
            raw_value.cast(column.data_type).alias(column.name)
            for raw_value, column in zip(raw_values, columns)
        )
    )
    return InferredTable(
        typed_df, columns, sum(len(group.files) for group in groups), n_rows
    )


def _build_header_keys(names: Sequence[str]) -> list[HeaderKey]:
    occurrences, header_keys = Counter(), []
    for name in names:
        header_keys.append((name, occurrences[name]))
        occurrences[name] += 1
    return header_keys


def _read_aligned_strings(
    spark: SparkSession, group: FileGroup, header_keys: Sequence[HeaderKey]
) -> DataFrame:
    """Read a file group with one string column per header key and a `fault` column describing malformed records."""
    raw_values = {
        key: group.text(index)
        for index, key in enumerate(_build_header_keys(group.names))
    }
    null_value = lit(None).cast("string")
    error_message = expr("_metadata.file_path || ': ' || malformed AS fault")
    return group.read(spark).select(
        error_message,
        *(
            raw_values.get(key, null_value).alias(f"text_{index}")
            for index, key in enumerate(header_keys)
        ),
    )


def _compute_compatible_type_mask(raw_value: Column) -> Column:
    """Return the `TYPE_BITS` mask of types a value parses as, or null for null. Space-padded numbers stay strings."""
    return (
        when(raw_value.contains(" "), 0)
        .when(
            parse_integer(raw_value).isNotNull(),
            TYPE_BITS["bigint"] | TYPE_BITS["double"],
        )
        .when(parse_typed_value(raw_value, "double").isNotNull(), TYPE_BITS["double"])
        .when(parse_typed_value(raw_value, "boolean").isNotNull(), TYPE_BITS["boolean"])
        .when(raw_value.isNotNull(), 0)
    )


def _get_narrowest_type(fitting: int | None) -> str:
    if fitting is None:
        return EMPTY_COLUMN_TYPE
    return next(
        (data_type for data_type, bit in TYPE_BITS.items() if fitting & bit), "string"
    )


def _deduplicate_column_names(headers: Sequence[str]) -> list[str]:
    """Return case-insensitively unique column names, numbering duplicate and empty headers."""
    unique_names: dict[str, str] = {}
    reserved_names = {header.lower() for header in headers}
    for header in headers:
        suffixed_names = (f"{header or 'unnamed'}_{suffix}" for suffix in count(1))
        candidates = chain(
            [header],
            (name for name in suffixed_names if name.lower() not in reserved_names),
        )
        name = next(
            name for name in candidates if name and name.lower() not in unique_names
        )
        unique_names[name.lower()] = name
    return list(unique_names.values())
