"""Parse typed rows and infer schemas from CSV lines stored as (file_name, line_no, line_text) rows.

Each file has its own header on line 1. Headers are reduced to a compact layout table that is joined to the lines
in any partition, so one large file is parsed with the same parallelism as many small files.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    col,
    isnotnull,
    transform,
    when,
)

from fitloom import storage
from fitloom.functions.columns import typed_literal, quote, parse_boolean
from fitloom.functions.csv_fields import (
    parse_decimal,
    field_text,
    split_fields,
    parse_typed_value,
    unquoted,
    parse_integer,
    strip_carriage_return,
)
from fitloom.operators.joins import join_lookup
from fitloom.sources.catalog import Dataset

LINE_KEY = ["file_name", "line_no"]

# Rejection reasons in validation order, mapped to the status reported for each.
NO_HEADER = "no header line"
STATUS_BY_REASON = {
    NO_HEADER: "bad_header",
    "header lacks a column": "bad_header",
    "broken quoting": "bad_shape",
    "wrong number of fields": "bad_shape",
    "unreadable value": "bad_value",
    "missing value": "bad_value",
}


def clean_lines(lines_df: DataFrame) -> DataFrame:
    """Strip carriage returns and drop empty lines."""
    stripped_df = lines_df.select(
        *LINE_KEY, strip_carriage_return("line_text").alias("line_text")
    )
    return stripped_df.filter("line_text <> ''")


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return `has_header` and the column `names` (null if absent or malformed) for each file in the cleaned lines."""
    headers_df = lines_df.select(
        "file_name", F.expr("IF(line_no = 1, line_text, NULL) AS header")
    ).distinct()
    files_df = headers_df.groupBy("file_name").agg(F.max("header").alias("header"))
    column_names = transform(split_fields("header"), unquoted)
    return files_df.select(
        "file_name",
        isnotnull("header").alias("has_header"),
        column_names.alias("names"),
    )


def parse_lines(
    lines_df: DataFrame, headers_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Parse each cleaned data line into a `status` and either typed columns or a rejection `reason` and raw text.

    Fields of the same type are cast together as one array. One expression per column would generate a method too
    large for the JVM to compile, and run several times slower.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, data_type in dataset.columns.items():
        columns_by_type.setdefault(data_type, []).append(name)

    fields_df = _with_fields(
        lines_df, _resolve_file_layouts(headers_df, dataset, columns_by_type), "left"
    )
    fields_by_type = {
        dtype: F.expr(
            f"transform({dtype}_positions, position -> get(fields, position))"
        )
        for dtype in columns_by_type
    }
    texts_df = fields_df.withColumns(
        {
            f"{dtype}_texts": transform(fields, field_text)
            for dtype, fields in fields_by_type.items()
        }
    )
    typed_df = texts_df.withColumns(
        {
            f"{dtype}_values": _try_cast_array(F.expr(f"{dtype}_texts"), dtype)
            for dtype in columns_by_type
        }
    )

    # An invalid boolean is treated as null rather than as a cast failure that rejects the line.
    cast_checks = [
        f"size(array_compact({dtype}_values)) < size(array_compact({dtype}_texts))"
        for dtype in columns_by_type
        if dtype not in ("string", "boolean")
    ]
    value_exprs = {
        name: f"{dtype}_values[{columns_by_type[dtype].index(name)}]"
        for name, dtype in dataset.columns.items()
    }
    null_checks = [f"{value_exprs[name]} IS NULL" for name in dataset.never_missing]
    structure_checks = (
        "usable IS NULL",
        "NOT usable",
        "fields IS NULL",
        "size(fields) <> n_fields",
    )
    checks = *structure_checks, " OR ".join(cast_checks), " OR ".join(null_checks)
    reason_cases = " ".join(
        f"WHEN {check} THEN '{reason}'"
        for check, reason in zip(checks, STATUS_BY_REASON)
        if check
    )
    status_cases = " ".join(
        f"WHEN '{reason}' THEN '{status}'"
        for reason, status in STATUS_BY_REASON.items()
    )
    return typed_df.withColumn("reason", F.expr(f"CASE {reason_cases} END")).selectExpr(
        *LINE_KEY,
        f"CASE reason {status_cases} ELSE 'ok' END AS status",
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
        *(
            f"IF(reason IS NULL, {expr}, NULL) AS {quote(name)}"
            for name, expr in value_exprs.items()
        ),
    )


def _resolve_file_layouts(
    headers_df: DataFrame, dataset: Dataset, columns_by_type: dict[str, list[str]]
) -> DataFrame:
    """Return each file's field count, whether it has all required columns, and its column indexes (-1 if absent)."""

    def build_header_array(columns: list[str]) -> Column:
        return typed_literal(
            [dataset.header(name) for name in columns], "array<string>"
        )

    def find_index(header: Column) -> Column:
        return array_position("names", header).cast("int") - 1

    required_headers = build_header_array(
        [name for name in dataset.columns if name not in dataset.optional]
    )
    return headers_df.select(
        "file_name",
        array_size("names").alias("n_fields"),
        array_size(array_except(required_headers, "names"))
        .eqNullSafe(0)
        .alias("usable"),
        *(
            transform(build_header_array(columns), find_index).alias(
                f"{dtype}_positions"
            )
            for dtype, columns in columns_by_type.items()
        ),
    )


def _with_fields(lines_df: DataFrame, layouts_df: DataFrame, how: str) -> DataFrame:
    records_df = join_lookup(
        lines_df.filter("line_no > 1"), layouts_df, "file_name", how
    )
    return records_df.withColumn("fields", split_fields("line_text"))


def _try_cast_array(texts: Column, data_type: str) -> Column:
    """Cast an array of strings to the declared type, returning null for elements that cannot be parsed."""
    return (
        texts
        if data_type == "string"
        else transform(texts, lambda text: parse_typed_value(text, data_type))
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file from its cleaned, well-formed lines."""
    headers_df = storage.stage(
        extract_file_headers(lines_df.filter("line_no = 1")), "headers"
    )
    field_counts_df = headers_df.selectExpr(
        "file_name", "array_size(names) AS n_fields"
    )
    fields_df = _with_fields(lines_df.distinct(), field_counts_df, "inner").selectExpr(
        "file_name",
        "posexplode(IF(array_size(fields) = n_fields, fields, NULL)) AS (position, field)",
    )
    text = col("text")
    value_type = (
        when(parse_integer(text).isNotNull(), "whole")
        .when(F.abs(parse_decimal(text)) < math.inf, "decimal")
        .when(parse_boolean(text).isNotNull(), "flag")
    )
    type_counts_df = (
        fields_df.withColumn("text", field_text(col("field")))
        .withColumn("kind", value_type)
        .groupBy("file_name", "position")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(text) AS n_values"),
            *(
                F.expr(f"count_if(kind = '{name}') AS n_{name}")
                for name in ("whole", "decimal", "flag")
            ),
        )
    )
    columns_df = headers_df.selectExpr(
        "file_name", "posexplode(names) AS (position, column_name)"
    )
    return (
        columns_df.join(type_counts_df, ["file_name", "position"], "left")
        .fillna(0)
        .selectExpr(
            "file_name",
            "position + 1 AS ordinal",
            "column_name",
            """CASE n_values WHEN 0 THEN 'double' WHEN n_whole THEN 'bigint' WHEN n_whole + n_decimal THEN 'double'
                             WHEN n_flag THEN 'boolean' ELSE 'string' END AS inferred_type""",
            "n_rows",
            "n_rows - n_values AS n_missing",
        )
    )
