"""Read CSV files with Spark's CSV reader, resolving columns by each file's header row."""

import csv
from dataclasses import dataclass
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    regexp_extract,
    when,
)

from fitloom import storage
from fitloom.functions.csv_fields import MISSING_TOKENS, parse_typed_value
from fitloom.operators.ranking import add_presorted_row_numbers
from fitloom.sources.catalog import Dataset, SchemaError

# Quotes are escaped by doubling (RFC 4180). Column pruning is off so records are validated against the full header.
READER_OPTIONS = {
    "header": True,
    "escape": '"',
    "columnNameOfCorruptRecord": "malformed",
    "columnPruning": False,
}
# Matches everything up to the first unquoted carriage return.
FIRST_RECORD_PATTERN = r'\A(?:"[^"]*+"?+|[^"\r]++)*+'


@dataclass(frozen=True)
class FileGroup:
    """Files with the same column `names` and line ending. `multi_line` is set if quoted fields contain line breaks."""

    files: list[str]
    names: list[str]
    line_ending: str
    multi_line: bool

    @property
    def fields(self) -> list[str]:
        return [f"field_{index}" for index in range(len(self.names))]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all `fields` as strings, capturing records with the wrong field count in the `malformed` column."""
        schema = ", ".join(f"{field} string" for field in [*self.fields, "malformed"])
        # Without an explicit lineSep, Spark normalises line breaks inside quoted fields.
        multiline_options = (
            {"multiLine": True, "lineSep": self.line_ending} if self.multi_line else {}
        )
        return spark.read.options(**READER_OPTIONS, **multiline_options).csv(
            self.files, schema
        )

    def text(self, index: int) -> Column:
        """The text of one field of a record, or null if it spells a missing value."""
        field = col(self.fields[index])
        return when(~field.isin(*MISSING_TOKENS), field)


def read_csv(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Parse a CSV file or directory once and stage the result in shared storage.

    `multiLine` makes files unsplittable, so it is only enabled for files with line breaks inside quoted fields.
    Invalid records raise `SchemaError`. To quarantine them instead, use `deliveries.IncrementalCsvLoader`.
    """
    groups = group_files_by_format(spark, path)
    row_id_presence = {dataset.row_id in group.names for group in groups}
    parsed_df = reduce(
        DataFrame.union,
        (_read_declared_columns(spark, group, dataset) for group in groups),
    )
    if dataset.row_id and row_id_presence == {False}:
        staged_df = add_presorted_row_numbers(
            parsed_df.drop(dataset.row_id), dataset.row_id, "piece", reused=True
        )
    else:
        staged_df = storage.stage(parsed_df, dataset.name)
    if (
        invalid_row := staged_df.filter("fault IS NOT NULL")
        .orderBy("piece", "fault")
        .first()
    ):
        raise SchemaError(
            f"A record of {invalid_row.piece.file} does not fit {dataset.name}: {invalid_row.fault}"
        )
    if True in row_id_presence:
        n_rows, n_ids = staged_df.agg(count("*"), count(dataset.row_id)).first()
        if n_ids < n_rows:
            raise SchemaError(
                f"Only {n_ids} of the {n_rows} rows of {dataset.name} have a {dataset.row_id}."
            )
    return staged_df.select(*dataset.columns)


def group_files_by_format(spark: SparkSession, path: str) -> list[FileGroup]:
    """Group non-empty files by header, line ending and multiline mode, sorted by path."""
    lines_df = _read_lines(spark, path).filter(r"trim(' \r' FROM line) <> ''")
    file_summary_df = lines_df.groupBy("file").agg(
        min_by("line", "place").alias("start"),
        expr(
            r"bool_or(odd_quotes OR contains(trim(TRAILING '\r' FROM line), '\r')) AS multi_line"
        ),
        expr("count_if(odd_quotes) % 2 = 1 AS unclosed_quote"),
    )
    groups = []
    for files, header, line_ending, multi_line, has_unclosed_quote in _group_by_header(
        file_summary_df, "multi_line", "unclosed_quote"
    ):
        if has_unclosed_quote:
            raise SchemaError(f"{files[0]} has broken quoting.")
        header_groups = (
            _group_by_header(_read_multiline_headers(spark, files))
            if header.count('"') % 2
            else [(files, header, line_ending)]
        )
        groups += (
            FileGroup(paths, next(csv.reader([header_text])), line_sep, multi_line)
            for paths, header_text, line_sep in header_groups
        )
    if not groups:
        raise SchemaError(f"{path} has no header.")
    return sorted(groups, key=lambda group: group.files[0])


def _read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each LF-delimited `line` with its `file`, position (`place`) and odd quote count flag (`odd_quotes`)."""
    return spark.read.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS odd_quotes""",
    )


def _read_multiline_headers(spark: SparkSession, files: list[str]) -> DataFrame:
    """For files whose first line has an unclosed quote, concatenate the lines through its closing line as `start`."""
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_df = _read_lines(spark, files).filter("place.file_block_start = 0")
    header_lines_df = lines_df.withColumn(
        "odd_before", count_if("odd_quotes").over(preceding_window)
    ).filter("odd_before < 2")
    concat_expr = (
        r"array_join(sort_array(collect_list(struct(place, line))).line, '\n')"
    )
    return header_lines_df.groupBy("file").agg(
        expr(rf"trim(LEADING '\r\n' FROM {concat_expr}) AS start")
    )


def _group_by_header(df: DataFrame, *extra_keys: str) -> list[tuple]:
    """Extract each file's header from `start` and return (files, header, line ending, *extra_keys) for each group."""
    line_ending = expr(
        r"CASE length(start) - length(header) WHEN 0 THEN '\n' WHEN 1 THEN '\r\n' ELSE '\r' END"
    )
    headers_df = df.withColumn(
        "header", regexp_extract("start", FIRST_RECORD_PATTERN, 0)
    )
    groups = (
        headers_df.groupBy("header", line_ending, *extra_keys)
        .agg(collect_list("file"))
        .collect()
    )
    return [(sorted(map(unquote, files)), *group_key) for *group_key, files in groups]


def _read_declared_columns(
    spark: SparkSession, group: FileGroup, dataset: Dataset
) -> DataFrame:
    """Read a file group's declared columns, adding each record's file split (`piece`) and parse error (`fault`)."""
    raw_values = {}
    for name in dataset.columns:
        if matched_header := next(
            (
                candidate
                for candidate in (dataset.header(name), name)
                if candidate in group.names
            ),
            None,
        ):
            raw_values[name] = group.text(group.names.index(matched_header))
        elif name in (*dataset.optional, dataset.row_id):
            raw_values[name] = lit(None).cast("string")
        else:
            raise SchemaError(
                f"The header of {group.files[0]} lacks the column '{dataset.header(name)}'."
            )
    parsed_values = {
        name: parse_typed_value(raw_values[name], data_type)
        for name, data_type in dataset.columns.items()
    }

    # Boolean values other than True or False are treated as null rather than as parse errors.
    validated_columns = [
        name for name, data_type in dataset.columns.items() if data_type != "boolean"
    ]
    has_parse_error = reduce(
        or_, (raw_values[name].isNotNull() & isnull(name) for name in validated_columns)
    )
    reason = when(isnotnull("malformed"), "wrong number of fields").when(
        has_parse_error, "unreadable value"
    )
    file_split = expr(
        "struct(_metadata.file_path AS file, _metadata.file_block_start AS start)"
    )
    error_message = concat(
        reason, lit(" in "), coalesce("malformed", concat_ws(",", *group.fields))
    )
    return (
        group.read(spark)
        .withColumns({"piece": file_split, **parsed_values})
        .select("piece", error_message.alias("fault"), *parsed_values)
    )
