"""DuckDB reference queries for the jobs in `overview` and `ingest`."""

from fitloom.plans.concrete.experiment import MEASUREMENTS
from fitloom.plans.concrete.sql import FINITE_TESTS
from fitloom.plans.passengers.design import ROLES
from fitloom.plans.passengers.sql import FINITE_PASSENGERS
from fitloom.plans.sql_parts import (
    csv_fields_sql,
    histogram_sql,
    is_decimal_sql,
    parsed_lines_sql,
    unpivot_sql,
)
from fitloom.sources import catalog

_TYPE_CATEGORIES = {
    "bigint": "integer",
    "int": "integer",
    "double": "float",
    "boolean": "boolean",
    "string": "text",
}
_TABLES = (
    catalog.CONCRETE_TESTS,
    catalog.PASSENGERS,
    catalog.HEART_EXAMS,
    catalog.PULSAR_TRAIN,
    catalog.PULSAR_TEST,
)

TABLE_OVERVIEW = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal, '{_TYPE_CATEGORIES[data_type]}' AS kind,
               count(*) AS n_rows, {len(table.columns)} AS n_columns,
               count(*) FILTER ({f"isfinite({name}) IS NOT TRUE" if data_type == "double" else f"{name} IS NULL"})
                   AS n_missing
        FROM {table.name}"""
    for table in _TABLES
    for ordinal, (name, data_type) in enumerate(table.columns.items(), start=1)
)

NUMERIC_HISTOGRAMS = f"""
    WITH tests AS {FINITE_TESTS}, people AS {FINITE_PASSENGERS}
    SELECT 'concrete_tests' AS table_name, * FROM {histogram_sql(unpivot_sql("tests", MEASUREMENTS), "column_name", 30)}
    UNION ALL
    SELECT 'passengers', * FROM {histogram_sql(unpivot_sql("people", ROLES.numbers), "column_name", 40)}"""

LOADED_CONCRETE = parsed_lines_sql(catalog.CONCRETE_CSV_DATASET)
LOADED_PASSENGERS = parsed_lines_sql(catalog.PASSENGER_CSV_DATASET)
LOADED_PULSARS = parsed_lines_sql(catalog.PULSAR_CSV_DATASET)

INFERRED_SCHEMAS = f"""
    WITH {csv_fields_sql()},
    named AS (
        SELECT file_name, len(header) AS width, generate_subscripts(header, 1)::INT AS ordinal,
               unnest(header) AS column_name
        FROM headers),
    cells AS (
        SELECT named.*, line_no, fields[ordinal] AS cell
        FROM named LEFT JOIN records ON records.file_name = named.file_name AND len(fields) = width)
    SELECT file_name, ordinal, column_name,
           CASE count(cell)
               WHEN 0 THEN 'double'
               WHEN count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'bigint'
               WHEN count(*) FILTER ({is_decimal_sql("cell")}) THEN 'double'
               WHEN count(*) FILTER (cell IN ('True', 'False')) THEN 'boolean'
               ELSE 'string' END AS inferred_type,
           count(line_no) AS n_rows, count(line_no) - count(cell) AS n_missing
    FROM cells GROUP BY file_name, ordinal, column_name"""
