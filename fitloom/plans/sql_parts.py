"""DuckDB SQL fragments for the `sql` modules, whose independent reference queries verify job output in tests."""

from collections.abc import Iterable

from fitloom.sources.catalog import Dataset


def render_for_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template for each name and join the results; {0} is the name and {1} is its 1-based position."""
    return separator.join(
        template.format(name, position) for position, name in enumerate(names, start=1)
    )


def finite_table_sql(table: str, numeric_columns: Iterable[str]) -> str:
    """Build a subquery that replaces NaN and infinite values in the numeric columns with null."""
    return f"(SELECT * REPLACE ({render_for_each('CASE WHEN isfinite({0}) THEN {0} END AS {0}', numeric_columns)}) FROM {table})"


def unpivot_sql(relation: str, columns: Iterable[str]) -> str:
    """Build a subquery that unpivots `columns` into `column_name`, `ordinal` and `value`, keeping all input columns."""
    template = f"SELECT *, '{{0}}' AS column_name, {{1}} AS ordinal, {{0}}::DOUBLE AS value FROM {relation}"
    return f"({render_for_each(template, columns, ' UNION ALL ')})"


def hash_rank_sql(relation: str, salt: str, row_id: str) -> str:
    """Build a subquery that adds a 0-based `draw_rank`, ordered by salted hash, and the total row count `n_drawn`."""
    rank = f"row_number() OVER (ORDER BY md5('{salt}:42:' || {row_id})) - 1"
    return (
        f"(SELECT *, {rank} AS draw_rank, count(*) OVER () AS n_drawn FROM {relation})"
    )


def summary_statistics(relation: str, columns: Iterable[str]) -> str:
    """Build a query for each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    return f"""
        SELECT column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
               min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q3, max(value) AS max_value
        FROM {unpivot_sql(relation, columns)} GROUP BY column_name"""


def histogram_sql(relation: str, group_keys: str, n_bins: int) -> str:
    """Build a subquery for an equal-width histogram of `value` per group, comparing each value with every bin edge."""
    return f"""(
        WITH present AS (SELECT {group_keys}, value FROM {relation} WHERE value IS NOT NULL),
        ranges AS (
            SELECT {group_keys}, min(value) - IF(min(value) = max(value), 0.5, 0) AS lo,
                           max(value) + IF(min(value) = max(value), 0.5, 0) AS hi
            FROM present GROUP BY ALL),
        edges AS (
            SELECT {group_keys}, bin::INT AS bin, lo + bin * ((hi - lo) / {n_bins}) AS lower_edge,
                   IF(bin = {n_bins} - 1, hi, lo + (bin + 1) * ((hi - lo) / {n_bins})) AS upper_edge
            FROM (SELECT *, unnest(range({n_bins})) AS bin FROM ranges))
        SELECT {group_keys}, bin, lower_edge, upper_edge,
               count(*) FILTER (value >= lower_edge AND (value < upper_edge OR bin = {n_bins} - 1)) AS n_values
        FROM edges JOIN present USING ({group_keys}) GROUP BY ALL)"""


def standardise_sql(
    relation: str,
    columns: Iterable[str],
    fit_condition: str = "true",
    offset: float = 0.0,
) -> str:
    """Build a subquery that standardises columns as (x - mean) / (stddev_pop + `offset`); a zero divisor becomes 1."""
    mean = f"avg({{0}}) FILTER ({fit_condition}) OVER ()"
    scale = f"coalesce(nullif(stddev_pop({{0}}) FILTER ({fit_condition}) OVER () + {offset}, 0), 1)"
    return f"(SELECT * REPLACE ({render_for_each(f'({{0}} - {mean}) / {scale} AS {{0}}', columns)}) FROM {relation})"


def stored_model_scores_sql(
    relation: str, dataset: str, features: Iterable[str]
) -> str:
    """Build a subquery that adds `model`, `weights`, scaled features `x` and score `z` per stored linear model."""
    scaled_features = render_for_each(
        "coalesce(({0} - means[{1}]) / scales[{1}], 0)", features
    )
    return f"""(
        SELECT *, [{scaled_features}] AS x, bias + list_dot_product(weights, x) AS z
        FROM (SELECT *, '{dataset}' AS dataset FROM {relation}) JOIN linear_models USING (dataset))"""


def csv_fields_sql(condition: str = "true") -> str:
    """Build the `headers` and `records` CTEs from the raw CSV lines that match the condition."""
    field_pattern = '("(?:[^"]|"")*"|[^",]*)'
    return f"""
        texts AS (
            SELECT DISTINCT file_name, line_no, regexp_replace(line_text, '\\r$', '') AS line
            FROM csv_lines WHERE {condition}),
        split AS (
            SELECT file_name, line_no, CASE WHEN regexp_full_match(line || ',', '({field_pattern},)*') THEN
                [IF(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(line || ',', '{field_pattern},', 1)]
                END AS fields
            FROM texts WHERE line <> ''),
        headers AS (SELECT file_name, fields AS header FROM split WHERE line_no = 1),
        records AS (
            SELECT file_name, line_no, [IF(f IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, f) FOR f IN fields] AS fields
            FROM split WHERE line_no > 1)"""


def is_decimal_sql(expr: str) -> str:
    """Build a predicate that checks whether a string is a finite decimal number. Null input yields null."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    is_null_or_finite = (
        f"{expr} IS NULL OR isfinite(try_cast({expr} AS DOUBLE)) IS TRUE"
    )
    return f"(regexp_full_match({expr}, '{pattern}') AND ({is_null_or_finite}))"


def parsed_lines_sql(dataset: Dataset) -> str:
    """Build a query for the parse status and typed values of each raw CSV line in a dataset."""
    raw_values = {
        name: f"fields[list_position(header, '{dataset.header(name)}')]"
        for name in dataset.columns
    }
    required_headers = [
        dataset.header(name) for name in dataset.columns if name not in dataset.optional
    ]
    is_parseable = " AND ".join(
        is_decimal_sql(raw_values[name])
        for name, data_type in dataset.columns.items()
        if data_type == "double"
    )
    cast_templates = {
        "double": "try_cast({} AS DOUBLE)",
        "boolean": "CASE {} WHEN 'True' THEN true WHEN 'False' THEN false END",
        "string": "{}",
    }
    parsed_values = ", ".join(
        f"CASE WHEN status = 'ok' THEN {cast_templates[data_type].format(raw_values[name])} END AS {name}"
        for name, data_type in dataset.columns.items()
    )
    return f"""
        WITH {csv_fields_sql(f"dataset = '{dataset.name}'")}
        SELECT file_name, line_no,
               CASE WHEN list_has_all(header, {required_headers}) IS NOT TRUE THEN 'bad_header'
                    WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
                    WHEN NOT ({is_parseable}) THEN 'bad_value' ELSE 'ok' END AS status,
               {parsed_values}
        FROM records LEFT JOIN headers USING (file_name)"""
