"""Data profiling: shape, missing values, summary statistics, frequencies and class balance."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    spark_partition_id,
    try_divide,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
)

from fitloom.functions.columns import (
    column,
    typed_literal,
    create_local_dataframe,
    lookup,
    quote,
    sql_double,
)
from fitloom.operators.encoding import unpivot_categories
from fitloom.operators.quantiles import (
    compute_approximate_quantiles,
    compute_exact_quantiles,
)
from fitloom.operators.ranking import add_row_numbers
from fitloom.operators.series import Series

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# 2 ** 14 registers estimate a distinct count with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# Pre-aggregate the per-task sketches into this many groups so that no single task has to merge them all.
SKETCH_GROUPS = 512

# Per-column summary aggregates; `{0}` is the column placeholder.
COUNT_AGGREGATES = {"n_rows": "count(*)", "n_values": "count({0})"}
MIN_MAX_AGGREGATES = {"min_value": "double(min({0}))", "max_value": "double(max({0}))"}
MOMENT_AGGREGATES = {"mean": "avg({0})", "std": "stddev_samp({0})"}

TYPE_CATEGORIES = (
    (IntegralType, "integer"),
    (FractionalType, "float"),
    (BooleanType, "boolean"),
    (StringType, "text"),
)


def compute_column_statistics(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate multiple columns in one scan, returning a row per group and column with `column_name` and `ordinal`.

    `aggregates` maps each output name to a SQL aggregate expression, where `{0}` is the column placeholder.
    """
    structs_sql = ", ".join(
        f"struct({', '.join(f'{sql.format(quote(name))} AS {alias}' for alias, sql in aggregates.items())})"
        for name in columns
    )
    aggregated_df = df.groupBy(*by).agg(expr(f"array({structs_sql}) AS _columns"))
    return aggregated_df.selectExpr(
        *by, "posexplode(_columns) AS (_position, _statistics)"
    ).select(
        *by,
        get(typed_literal(columns, "array<string>"), "_position").alias("column_name"),
        expr("_position + 1 AS ordinal"),
        "_statistics.*",
    )


def compute_summary(df: DataFrame, is_usable: Column) -> DataFrame:
    """Eagerly compute each column's counts, zero count, min/max and moments, plus the usable row count, in one scan.

    Pass the result as a report's `summary` to avoid rescanning the data for these statistics.
    """
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    nan_placeholders = {
        name: when(column(name).isNotNull(), math.nan) for name in non_numeric_cols
    }
    aggregates = (
        COUNT_AGGREGATES
        | _build_match_count_aggregate(0)
        | MIN_MAX_AGGREGATES
        | MOMENT_AGGREGATES
        | {"n_used": "count_if(_usable)"}
    )
    stats_df = compute_column_statistics(
        df.withColumn("_usable", is_usable).withColumns(nan_placeholders),
        df.columns,
        aggregates,
    )
    return create_local_dataframe(
        df.sparkSession, stats_df.collect(), stats_df.schema.toDDL()
    )


def measured(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    summary: DataFrame | None,
) -> DataFrame:
    """Return column statistics from `summary` if provided, otherwise from `compute_column_statistics`."""
    if summary is None:
        return compute_column_statistics(df, columns, aggregates)
    return summary.filter(col("column_name").isin(list(columns)))


def build_column_overview(df: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Return each column's ordinal, type category and null count, along with the table's row and column counts."""
    type_categories = {
        field.name: _get_type_category(field.dataType) for field in df.schema
    }
    return measured(df, df.columns, COUNT_AGGREGATES, summary).select(
        "column_name",
        "ordinal",
        lookup("column_name", type_categories, "string").alias("kind"),
        "n_rows",
        lit(len(type_categories)).alias("n_columns"),
        expr("n_rows - n_values AS n_missing"),
    )


def _get_type_category(data_type: DataType) -> str:
    return next(
        (
            category
            for base_type, category in TYPE_CATEGORIES
            if isinstance(data_type, base_type)
        ),
        data_type.typeName(),
    )


def missing_report(df: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Rank columns with nulls by descending null count. Percentages are rounded half-even to two decimals."""
    # Use integer arithmetic because doubles cannot reliably detect exact rounding ties.
    basis_points = "(10000 * n_missing div n_rows)"
    remainder = "(10000 * n_missing % n_rows)"
    percent = (
        f"({basis_points} + int(2 * {remainder} + {basis_points} % 2 > n_rows)) / 100D"
    )
    rank_window = Window.orderBy(desc("n_missing"), "ordinal")
    return (
        build_column_overview(df, summary)
        .filter("n_missing > 0")
        .select(
            "column_name",
            "n_missing",
            expr(percent).alias("percent"),
            row_number().over(rank_window).alias("place"),
            expr("sum(n_missing) OVER () AS total_missing"),
        )
    )


def build_completeness_report(summary: DataFrame) -> DataFrame:
    """Return a single row with the total, usable and excluded row counts from a summary."""
    return summary.filter("ordinal = 1").selectExpr(
        "n_rows", "n_used", "n_rows - n_used AS n_left_out"
    )


def require_no_missing_values(overview_df: DataFrame) -> None:
    """Raise an error if an `overview` shows any missing value."""
    if null_counts := {
        row.column_name: row.n_missing
        for row in overview_df.filter("n_missing > 0").collect()
    }:
        raise ValueError(f"These columns still have gaps: {null_counts}")


def describe(
    df: DataFrame,
    columns: Sequence[str],
    exact: bool = True,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min/max and quartiles (approximate unless `exact`)."""
    probabilities = list(QUARTILES.values())
    if exact:
        quartiles = compute_exact_quantiles(
            Series.of_columns(df, columns), probabilities
        )
    else:
        quartiles = compute_approximate_quantiles(df, columns, probabilities)
    stats_df = measured(
        df, columns, COUNT_AGGREGATES | MIN_MAX_AGGREGATES | MOMENT_AGGREGATES, summary
    )
    stats_df = stats_df.withColumn(
        "quartiles",
        lookup("column_name", dict(zip(columns, quartiles)), "array<double>"),
    )
    return stats_df.selectExpr(
        "column_name",
        "n_values",
        "mean",
        "std",
        "min_value",
        *build_quartile_exprs(),
        "max_value",
    )


def build_quartile_exprs() -> list[str]:
    """Return SQL expressions that unpack the `quartiles` array into named columns."""
    return [f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)]


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column."""
    # Hash the values first: the HLL sketch does not support doubles or booleans, and ignores empty strings.
    sketch_sql = (
        f"hll_sketch_agg(IF({{0}} IS NULL, NULL, xxhash64({{0}})), {HLL_LG_CONFIG_K})"
    )
    salted_df = df.withColumn("_group", spark_partition_id() % SKETCH_GROUPS)
    sketches_df = compute_column_statistics(
        salted_df,
        df.columns,
        {"n_values": "count({0})", "sketch": sketch_sql},
        by=["_group"],
    )
    zero_counts_df = create_local_dataframe(
        df.sparkSession,
        [(name, 0) for name in df.columns],
        "column_name string, n_values long",
    )
    return (
        sketches_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def compute_value_frequencies(
    df: DataFrame,
    columns: Sequence[str],
    value: float,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Return the count and fraction of rows equal to `value` in each column. The denominator includes nulls."""
    counts_df = measured(
        df,
        columns,
        COUNT_AGGREGATES | _build_match_count_aggregate(value),
        summary if value == 0 else None,
    )
    return counts_df.select(
        "column_name", "n_equal", try_divide("n_equal", "n_rows").alias("share")
    )


def _build_match_count_aggregate(value: float) -> dict[str, str]:
    return {"n_equal": f"count_if({{0}} = {sql_double(value)})"}


def value_counts(df: DataFrame, column_name: str) -> DataFrame:
    """Return each non-null value's row count, fraction of all rows and frequency rank, plus the distinct count."""
    value_col = column(column_name)
    counts_df = df.groupBy(value_col).agg(count("*").alias("n_rows"))
    ranked_df = add_row_numbers(
        counts_df, "place", [value_col.isNull(), desc("n_rows"), value_col]
    )
    n_rows, n_distinct = ranked_df.agg(F.sum("n_rows"), count(value_col)).first()
    return ranked_df.filter(value_col.isNotNull()).select(
        value_col,
        "n_rows",
        (col("n_rows") / lit(n_rows)).alias("share"),
        col("place").cast("int"),
        lit(n_distinct).cast("bigint").alias("n_distinct"),
    )


def category_rates(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return each category's row count, mean label and frequency rank within its column."""
    rates_df = (
        unpivot_categories(df, columns, keep=[label])
        .groupBy("column_name", "category")
        .agg(
            count("*").alias("n_rows"), avg(column(label).cast("double")).alias("rate")
        )
    )
    ranked_df = add_row_numbers(
        rates_df, "place", [desc("n_rows"), "category"], within=["column_name"]
    )
    return ranked_df.withColumn("place", col("place").cast("int"))


def class_points(
    df: DataFrame, features: Sequence[str], label: str, classes: Mapping[str, object]
) -> DataFrame:
    """Count rows per class for each distinct feature vector. `classes` maps output columns to label values."""
    count_exprs = (
        count_if(column(label) == value).alias(name) for name, value in classes.items()
    )
    return df.groupBy(*map(column, features)).agg(*count_exprs)


def compute_class_counts(
    df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the total, labelled (0/1 or false/true) and positive rows in each group."""
    label_sql = f"double({quote(label)})"
    return df.groupBy(*by).agg(
        expr("count(*) AS n_rows"),
        expr(f"count_if({label_sql} IN (0, 1)) AS n_labelled"),
        expr(f"count_if({label_sql} = 1) AS n_positive"),
    )


def with_class_rates(counts_df: DataFrame) -> DataFrame:
    """Add the positive rate and always-negative baseline accuracy to the output of `compute_class_counts`."""
    rate = try_divide("n_positive", "n_labelled")
    return counts_df.withColumns({"positive_rate": rate, "baseline_accuracy": 1 - rate})
