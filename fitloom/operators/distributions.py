"""Aggregations for histograms, density plots and box plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least, lit

from fitloom.functions.columns import create_local_dataframe
from fitloom.operators.profiling import (
    COUNT_AGGREGATES,
    MIN_MAX_AGGREGATES,
    QUARTILES,
    measured,
    build_quartile_exprs,
)
from fitloom.operators.quantiles import compute_exact_quantiles
from fitloom.operators.series import Series, lookup_by_series

# Maximum whisker length, as a multiple of the interquartile range (IQR).
WHISKER_IQR_MULTIPLIER = 1.5


def compute_histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int,
    summary_df: DataFrame | None = None,
) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    Bins include their lower edge and exclude their upper edge, except the last, which includes both. A constant
    column gets a range of width 1, and a column with no values produces no rows.
    """
    stats = (
        measured(df, columns, COUNT_AGGREGATES | MIN_MAX_AGGREGATES, summary_df)
        .filter("n_values > 0")
        .collect()
    )
    ranges = [
        (columns.index(row.column_name), row.min_value, row.max_value, row.n_values)
        for row in stats
    ]
    return _bin_series(Series.of_columns(df, columns), ranges, bins).drop("density")


def class_densities(
    df: DataFrame, columns: Sequence[str], label: str, classes: Sequence, bins: int
) -> DataFrame:
    """Compute a histogram per column and class, binned over that class's range and normalized to unit area."""
    series = Series.by_class(df, columns, label, classes)
    ranges_df = series.values.groupBy("series").agg(
        F.min("value"), F.max("value"), count("*")
    )
    return _bin_series(series, ranges_df.collect(), bins)


def _bin_series(
    series: Series, ranges: Sequence[tuple[int, float, float, int]], bins: int
) -> DataFrame:
    bin_specs = [None] * series.count
    for series_id, low, high, total in ranges:
        if low == high:
            low, high = low - 0.5, high + 0.5
        bin_specs[series_id] = {
            "low": low,
            "high": high,
            "width": (high - low) / bins,
            "total": total,
        }
    bin_spec = lookup_by_series(
        bin_specs, "struct<low double, high double, width double, total bigint>"
    )

    # Binary search the bin edges, because dividing by the width can put values on an edge in the wrong bin.
    binned_df = series.values.withColumns({"axis": bin_spec, "bin": lit(0)})
    for power in reversed(range((bins - 1).bit_length())):
        candidate = f"(bin + {2**power})"
        binned_df = binned_df.withColumn(
            "bin",
            expr(
                f"IF({candidate} < {bins} AND axis.low + {candidate} * axis.width <= value, {candidate}, bin)"
            ),
        )

    all_bins_df = create_local_dataframe(
        series.values.sparkSession,
        [
            (series_id, index, 0)
            for series_id in range(series.count)
            if bin_specs[series_id]
            for index in range(bins)
        ],
        "series int, bin int, n bigint",
    )
    counts_df = (
        binned_df.selectExpr("series", "bin", "1L AS n")
        .unionByName(all_bins_df)
        .groupBy("series", "bin")
        .agg(F.sum("n").alias("n_values"))
    )
    edges_df = counts_df.withColumn("axis", bin_spec).selectExpr(
        "*",
        "axis.low + bin * axis.width AS lower_edge",
        f"IF(bin = {bins - 1}, axis.high, axis.low + (bin + 1) * axis.width) AS upper_edge",
    )
    density = expr(
        "try_divide(n_values, axis.total * (upper_edge - lower_edge)) AS density"
    )
    return edges_df.select(
        *series.keys, "bin", "lower_edge", "upper_edge", "n_values", density
    )


def compute_boxplot_statistics(
    df: DataFrame, columns: Sequence[str], label: str, classes: Sequence
) -> DataFrame:
    """Compute exact quartiles per column and class, with whiskers at the most extreme non-outlier values."""
    series = Series.by_class(df, columns, label, classes)
    quartiles = lookup_by_series(
        compute_exact_quantiles(series, list(QUARTILES.values())), "array<double>"
    )

    def with_quartiles(series_df: DataFrame) -> DataFrame:
        return series_df.withColumn("quartiles", quartiles).selectExpr(
            "*", *build_quartile_exprs()
        )

    max_whisker_length = f"{WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    whiskers_df = (
        with_quartiles(series.values)
        .groupBy("series")
        .agg(
            expr("count(*) AS n_values"),
            expr(
                f"min(value) FILTER (WHERE value >= q1 - {max_whisker_length}) AS lowest"
            ),
            expr(
                f"max(value) FILTER (WHERE value <= q3 + {max_whisker_length}) AS highest"
            ),
        )
    )
    return with_quartiles(whiskers_df).select(
        *series.keys,
        "n_values",
        *QUARTILES,
        least("lowest", "q1").alias("low_whisker"),
        greatest("highest", "q3").alias("high_whisker"),
    )
