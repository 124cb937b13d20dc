"""Missing value imputation. Fill values are computed from one DataFrame and can be applied to any other."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from fitloom.functions.columns import column, quote
from fitloom.operators.encoding import count_categories, get_most_frequent_categories
from fitloom.operators.quantiles import (
    compute_approximate_quantiles,
    compute_exact_quantiles,
)
from fitloom.operators.series import Series


def compute_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute each column's mean, clamped to its min and max so a constant column stays constant after imputation."""
    mean_exprs = (
        f"least(greatest(avg({name}), min({name})), max({name}))"
        for name in map(quote, columns)
    )
    return dict(zip(columns, df.selectExpr(*mean_exprs).first()))


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute each column's exact median, averaging the two middle values when the count is even."""
    medians = compute_exact_quantiles(Series.of_columns(df, columns), [0.5])
    return {name: median for name, (median,) in zip(columns, medians)}


def compute_approximate_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Compute each column's approximate median in a single scan using a quantile sketch."""
    return {
        name: median
        for name, (median,) in zip(
            columns, compute_approximate_quantiles(df, columns, [0.5])
        )
    }


def compute_modes(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, str | bool | None]:
    """Compute the most frequent value of each string or boolean column, choosing the smallest on ties.

    Uses a grouped aggregation because Spark's `mode` would hold all of a column's values in one task.
    """
    modes = get_most_frequent_categories(count_categories(df, columns))
    dtypes = dict(df.dtypes)
    typed_modes = {
        name: value == "True" if dtypes[name] == "boolean" else value
        for name, value in modes.items()
    }
    return {name: typed_modes.get(name) for name in columns}


def fill_nulls(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column. Unlike `fillna`, a float value widens an integer column instead of being truncated."""
    return df.withColumns(
        {
            name: coalesce(column(name), lit(value))
            for name, value in fill_values.items()
            if value is not None
        }
    )
