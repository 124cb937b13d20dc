"""Unpivot numeric columns to long format so that a single aggregation covers all of them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, expr, get, lit, posexplode

from fitloom.functions.columns import column, typed_literal, assemble_vector


@dataclass(frozen=True)
class Series:
    """Non-null column values in long format, as (series, value) rows.

    A series is one column, or one column within one class. Series ids start at 0, and the series count is
    fixed by the caller's arguments, so per-series metadata can be embedded as literals to avoid a join.
    """

    values: DataFrame
    count: int
    keys: Sequence[Column]

    @classmethod
    def of_columns(cls, df: DataFrame, columns: Sequence[str]) -> "Series":
        """Create one series per column, keyed by `column_name`."""
        values_df = df.select(
            posexplode(assemble_vector(columns)).alias("series", "value")
        )
        return cls(
            values_df.dropna(),
            len(columns),
            [lookup_by_series(columns, "string").alias("column_name")],
        )

    @classmethod
    def by_class(
        cls, df: DataFrame, columns: Sequence[str], label: str, classes: Sequence
    ) -> "Series":
        """Create one series per column and class in `classes`, keyed by `feature` and the label column."""
        class_array = lit(list(classes))
        unpivoted_df = df.select(
            (array_position(class_array, column(label)) - 1).alias("class_no"),
            posexplode(assemble_vector(columns)).alias("column_no", "value"),
        )
        values_df = unpivoted_df.filter("class_no >= 0").selectExpr(
            f"int(class_no * {len(columns)} + column_no) AS series", "value"
        )
        keys = [
            lookup_by_series(list(columns) * len(classes), "string").alias("feature"),
            get(class_array, expr(f"int(series div {len(columns)})")).alias(label),
        ]
        return cls(values_df.dropna(), len(columns) * len(classes), keys)


def lookup_by_series(values: Sequence, data_type: str) -> Column:
    """Return the element of `values` indexed by the row's series id."""
    return get(typed_literal(values, f"array<{data_type}>"), "series")
