"""Imputation and encoding of mixed-type records into numeric features, with persistable fitted state."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from fitloom.functions.columns import create_local_dataframe, assemble_vector
from fitloom.operators.encoding import (
    OneHotEncoder,
    encode_flags,
    get_most_frequent_categories,
    index_categories,
    parse_flags,
)
from fitloom.operators.imputation import compute_means, fill_nulls

STATE_SCHEMA = "kind string, column_name string, ordinal int, number_value double, text_value string"


@dataclass(frozen=True)
class ColumnRoles:
    """The numeric, flag and categorical columns. `categories` maps each column to its one-hot indicator prefix."""

    numbers: Sequence[str]
    flags: Sequence[str]
    categories: Mapping[str, str]

    @property
    def columns(self) -> tuple[str, ...]:
        return *self.numbers, *self.flags, *self.categories


@dataclass(frozen=True)
class Preprocessor:
    """Imputes numeric columns with the mean and the rest with the mode, then encodes flags and categories.

    Also supports streaming DataFrames. Unless cardinality is high, the transform is a projection with literals.
    """

    roles: ColumnRoles
    means: Mapping[str, float | None]
    modes: Mapping[str, str | None]
    encoder: OneHotEncoder

    @classmethod
    def fit(cls, df: DataFrame, roles: ColumnRoles) -> "Preprocessor":
        """Fit the means, modes and categories. Ties for the mode resolve to the smallest value."""
        counts_df = index_categories(
            parse_flags(df, roles.flags), [*roles.flags, *roles.categories]
        )
        modes = dict.fromkeys(
            [*roles.flags, *roles.categories]
        ) | get_most_frequent_categories(counts_df)
        encoder = OneHotEncoder(
            roles.categories,
            counts_df.filter(col("column_name").isin(list(roles.categories))),
        )
        return cls(roles, compute_means(df, roles.numbers), modes, encoder)

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns produced by `apply`: numeric columns, flags, then one-hot indicators."""
        return *self.roles.numbers, *self.roles.flags, *self.indicator_names

    @property
    def indicator_names(self) -> dict[str, str]:
        """The display name of each indicator column."""
        return {
            indicator.column: indicator.name for indicator in self.encoder.indicators
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Build the feature columns and pass others through. Columns that were all null at fit time default to 0."""
        return self.encoder.apply(self._filled(df))

    def apply_as_vector(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Like `apply`, but assemble the features into one array column, which scales to any number of categories."""
        numeric_vector = assemble_vector([*self.roles.numbers, *self.roles.flags])
        return self.encoder.apply_as_array(self._filled(df), output_col).withColumn(
            output_col, concat(numeric_vector, output_col)
        )

    def _filled(self, df: DataFrame) -> DataFrame:
        fill_values = {
            **{name: self.means[name] or 0.0 for name in self.roles.numbers},
            **{name: float(self.modes[name] == "True") for name in self.roles.flags},
            **{name: self.modes[name] for name in self.roles.categories},
        }
        return fill_nulls(encode_flags(df, self.roles.flags), fill_values)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the fitted state to a DataFrame with one row per value."""
        rows = [
            *(("mean", name, 0, mean, None) for name, mean in self.means.items()),
            *(("mode", name, 0, None, mode) for name, mode in self.modes.items()),
        ]
        categories_df = self.encoder.categories.selectExpr(
            "'category'", "column_name", "ordinal", "NULL", "category"
        )
        return create_local_dataframe(spark, rows, STATE_SCHEMA).union(categories_df)

    @classmethod
    def from_frame(cls, state_df: DataFrame, roles: ColumnRoles) -> "Preprocessor":
        """Restore a preprocessor from the output of `to_frame`."""
        rows = state_df.filter("kind <> 'category'").collect()
        means = {
            row.column_name: row.number_value for row in rows if row.kind == "mean"
        }
        modes = {row.column_name: row.text_value for row in rows if row.kind == "mode"}
        categories_df = state_df.filter("kind = 'category'").withColumnRenamed(
            "text_value", "category"
        )
        return cls(roles, means, modes, OneHotEncoder(roles.categories, categories_df))
