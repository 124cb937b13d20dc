"""Standardisation by mean and population standard deviation. MLlib's scaler uses the sample standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fitloom.functions.columns import lookup, quote, sql_double
from fitloom.operators.profiling import compute_column_statistics


@dataclass(frozen=True)
class Scaler:
    """Standardises each column as (value - mean) / scale."""

    columns: tuple[str, ...]
    means: tuple[float | None, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], epsilon: float = 0.0
    ) -> "Scaler":
        """Fit each column's mean and scale. The scale is the standard deviation plus `epsilon`, or 1 if that sum is 0."""
        # Floating-point error gives constant columns a tiny standard deviation, which scaling would amplify to about 1.
        moments_sql = "IF(min({0}) < max({0}), array(avg({0}), stddev_pop({0})), array(min({0}), 0D))"
        moments = df.selectExpr(
            *(moments_sql.format(f"double({quote(name)})") for name in columns)
        ).first()
        means, stddevs = zip(*moments)
        return cls(
            tuple(columns), means, tuple(stddev + epsilon or 1.0 for stddev in stddevs)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their standardised values."""
        return df.withColumns(
            {
                name: expr(
                    f"({quote(name)} - {sql_double(mean)}) / {sql_double(scale)}"
                )
                for name, mean, scale in zip(self.columns, self.means, self.scales)
            }
        )

    def audit(self, scaled_df: DataFrame, group_col: str) -> DataFrame:
        """Report each scaled column's mean and standard deviation per group, along with its fitted mean and scale."""
        aggregates = {
            "n_rows": "count(*)",
            "scaled_mean": "bround(avg({0}), 6)",
            "scaled_std": "bround(stddev_pop({0}), 4)",
        }
        return compute_column_statistics(
            scaled_df, self.columns, aggregates, [group_col]
        ).select(
            group_col,
            col("column_name").alias("feature"),
            "n_rows",
            lookup("column_name", dict(zip(self.columns, self.means)), "double").alias(
                "fit_mean"
            ),
            lookup("column_name", dict(zip(self.columns, self.scales)), "double").alias(
                "fit_scale"
            ),
            "scaled_mean",
            "scaled_std",
        )
