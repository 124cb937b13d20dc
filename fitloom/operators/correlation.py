"""Pairwise-complete Pearson correlations: each pair uses the rows where neither column is missing.

Spark's `corr` needs one aggregate per pair and fails on a constant column, and MLlib's correlation matrix does not
support pairwise deletion. Here a few matrix products per Arrow batch compute the moments of all pairs in one scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, posexplode

from fitloom.functions.columns import (
    column,
    typed_literal,
    create_local_dataframe,
    quote,
    assemble_vector,
)
from fitloom.operators.blocks import Block, RowBlocks

# Square matrices. Entry [a, b] is a statistic of column a over the rows where neither a nor b is missing.
Moments = dict[str, np.ndarray]


@dataclass(frozen=True)
class Correlations:
    """Complete-row count and Pearson r for each ordered column pair; r is None if either column is constant."""

    n_pairs: dict[tuple[str, str], int]
    r: dict[tuple[str, str], float | None]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Correlations":
        """Compute the correlations between all pairs of the given columns."""

        def compute_block_moments(block: Block) -> Moments:
            return _compute_moments(np.array([block[name] for name in columns]))

        blocks = RowBlocks.of(df.select(*map(column, columns)))
        moments = blocks.reduce(
            compute_block_moments, _merge_moments
        ) or _compute_moments(np.full((len(columns), 1), np.nan))
        # Rounding error can give a constant column nonzero variance, so compare its min and max instead.
        is_nonconstant = moments["low"] < moments["high"]
        with np.errstate(divide="ignore", invalid="ignore"):
            r = np.clip(
                moments["products"]
                / np.sqrt(moments["squares"] * moments["squares"].T),
                -1,
                1,
            )
        np.fill_diagonal(r, 1)
        is_defined = is_nonconstant & is_nonconstant.T & np.isfinite(r)
        pair_indices = {
            (a, b): (min(i, j), max(i, j))
            for i, a in enumerate(columns)
            for j, b in enumerate(columns)
        }
        return cls(
            {pair: int(moments["n"][index]) for pair, index in pair_indices.items()},
            {
                pair: float(r[index]) if is_defined[index] else None
                for pair, index in pair_indices.items()
            },
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the correlation matrix in long format, with one row per ordered pair."""
        rows = [(*pair, self.n_pairs[pair], r) for pair, r in self.r.items()]
        return create_local_dataframe(
            spark, rows, "column_a string, column_b string, n_pairs bigint, r double"
        )

    def strongest(self, target: str) -> dict[str, float | None]:
        """Return each other column's r with the target, by descending |r|, with None last and ties in input order."""
        correlations = {a: r for (a, b), r in self.r.items() if b == target != a}
        return dict(
            sorted(
                correlations.items(),
                key=lambda item: 1 if item[1] is None else -abs(item[1]),
            )
        )

    def ranking(self, spark: SparkSession, target: str) -> DataFrame:
        """Return `strongest` as a DataFrame, flagging the highest and lowest signed correlations."""
        ranked = self.strongest(target)
        valid_features = [feature for feature, r in ranked.items() if r is not None]
        highest, lowest = (
            agg_fn(valid_features, key=ranked.get, default=None)
            for agg_fn in (max, min)
        )
        rows = [
            (feature, r, rank, feature == highest, feature == lowest)
            for rank, (feature, r) in enumerate(ranked.items(), start=1)
        ]
        return create_local_dataframe(
            spark,
            rows,
            "feature string, r double, place int, is_highest boolean, is_lowest boolean",
        )


def _compute_moments(values: np.ndarray) -> Moments:
    """Compute pairwise moments of a (columns, rows) array, skipping NaNs and centering to avoid cancellation."""
    is_present = ~np.isnan(values)
    means = np.nansum(values, axis=1, keepdims=True) / np.maximum(
        is_present.sum(axis=1, keepdims=True), 1
    )
    centered = np.where(is_present, values - means, 0)
    weights = is_present.astype(float)
    n = weights @ weights.T
    sums = centered @ weights.T
    mean_offsets = sums / np.maximum(n, 1)
    mins, maxs = np.empty((2, *n.shape))
    for col_index, row_mask in enumerate(is_present):
        masked = values + np.where(row_mask, 0, np.nan)
        mins[:, col_index], maxs[:, col_index] = np.fmin.reduce(
            masked, axis=1
        ), np.fmax.reduce(masked, axis=1)
    return {
        "n": n,
        "means": means + mean_offsets,
        "squares": centered**2 @ weights.T - sums * mean_offsets,
        "products": centered @ centered.T - sums * mean_offsets.T,
        "low": mins,
        "high": maxs,
    }


def _merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge partial moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = left["n"] + right["n"]
    right_fraction = right["n"] / np.maximum(n, 1)
    delta = right["means"] - left["means"]
    return {
        "n": n,
        "means": left["means"] + right_fraction * delta,
        "squares": left["squares"]
        + right["squares"]
        + left["n"] * right_fraction * delta**2,
        "products": left["products"]
        + right["products"]
        + left["n"] * right_fraction * delta * delta.T,
        "low": np.fmin(left["low"], right["low"]),
        "high": np.fmax(left["high"], right["high"]),
    }


def top_feature_points(
    df: DataFrame, id_col: str, features: Sequence[str], target: str, top_n: int
) -> DataFrame:
    """Return the non-null (feature, target) points of the `top_n` features most strongly correlated with the target."""
    ranked = Correlations.of(df, [*features, target]).strongest(target)
    top_features = [
        {"feature": feature, "r": r} for feature, r in ranked.items() if r is not None
    ][:top_n]
    values = assemble_vector(entry["feature"] for entry in top_features)
    points_df = df.select(
        column(id_col), column(target), posexplode(values).alias("position", "x")
    )
    feature_struct = get(
        typed_literal(top_features, "array<struct<feature string, r double>>"),
        "position",
    )
    return points_df.filter(f"x IS NOT NULL AND {quote(target)} IS NOT NULL").select(
        feature_struct["feature"].alias("feature"),
        column(id_col),
        "x",
        column(target),
        feature_struct["r"].alias("r"),
    )
