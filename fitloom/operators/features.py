"""Derived features: polynomial terms, pairwise products, totals and row weights."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from fitloom import storage
from fitloom.functions.columns import column, quote
from fitloom.operators.joins import join_lookup


def monomials(features: Sequence[str], degree: int) -> list[tuple[str, ...]]:
    """Return the factors of every monomial of degree 1 to `degree`, ordered by degree and then by feature order.

    This ordering makes the terms for a lower degree a prefix of those for any higher degree.
    """
    return [
        factors
        for size in range(1, degree + 1)
        for factors in combinations_with_replacement(features, size)
    ]


def fill_nulls_with_nan(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace nulls with NaN to make the features non-nullable.

    With a null check per factor, the generated code for a polynomial is too large for the JVM to compile.
    """
    return df.withColumns(
        {name: expr(f"coalesce({quote(name)}, double('NaN'))") for name in features}
    )


def polynomial_terms(features: Sequence[str], degree: int) -> Column:
    """Return the values of `monomials` as an array column. Apply `fill_nulls_with_nan` first for best performance."""
    return expr(f"array({', '.join(map(_product_sql, monomials(features, degree)))})")


def pairwise_products(features: Sequence[str], prefix: str) -> dict[str, Column]:
    """Return all pairwise feature products, including squares, keyed by `prefix` plus a zero-based index."""
    pairs = combinations_with_replacement(features, 2)
    return {
        f"{prefix}{index}": expr(_product_sql(pair)) for index, pair in enumerate(pairs)
    }


def _product_sql(factors: Sequence[str]) -> str:
    return " * ".join(map(quote, factors))


def total_features(amount_columns: Sequence[str]) -> tuple[Column, Column, Column]:
    """Return the row-wise sum, an indicator that is 1.0 where the sum is zero, and ln(1 + max(sum, 0))."""
    total = " + ".join(map(quote, amount_columns))
    return (
        expr(total),
        expr(f"double({total} = 0)"),
        expr(f"log1p(IF({total} < 0, 0, {total}))"),
    )


def with_inverse_frequency_weights(df: DataFrame, key: str) -> DataFrame:
    """Drop null keys and weight the remaining N rows by N / `n_same_key`, giving each key the same total `weight`."""
    non_null_df = df.filter(column(key).isNotNull())
    counts_df = storage.stage(
        non_null_df.groupBy(column(key)).agg(count("*").alias("n_same_key")),
        "key-counts",
    )
    (n_rows,) = counts_df.agg(F.sum("n_same_key")).first()
    return join_lookup(non_null_df, counts_df, key).withColumn(
        "weight", lit(n_rows) / col("n_same_key")
    )
