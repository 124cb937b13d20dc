"""Ordinary, weighted, polynomial and ridge regression in a single pass over the data.

Each task reduces its rows of [1, terms, label] to the triangular factor R of their QR decomposition. Factors are
merged by stacking and decomposing again (TSQR; Demmel, Grigori, Hoemmen and Langou, 2012). R preserves the norm
of every linear combination of the columns, so one factor per split and fold is enough to fit every degree and
penalty and to compute squared errors. Unlike the normal equations, this does not square the condition number.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from fitloom.functions.columns import column, assemble_vector
from fitloom.operators.blocks import Block, RowBlocks, vectors_to_matrix
from fitloom.operators.features import monomials
from fitloom.operators.scaling import Scaler

# Singular values below this fraction of the largest are numerical noise and are treated as zero.
RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class PolynomialModel:
    """A polynomial regression model. `weights` holds the bias, then one weight per term in `monomials` order."""

    features: tuple[str, ...]
    degree: int
    weights: np.ndarray

    @property
    def terms(self) -> dict[str, float]:
        """The weights keyed by term name, such as 'bias', 'age' and 'age*age*water'."""
        names = [
            "bias",
            *("*".join(factors) for factors in monomials(self.features, self.degree)),
        ]
        return dict(zip(names, self.weights.tolist()))

    @property
    def squared_norm(self) -> float:
        """The sum of the squared weights, including the bias."""
        return float(self.weights @ self.weights)

    def prediction(self) -> Column:
        """Return the prediction column, which is null for rows with a missing feature.

        Uses a UDF because the equivalent SQL expression would be too large to compile.
        """
        terms = monomials(self.features, self.degree)

        @arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            block = dict(
                zip(self.features, vectors_to_matrix(vectors, len(self.features)))
            )
            return pa.array(
                self.weights
                @ _build_design_matrix(block, terms, np.ones(len(vectors))),
                from_pandas=True,
            )

        return predict(assemble_vector(self.features))


@dataclass(frozen=True)
class RidgeModel:
    """A polynomial model fitted with the L2 penalty `lam`, and the scaler that standardizes its input features."""

    scaler: Scaler
    lam: float
    polynomial: PolynomialModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Standardize the features and add the `lam` and `predicted` columns."""
        return self.scaler.apply(df).withColumns(
            {"lam": lit(self.lam), "predicted": self.polynomial.prediction()}
        )


@dataclass(frozen=True)
class Factor:
    """Sufficient statistics for least squares: the R factor of a QR decomposition and the row count."""

    features: tuple[str, ...]
    degree: int
    r: np.ndarray
    n_rows: int

    def merge(self, other: "Factor") -> "Factor":
        """Return the factor for the combined rows of `self` and `other`."""
        return replace(
            self,
            r=_compute_r_factor(np.vstack([self.r, other.r])),
            n_rows=self.n_rows + other.n_rows,
        )

    def standardise(self) -> tuple[Scaler, "Factor"]:
        """Return the fitted scaler and the factor of the scaled data. Requires an unweighted factor of degree 1.

        The first row of R is proportional to the column sums, and the remaining rows represent the centred columns.
        """
        means = self.r[0, 1:-1] / self.r[0, 0]
        stddevs = np.linalg.norm(self.r[1:, 1:-1], axis=0) / np.sqrt(self.n_rows)
        has_variance = stddevs > RANK_TOLERANCE * np.abs(means)
        scales = np.where(has_variance, stddevs, 1.0)
        r = self.r.copy()
        r[0, 1:-1] = 0
        r[1:, 1:-1] *= has_variance / scales
        return Scaler(
            self.features, tuple(means.tolist()), tuple(scales.tolist())
        ), replace(self, r=r)

    def fit(self, degree: int | None = None) -> PolynomialModel:
        """Return the minimum-norm least squares fit at this factor's degree or a lower one."""
        degree = degree or self.degree
        if degree > self.degree:
            raise ValueError(
                f"A factor of degree {self.degree} cannot fit degree {degree}."
            )
        n_terms = 1 + len(monomials(self.features, degree))
        weights, *_ = np.linalg.lstsq(
            self.r[:, :n_terms], self.r[:, -1], rcond=RANK_TOLERANCE
        )
        return PolynomialModel(self.features, degree, weights)

    def fit_ridge(self, penalties: Iterable[float]) -> dict[float, PolynomialModel]:
        """For each positive lam, minimize the sum of squared errors plus lam * |w|^2, where w includes the bias."""
        u, singular_values, vt = np.linalg.svd(self.r[:, :-1], full_matrices=False)
        projected = singular_values * (self.r[:, -1] @ u)
        return {
            lam: PolynomialModel(
                self.features,
                self.degree,
                (projected / (singular_values**2 + lam)) @ vt,
            )
            for lam in penalties
        }

    def mse(self, model: PolynomialModel) -> float:
        """Compute a model's mean squared error on the rows this factor represents."""
        errors = self.r[:, : len(model.weights)] @ model.weights - self.r[:, -1]
        return float(errors @ errors / self.n_rows)


def compute_qr_factors(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    degree: int = 1,
    group: Column | None = None,
    weight: str | None = None,
) -> dict[int, Factor]:
    """Compute a factor per value of `group`, a low-cardinality integer column that defaults to a constant 0.

    Polynomial terms are expanded in the Python workers, so the expanded columns are never transferred from the JVM.
    """
    features = tuple(features)
    terms_and_label = [*monomials(features, degree), (label,)]

    def aggregate_block(block: Block) -> dict[int, tuple[np.ndarray, int]]:
        factors = {}
        for key in np.unique(block["_group"]):
            group_mask = block["_group"] == key
            group_block = {name: values[group_mask] for name, values in block.items()}
            design_matrix = _build_design_matrix(
                group_block, terms_and_label, np.sqrt(group_block["_weight"])
            ).T
            factors[int(key)] = _compute_r_factor(design_matrix), len(design_matrix)
        return factors

    def merge(left: dict, right: dict) -> dict:
        merged = {
            key: (
                _compute_r_factor(np.vstack([left[key][0], right[key][0]])),
                left[key][1] + right[key][1],
            )
            for key in left.keys() & right.keys()
        }
        return left | right | merged

    helper_columns = {
        "_group": lit(0) if group is None else group,
        "_weight": column(weight) if weight else lit(1),
    }
    input_df = df.withColumns(helper_columns).select(
        *map(column, features), column(label), *helper_columns
    )
    factors_by_group = RowBlocks.of(input_df).reduce(aggregate_block, merge) or {}
    if not all(np.isfinite(r).all() for r, _ in factors_by_group.values()):
        raise ValueError(
            "Least squares needs rows without gaps, and weights that are not negative."
        )
    return {
        key: Factor(features, degree, r, n_rows)
        for key, (r, n_rows) in factors_by_group.items()
    }


def _build_design_matrix(
    block: Block, terms: Sequence[tuple[str, ...]], multiplier: np.ndarray
) -> np.ndarray:
    """Build the transposed design matrix, with a row for the bias and for each term, scaled by `multiplier`.

    Each term is computed by multiplying an earlier term by one feature.
    """
    term_indices = {factors: index for index, factors in enumerate([(), *terms])}
    matrix = np.empty((len(terms) + 1, len(multiplier)))
    matrix[0] = multiplier
    for row, factors in zip(matrix[1:], terms):
        np.multiply(matrix[term_indices[factors[:-1]]], block[factors[-1]], out=row)
    return matrix


def _compute_r_factor(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.qr(matrix, mode="r")


def merge_factors(factors: Iterable[Factor]) -> Factor:
    """Merge the factors into a single factor for their combined rows."""
    factors = list(factors)
    if not factors:
        raise ValueError("There are no rows to fit.")
    return reduce(Factor.merge, factors)


def cross_validate_ridge(
    fold_factors: dict[int, Factor], n_folds: int, penalties: Sequence[float]
) -> dict[float, float]:
    """Return each penalty's mean validation MSE, holding out folds 0 to `n_folds` - 1 in turn and fitting on the rest."""
    if any(fold not in fold_factors for fold in range(n_folds)):
        raise ValueError(f"Cross-validation needs at least {n_folds} training rows.")
    errors = dict.fromkeys(penalties, 0.0)
    for fold in range(n_folds):
        train_factor = merge_factors(
            factor for key, factor in fold_factors.items() if key != fold
        )
        for lam, model in train_factor.fit_ridge(penalties).items():
            errors[lam] += fold_factors[fold].mse(model) / n_folds
    return errors
