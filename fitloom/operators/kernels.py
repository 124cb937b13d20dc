"""Kernel models, which score a point as a bias plus a weighted sum of kernel values against fixed centres."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, get, posexplode

from fitloom.functions.columns import typed_literal, quote
from fitloom.operators.blocks import TILE_SIZE, iter_tiles
from fitloom.operators.linear import LinearModel
from fitloom.operators.scaling import Scaler

# Kernel values below exp(-300) are flushed to 0 to avoid subnormal products, which are very slow to compute.
MIN_EXPONENT = -300.0


@dataclass(frozen=True)
class PolynomialKernel:
    """Homogeneous polynomial kernel: (gamma * a . b) ^ degree."""

    gamma: float
    degree: int

    def __call__(self, points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        products = self.gamma * sum(
            np.multiply.outer(x, c) for x, c in zip(points.T, centres.T)
        )
        powers = np.ones_like(products)
        for _ in range(self.degree):
            powers *= products
        return powers


@dataclass(frozen=True)
class RbfKernel:
    """Radial basis function (RBF) kernel: exp(-gamma * |a - b| ^ 2)."""

    gamma: float

    @property
    def width(self) -> float:
        """The distance at which the kernel value decays to 1 / e."""
        return self.gamma**-0.5

    def __call__(self, points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        exponents = np.zeros((len(points), len(centres)))
        for x, c in zip(points.T, centres.T.copy()):
            differences = np.subtract.outer(x, c)
            exponents += np.square(differences, out=differences)
        exponents *= -self.gamma
        above_cutoff = exponents > MIN_EXPONENT
        np.exp(np.maximum(exponents, MIN_EXPONENT, out=exponents), out=exponents)
        exponents *= above_cutoff
        return exponents


Kernel = PolynomialKernel | RbfKernel
LINEAR_KERNEL = PolynomialKernel(gamma=1.0, degree=1)


@dataclass(frozen=True)
class KernelModel:
    """A kernel model with centres in scaled feature space. The optional `scaler` maps raw features to that space."""

    name: str
    features: tuple[str, ...]
    kernel: Kernel
    centres: np.ndarray
    coefficients: np.ndarray
    bias: float
    scaler: Scaler | None = None

    def score(self, points: np.ndarray) -> np.ndarray:
        """Score points that are already scaled. Identical points get bitwise-identical scores."""
        scores = np.empty(len(points))
        for tile in iter_tiles(
            len(points), max(1, TILE_SIZE // max(1, len(self.centres)))
        ):
            terms = self.kernel(points[tile], self.centres)
            terms *= self.coefficients
            scores[tile] = terms.sum(axis=1) + self.bias
        return scores

    def as_linear(self) -> LinearModel:
        """Convert to an equivalent `LinearModel`. Requires the linear kernel."""
        if self.kernel != LINEAR_KERNEL:
            raise ValueError(f"Model '{self.name}' is not linear.")
        weights = tuple((self.coefficients @ self.centres).tolist())
        return LinearModel(self.name, self.features, weights, self.bias, self.scaler)


def kernel_score(
    models: Sequence[KernelModel],
    model_index: Column | str,
    scaled_features: Sequence[Column | str],
) -> Column:
    """Score the scaled features with `models[model_index]`, returning null if any feature is null.

    Each Arrow batch is scored against the matrix of centres, which avoids joining rows to centres.
    """

    @arrow_udf("double")
    def score(model_indices: pa.Array, *feature_arrays: pa.Array) -> pa.Array:
        model_indices = model_indices.to_numpy()
        points = np.column_stack(
            [array.to_numpy(zero_copy_only=False) for array in feature_arrays]
        )
        has_missing = np.isnan(points).any(axis=1)
        scores = np.zeros(len(points))
        for index in np.unique(model_indices):
            row_mask = (model_indices == index) & ~has_missing
            scores[row_mask] = models[index].score(points[row_mask])
        return pa.array(scores, mask=has_missing)

    return score(model_index, *scaled_features)


def model_name(models: Sequence[KernelModel], model_index: str) -> Column:
    """Return a column with the name of `models[model_index]`."""
    return get(
        typed_literal([model.name for model in models], "array<string>"), model_index
    )


def with_kernel_scores(
    df: DataFrame, features: Sequence[str], models: Sequence[KernelModel]
) -> DataFrame:
    """Explode each row into one per model, adding the `model`, `bias` and `score` columns."""
    identity_scaler = Scaler(
        tuple(features), (0.0,) * len(features), (1.0,) * len(features)
    )
    scalers = [model.scaler or identity_scaler for model in models]
    params = [
        {"bias": model.bias, "means": scaler.means, "scales": scaler.scales}
        for model, scaler in zip(models, scalers)
    ]
    params_schema = "struct<bias double, means array<double>, scales array<double>>"
    exploded_models = posexplode(typed_literal(params, f"array<{params_schema}>"))
    scaled_features = [
        expr(f"({quote(name)} - _model.means[{index}]) / _model.scales[{index}]")
        for index, name in enumerate(features)
    ]
    return (
        df.select("*", exploded_models.alias("_model_no", "_model"))
        .withColumns(
            {"model": model_name(models, "_model_no"), "bias": col("_model.bias")}
        )
        .withColumn("score", kernel_score(models, "_model_no", scaled_features))
        .drop("_model_no", "_model")
    )
