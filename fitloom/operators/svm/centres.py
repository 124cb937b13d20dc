"""Centre selection for kernel models.

Using every training row as a centre would require an n by n kernel matrix. Polynomial kernels need only a few
centres to be exact. RBF kernels use the Nystrom method (Williams and Seeger, 2001), adding centres until the
residual kernel variance over the rows falls to a given fraction. The number of centres depends on the region the
data occupies, not on the row count. All rows are still used for training.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    expr,
    floor,
    sort_array,
    transform,
)

from fitloom.functions.columns import quote, sql_double
from fitloom.operators.kernels import Kernel, PolynomialKernel, RbfKernel

# Grid cell size and the search radius for existing centres around a patch, both in units of the kernel width.
CELL_SIZE = 0.25
PATCH_NEIGHBOUR_RADIUS = 3.0
# Cells per side of a patch. Centres are selected one patch at a time.
PATCH_CELLS = 32
# Candidates with residual variance at or below this are skipped, as they would make the kernel matrix singular.
MIN_RESIDUAL_VARIANCE = 1e-5


def select_centres(
    points_df: DataFrame,
    features: Sequence[str],
    count_col: str,
    kernel: Kernel,
    unexplained_share: float,
) -> np.ndarray:
    """Select kernel centres for points weighted by the row counts in `count_col`.

    Every non-empty cell of a fine grid is a candidate. Half of the residual variance budget is allocated to grid
    patches in proportion to their row counts, and half uniformly. Patches already within budget are not collected.
    """
    if isinstance(kernel, PolynomialKernel):
        return compute_basis_directions(len(features), kernel.degree)
    patches_df = _aggregate_patches(
        points_df, features, count_col, CELL_SIZE * kernel.width
    )
    mean_rows = patches_df.agg(avg("rows")).first()[0]
    budgets_df = patches_df.withColumn(
        "allowance", unexplained_share * (col("rows") + mean_rows) / 2
    )
    centres = np.empty((0, len(features)))
    for patch in sorted(
        budgets_df.filter("rows > allowance").collect(),
        key=lambda row: (-row.rows, row.patch),
    ):
        cells = np.array(patch.cells)
        neighbours = centres[
            is_near_bounding_box(
                centres, cells[:, 1:], PATCH_NEIGHBOUR_RADIUS * kernel.width
            )
        ]
        centres = np.vstack(
            [
                centres,
                _select_cholesky_pivots(
                    cells[:, 1:], cells[:, 0], neighbours, kernel, patch.allowance
                ),
            ]
        )
    return centres


def compute_basis_directions(dimensions: int, degree: int) -> np.ndarray:
    """Return unit vectors c whose powers (c . x) ^ degree form a basis of the homogeneous polynomials of that degree."""
    monomials = combinations_with_replacement(range(dimensions), degree)
    lattice = np.array(
        [np.bincount(axes, minlength=dimensions) for axes in monomials], dtype=float
    )
    return lattice / np.linalg.norm(lattice, axis=1, keepdims=True)


def is_near_bounding_box(
    centres: np.ndarray, points: np.ndarray, max_distance: float
) -> np.ndarray:
    """Return a boolean mask of the centres within `max_distance` of the bounding box of `points`."""
    offsets = centres - centres.clip(points.min(axis=0), points.max(axis=0))
    return np.square(offsets).sum(axis=1) <= max_distance**2


def _aggregate_patches(
    points_df: DataFrame, features: Sequence[str], count_col: str, cell_size: float
) -> DataFrame:
    """Return each non-empty `patch` with its row count (`rows`) and its `cells`, each as [row count, *centroid]."""
    cell = expr(
        f"array({', '.join(f'floor({quote(name)} / {sql_double(cell_size)})' for name in features)})"
    )
    n = quote(count_col)
    means = (expr(f"sum({n} * {quote(name)}) / sum({n})") for name in features)
    cells_df = points_df.groupBy(cell.alias("_cell")).agg(
        array(expr(f"sum({n})"), *means).alias("_mass")
    )
    patch = transform("_cell", lambda index: floor(index / PATCH_CELLS + 0.5))
    return cells_df.groupBy(patch.alias("patch")).agg(
        expr("sum(_mass[0]) AS rows"), sort_array(collect_list("_mass")).alias("cells")
    )


def _select_cholesky_pivots(
    cells: np.ndarray,
    counts: np.ndarray,
    neighbours: np.ndarray,
    kernel: RbfKernel,
    budget: float,
) -> np.ndarray:
    """Extend the existing centres `neighbours` by pivoted Cholesky, pivoting on count-weighted residual variance."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel(neighbours, neighbours))
    factor = np.empty((len(neighbours) + len(cells), len(cells)))
    factor[: len(neighbours)] = (
        eigenvectors / np.sqrt(np.maximum(eigenvalues, MIN_RESIDUAL_VARIANCE**2))
    ).T @ kernel(neighbours, cells)
    residual_variance = 1 - np.square(factor[: len(neighbours)]).sum(axis=0)
    pivots = []
    while (
        gains := np.where(
            residual_variance > MIN_RESIDUAL_VARIANCE, residual_variance * counts, 0
        )
    ).sum() > budget:
        pivot = int(gains.argmax())
        partial_factor = factor[: len(neighbours) + len(pivots)]
        residual_row = (
            kernel(cells[[pivot]], cells)[0] - partial_factor[:, pivot] @ partial_factor
        )
        factor[len(partial_factor)] = residual_row / math.sqrt(residual_variance[pivot])
        residual_variance -= factor[len(partial_factor)] ** 2
        pivots.append(pivot)
    return cells[pivots]
