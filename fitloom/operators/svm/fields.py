"""Compute the exact norm of a weighted sum of RBF kernels in one pass, without pairwise kernel evaluations.

A Gaussian is the convolution of two narrower Gaussians, so the sum of a_i * a_j * K(x_i, x_j) over all pairs is the
integral of a squared field to which each point contributes a narrow Gaussian of amplitude a_i. Fields can be summed
across tasks, and a grid spacing of a third of the kernel width makes the integral accurate to ten digits.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np

from fitloom.operators.blocks import iter_tiles
from fitloom.operators.kernels import RbfKernel

# Maps a grid cell's coordinates to the field values at its nodes. Only cells near a point are stored.
KernelField = dict[tuple[int, ...], np.ndarray]

# Cell size in units of the kernel width (a Gaussian is negligible beyond it), and the number of nodes per side.
GRID_CELL_SIZE = 5.0
GRID_NODES = 16
POINTS_PER_TILE = 500


def group_by_grid_cell(
    points: np.ndarray, kernel: RbfKernel
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the coordinates of each non-empty grid cell and the indices of its points."""
    cells = np.rint(points / (GRID_CELL_SIZE * kernel.width))
    order = np.lexsort(cells.T)
    for indices in np.split(
        order, 1 + np.flatnonzero(np.diff(cells[order], axis=0).any(axis=1))
    ):
        yield cells[indices[0]], indices


def compute_kernel_field(
    points: np.ndarray, coefficients: np.ndarray, kernel: RbfKernel
) -> KernelField:
    """Compute the kernel field of weighted points. Each point contributes only to its own and adjacent cells."""
    field, dimensions = {}, points.shape[1]
    nodes = (np.arange(3 * GRID_NODES) / GRID_NODES - 1.5) * GRID_CELL_SIZE
    for cell, indices in group_by_grid_cell(points, kernel):
        offsets, amplitudes = (
            points[indices] / kernel.width - cell * GRID_CELL_SIZE,
            coefficients[indices],
        )
        values = sum(
            _sum_gaussians_on_grid(offsets[tile], amplitudes[tile], nodes)
            for tile in iter_tiles(len(indices), POINTS_PER_TILE)
        )
        for shift in product(range(3), repeat=dimensions):
            key = tuple(int(coord) + step - 1 for coord, step in zip(cell, shift))
            field[key] = (
                field.get(key, 0)
                + values[
                    tuple(
                        slice(step * GRID_NODES, (step + 1) * GRID_NODES)
                        for step in shift
                    )
                ]
            )
    return field


def estimate_field_bytes(points: np.ndarray, kernel: RbfKernel) -> int:
    """Estimate the size in bytes of a field covering the given points."""
    return sum(
        values.nbytes
        for values in compute_kernel_field(
            points, np.ones(len(points)), kernel
        ).values()
    )


def add_fields(left: KernelField, right: KernelField) -> KernelField:
    """Sum two fields cell by cell."""
    return {
        key: left.get(key, 0) + right.get(key, 0) for key in left.keys() | right.keys()
    }


def compute_squared_norm(field: KernelField) -> float:
    """Return the sum of a_i * a_j * K(x_i, x_j) over all ordered pairs of the field's points."""
    node_weight = GRID_CELL_SIZE / GRID_NODES * math.sqrt(4 / math.pi)
    return float(
        sum(
            np.square(values).sum() * node_weight**values.ndim
            for values in field.values()
        )
    )


def _sum_gaussians_on_grid(
    offsets: np.ndarray, amplitudes: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Sum Gaussians on a grid with `nodes` along each axis. Each Gaussian separates into one factor per axis."""
    *leading, last = (
        np.exp(-2 * np.square(np.subtract.outer(axis, nodes))) for axis in offsets.T
    )
    for factors in leading:
        amplitudes = amplitudes[..., None, :] * factors.T
    return amplitudes @ last
