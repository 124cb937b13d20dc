"""Chebyshev interpolation of the gradients along a smooth descent path from a few dozen evaluations.

When the weights follow a smooth curve, so does the loss of nearly every row. Evaluating it at a few nodes gives
its Chebyshev series, and hence its value at every step to twelve decimal places. The series are additive, so only
their sum needs evaluating. Convergence is checked per row using the trailing coefficients. Rows that fail the
check, such as extreme outliers that cross the decision boundary, are returned for evaluation at each step.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.polynomial.chebyshev import chebpts2, chebvander

from fitloom.operators.blocks import TILE_SIZE, iter_tiles
from fitloom.operators.descent.losses import SmoothLoss

# Candidate series lengths for the weights, and the number of additional terms used for a row's loss.
SERIES_LENGTHS = (13, 17, 21, 25, 29, 33, 37, 41)
EXTRA_TERMS = 14
# A row's series has converged if the magnitudes of its last LAST_TERMS coefficients sum to at most ROW_ERROR.
LAST_TERMS, ROW_ERROR = 3, 1e-12


@dataclass(frozen=True)
class Curve:
    """A weight path as a Chebyshev `series`, with `places` holding each step's position in [-1, 1]."""

    series: np.ndarray
    places: np.ndarray

    @classmethod
    def through(
        cls, path: np.ndarray, times: np.ndarray, tolerances: np.ndarray
    ) -> "Curve | None":
        """Fit the shortest series within the per-weight tolerances; return None if the path is too rough or short."""
        lengths = [
            length
            for length in SERIES_LENGTHS
            if 2 * (length + EXTRA_TERMS) <= len(path)
        ]
        if not lengths:
            return None
        positions = np.interp(times, times[[0, -1]], [-1, 1])
        q, r = np.linalg.qr(chebvander(positions, lengths[-1] - 1))
        projections = q.T @ path
        for length in lengths:
            if (
                np.abs(q[:, :length] @ projections[:length] - path) <= tolerances
            ).all():
                return cls(
                    np.linalg.solve(r[:length, :length], projections[:length]),
                    positions,
                )
        return None

    @property
    def n_nodes(self) -> int:
        return len(self.series) + EXTRA_TERMS

    def weights_at(self, positions: np.ndarray) -> np.ndarray:
        """Evaluate the weights at the given positions in [-1, 1]."""
        return chebvander(positions, len(self.series) - 1) @ self.series

    def measure(
        self, loss: SmoothLoss, rows: np.ndarray, with_losses: bool
    ) -> tuple[np.ndarray, ...]:
        """Return per-step gradient and loss sums over the converged rows of y * [1, x], and the unconverged rows."""
        nodes, to_tail_coeffs, to_steps = self._tables
        gradients = np.zeros_like(nodes)
        losses = np.zeros(len(nodes))
        unconverged = np.zeros(len(rows), dtype=bool)
        for tile in iter_tiles(len(rows), 2 * TILE_SIZE // len(nodes)):
            margins = nodes @ rows[tile].T
            neg_derivatives = loss.pull(margins)
            errors = np.abs(to_tail_coeffs @ neg_derivatives).sum(axis=0)
            if with_losses:
                row_losses = loss.value(margins)
                errors = np.maximum(
                    errors, np.abs(to_tail_coeffs @ row_losses).sum(axis=0)
                )
                losses += row_losses[:, errors <= ROW_ERROR].sum(axis=1)
            unconverged[tile] = ~(errors <= ROW_ERROR)
            neg_derivatives[:, unconverged[tile]] = 0
            gradients -= neg_derivatives @ rows[tile]
        return to_steps @ gradients, to_steps @ losses, rows[unconverged]

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weights at the nodes, and the matrices mapping node values to trailing coefficients and per-step values."""
        node_positions = chebpts2(self.n_nodes)
        degree = self.n_nodes - 1
        to_coeffs = np.linalg.inv(chebvander(node_positions, degree))
        return (
            self.weights_at(node_positions),
            to_coeffs[-LAST_TERMS:],
            chebvander(self.places, degree) @ to_coeffs,
        )
