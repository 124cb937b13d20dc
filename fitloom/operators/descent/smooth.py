"""Speculative gradient descent for differentiable losses: predict the weight path, then verify many steps per pass.

The gradients at a thousand predicted iterates take two matrix products, and one scan instead of a thousand.
Descent is then replayed from those gradients, each corrected by the local Hessian for the offset between the
prediction and the replay. The prefix on which the two agree used true gradients and is accepted; the remainder
becomes the next prediction. This is Newton's method applied to the whole path. It typically verifies a few thousand
steps in about a dozen passes, and always at least one per pass, because the path starts at known weights.

Only verification needs the gradient at every step. Until part of the prediction converges, its gradients are
interpolated from a mesh of steps. Hessians only refine the prediction, so a coarser mesh and float32 suffice, and
they are recomputed only when the prediction has moved far or converges slowly. Descents that differ only in their
rows, penalty or step count, as in cross-validation, wait until one has a good prediction and warm-start from it.
Each still verifies every step against all of its own rows.

While a prediction is too inaccurate to verify, its gradients only refine it and are also computed in float32. These
gradients are never used to accept a step. A prediction that has converged to a smooth `Curve` is verified along
that curve, which costs no more than evaluating a mesh.

A few extreme outliers can make the weights oscillate unpredictably. Speculation then stalls and falls back to
standard descent, with one gradient per pass, until the path has been stable for a cooldown period.
"""

import math
from collections import deque
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from fitloom.operators.blocks import TILE_SIZE, add_parts, iter_tiles
from fitloom.operators.descent.curves import Curve
from fitloom.operators.descent.losses import SmoothLoss
from fitloom.operators.descent.progress import Progress

# Drift is the distance between prediction and replay: the largest change that any one weight makes to a typical score.
CONFIRMED_DRIFT = 1e-9
START_CHECKING_DRIFT = 1e-6
KEEP_CHECKING_DRIFT = 1e-2
TRUSTED_DRIFT = 4.0
MIN_CHECKED_STEPS = 16
# A failed verification costs many mesh evaluations, so wait for a second low-drift pass unless drift is this low.
IMMEDIATE_CHECK_DRIFT = 5e-9
# A prediction is shared once its drift is within this threshold. Hessians are reused until cumulative drift exceeds it.
CONVERGED_DRIFT = 3e-2
# Hessians are also recomputed if a pass leaves more than this fraction of the previous drift.
SLOW_CONVERGENCE_RATIO = 0.2
# Below CURVE_DRIFT, verify along a curve if its fit error is at most CURVE_MISFIT times the drift.
CURVE_DRIFT, CURVE_MISFIT = 1e-5, 5e-3
# Lower bound on the curve fit tolerance, regardless of drift.
MIN_CURVE_FIT_ERROR = CONFIRMED_DRIFT / 4
# Early steps may not be smooth enough to fit, so a curve starts at the first of these steps that gives a valid fit.
CURVE_STARTS = (20, 32, 48, 64, 96, 128, 192, 256)

# Descent slows over time, so mesh steps are spaced geometrically by these factors.
GRADIENT_SPACING = 1.08
HESSIAN_SPACING = 1.5
INTERPOLATION_POINTS, HESSIAN_POINTS = 10, 4
# Use a finer mesh below this drift so that interpolation error does not fail the next verification.
FINE_DRIFT, FINE_SPACING = 1e-6, 1.05
# Use a coarser mesh above this drift, where prediction error still dominates interpolation error.
COARSE_DRIFT, COARSE_SPACING = 1e-3, 1.25
# Error expected from a coarse mesh and from float32, respectively. Drift within it does not indicate stale Hessians.
COARSE_ERROR, ROUGH_ERROR = 1e-4, 5e-6

# Matrix products are fastest when neither tile dimension is small.
MIN_TILE_ROWS = 64
TILE_POINTS, TILE_ROWS = 128, 448
TILE_PRODUCTS = 12 * TILE_SIZE

# Speculation has stalled if STALL_PASSES passes verify fewer than STALL_STEPS steps, unless it is about to converge.
STALL_PASSES, STALL_STEPS = 12, 96
# Stable steps required before speculation resumes, and the backoff factor applied after each stall.
FIRST_PAUSE, PAUSE_GROWTH = 32, 4
# With more weights than this, the Hessians cost more than the passes they save.
MAX_GUESSED_WIDTH = 256


@dataclass(frozen=True)
class PathProbe:
    """Per-task aggregator for gradients at `points`, losses at the first `n_losses` points and Hessians at `anchors`.

    If `curve` is set, it covers the trailing points. Otherwise the last `n_rough` points only refine the
    prediction and are evaluated in float32.
    """

    loss: SmoothLoss
    points: np.ndarray
    n_losses: int
    anchors: np.ndarray
    curve: Curve | None = None
    n_rough: int = 0

    merge = staticmethod(add_parts)
    conclude = tuple

    @property
    def summary_bytes(self) -> int:
        return self.points.nbytes + 2 * self.anchors.size * self.anchors.shape[1]

    def measure(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients, losses and Hessian upper triangles, summed over rows of y * [1, x]."""
        packed_hessians = self._triangles(rows) if len(self.anchors) else self.anchors
        if self.curve is None:
            exact_points, approx_points = np.split(
                self.points, [len(self.points) - self.n_rough]
            )
            gradients, losses = self._point_by_point(rows, exact_points, self.n_losses)
            if len(approx_points):
                with np.errstate(over="ignore", invalid="ignore"):
                    gradients = np.vstack(
                        [
                            gradients,
                            self._point_by_point(
                                _to_float32(rows), _to_float32(approx_points), 0
                            )[0],
                        ]
                    )
            return gradients, losses, packed_hessians
        start = len(self.points) - len(self.curve.places)
        n_curve_losses = max(self.n_losses - start, 0)
        prefix_gradients, prefix_losses = self._point_by_point(
            rows, self.points[:start], self.n_losses - n_curve_losses
        )
        curve_gradients, curve_losses, unconverged_rows = self.curve.measure(
            self.loss, rows, n_curve_losses > 0
        )
        gradients, losses = self._point_by_point(
            unconverged_rows, self.points[start:], n_curve_losses
        )
        gradients = gradients + curve_gradients
        losses = losses + curve_losses[:n_curve_losses]
        return (
            np.vstack([prefix_gradients, gradients]),
            np.append(prefix_losses, losses),
            packed_hessians,
        )

    def _point_by_point(
        self, rows: np.ndarray, points: np.ndarray, n_losses: int
    ) -> tuple[np.ndarray, np.ndarray]:
        gradients = np.zeros(points.shape)
        losses = np.zeros(n_losses)
        for row_tile in iter_tiles(
            len(rows), TILE_ROWS * max(1, TILE_POINTS // len(points))
        ):
            by_row = rows[row_tile]
            by_feature = rows[row_tile].T
            if len(points) > TILE_POINTS:
                by_row = np.ascontiguousarray(by_row)
                by_feature = np.ascontiguousarray(by_feature)
            for point_tile in iter_tiles(len(points), TILE_POINTS):
                margins = points[point_tile] @ by_feature
                gradients[point_tile] -= self.loss.pull(margins) @ by_row
                if point_tile.start < n_losses:
                    losses[point_tile] += self.loss.value(
                        margins[: n_losses - point_tile.start]
                    ).sum(axis=1)
        return gradients, losses

    def _triangles(self, rows: np.ndarray) -> np.ndarray:
        offsets = [0, *accumulate(range(rows.shape[1], 0, -1))]
        packed_hessians = np.zeros((offsets[-1], len(self.anchors)), dtype=np.float32)
        for tile in iter_tiles(
            len(rows), max(MIN_TILE_ROWS, TILE_PRODUCTS // offsets[-1])
        ):
            features = np.ascontiguousarray(rows[tile].T, dtype=np.float32)
            products = np.empty((offsets[-1], features.shape[1]), dtype=np.float32)
            for i, (start, end) in enumerate(pairwise(offsets)):
                np.multiply(features[i], features[i:], out=products[start:end])
            packed_hessians += products @ self.loss.curvature(
                rows[tile] @ self.anchors.T
            ).astype(np.float32)
        return packed_hessians.T


class SmoothStepper:
    """Maintains the predicted path of one descent, from its current weights to one step past the final iterate."""

    def __init__(self, progress: Progress, feature_scales: np.ndarray):
        self.progress = progress
        self.feature_sizes = feature_scales
        self.pause = (
            math.inf if len(progress.weights) > MAX_GUESSED_WIDTH else FIRST_PAUSE
        )
        self.plain_steps = math.inf if self.pause == math.inf else 0
        self.last_move = np.zeros_like(progress.weights)
        self.leader: SmoothStepper | None = None
        self._start_guessing()

    def _start_guessing(self) -> None:
        self.recently_confirmed = deque(maxlen=STALL_PASSES)
        self.confirmed_paths, n_weights = [], len(self.progress.weights)
        self.hessians, self.hessian_log_steps = np.empty(
            (0, n_weights, n_weights)
        ), np.empty(0)
        self.last_drift = self.hessian_drift = math.inf
        self.was_calm, self.mesh_error = False, 0.0
        self._adopt(
            np.tile(self.progress.weights, (self.progress.remaining + 1, 1)), to_check=0
        )

    def _adopt(self, predicted_path: np.ndarray, to_check: int) -> None:
        self.guess = predicted_path
        self.checked = min(len(predicted_path) - 1, max(to_check, MIN_CHECKED_STEPS))
        self.log_steps = np.log1p(
            self.progress.visited + np.arange(len(predicted_path))
        )
        spacing = FINE_SPACING if self.last_drift <= FINE_DRIFT else GRADIENT_SPACING
        spacing = COARSE_SPACING if self.last_drift > COARSE_DRIFT else spacing
        self.mesh = _build_log_mesh(
            self.log_steps, spacing, at_least=INTERPOLATION_POINTS
        )
        reuse_hessians = self.hessian_drift <= CONVERGED_DRIFT
        self.anchors = (
            self.mesh[:0]
            if reuse_hessians
            else _build_log_mesh(self.log_steps, HESSIAN_SPACING, at_least=3)
        )
        error_estimate = max(self.last_drift, self.mesh_error)
        self.is_rough = not error_estimate <= CURVE_DRIFT
        self.curve = None if self.is_rough else self._curve_of_guess(error_estimate)
        if self.curve:
            self.guess = np.vstack(
                [
                    predicted_path[: -len(self.curve.places)],
                    self.curve.weights_at(self.curve.places),
                ]
            )
            self.checked = len(predicted_path) - 1
        self.measured = np.union1d(np.arange(self.checked), self.mesh)
        self.n_exact = (
            (1 if reuse_hessians else self.checked)
            if self.is_rough
            else len(self.measured)
        )
        self.points = self.guess[self.measured]
        self.points[self.n_exact :] = _to_float32(self.points[self.n_exact :])

    def _curve_of_guess(self, error_estimate: float) -> Curve | None:
        """Fit a curve to the tail of the predicted path, excluding the current weights, which must not change."""
        with np.errstate(divide="ignore"):
            tolerances = (
                max(CURVE_MISFIT * error_estimate, MIN_CURVE_FIT_ERROR)
                / self.feature_sizes
            )
        starts = sorted(
            {max(start - self.progress.visited, 1) for start in CURVE_STARTS}
        )
        curves = (
            Curve.through(self.guess[start:], self.log_steps[start:], tolerances)
            for start in starts
        )
        return next(filter(None, curves), None)

    def joins_pass(self) -> bool:
        """Return whether to run in the next pass, waiting until any `leader` provides a warm start or fails to."""
        if leader := self.leader:
            if leader.plain_steps or len(leader.recently_confirmed) == STALL_PASSES:
                self.leader = None
            elif leader.last_drift <= CONVERGED_DRIFT or not leader.progress.remaining:
                self.hessians, self.hessian_log_steps = (
                    leader.hessians,
                    leader.hessian_log_steps,
                )
                self.hessian_drift = 0.0
                self._adopt(
                    np.vstack([*leader.confirmed_paths, leader.guess])[
                        : len(self.guess)
                    ],
                    to_check=0,
                )
                self.leader = None
        return self.leader is None

    def probe(self) -> PathProbe:
        """Build the aggregator for the next pass."""
        descent = self.progress.descent
        if self.plain_steps:
            return PathProbe(
                descent.loss,
                self.progress.weights[None],
                int(descent.record_losses),
                self.guess[:0],
            )
        n_losses = min(self.checked, self.n_exact) if descent.record_losses else 0
        n_approx = len(self.points) - self.n_exact
        return PathProbe(
            descent.loss,
            self.points,
            n_losses,
            self.guess[self.anchors],
            self.curve,
            n_approx,
        )

    def advance(
        self, gradients: np.ndarray, losses: np.ndarray, packed_hessians: np.ndarray
    ) -> None:
        """Advance the descent using the results of a pass."""
        if self.plain_steps:
            self._step_plainly(gradients[0], losses)
            return
        self.recently_confirmed.append(
            self._check_guess(gradients, losses, packed_hessians)
        )
        is_stalled = (
            len(self.recently_confirmed) == STALL_PASSES
            and sum(self.recently_confirmed) < STALL_STEPS
        )
        is_converging = (
            IMMEDIATE_CHECK_DRIFT < self.last_drift <= COARSE_DRIFT
            and self.hessian_drift <= CONVERGED_DRIFT
        )
        if is_stalled and not is_converging:
            self.plain_steps = self.pause

    def _step_plainly(self, gradient: np.ndarray, losses: np.ndarray) -> None:
        """Take one standard descent step, resetting the cooldown if the update reverses direction."""
        weights = self.progress.weights
        next_weights = self.progress.step_from(weights, gradient)
        self.progress.accept(np.array([weights, next_weights]), losses)
        scaled_update = (next_weights - weights) * self.feature_sizes
        self.plain_steps = (
            self.pause if scaled_update @ self.last_move < 0 else self.plain_steps - 1
        )
        self.last_move = scaled_update
        if not self.plain_steps:
            self.pause *= PAUSE_GROWTH
            self._start_guessing()

    def _check_guess(
        self, gradients: np.ndarray, losses: np.ndarray, packed_hessians: np.ndarray
    ) -> int:
        """Accept the verified steps, refine the rest of the prediction and return the number of steps accepted."""
        with np.errstate(over="ignore", invalid="ignore"):
            if len(packed_hessians):
                self._keep_hessians(packed_hessians)
            replay = self._replay(*self._gradient_of_every_step(gradients))
            corrections = replay - self.guess
            drift = np.abs(corrections * self.feature_sizes).max(axis=1)

        n_verified = min(
            self.checked, self.n_exact, _count_leading_true(drift <= CONFIRMED_DRIFT)
        )
        if len(losses):
            losses = losses[:n_verified] + (
                gradients[:n_verified] * corrections[:n_verified]
            ).sum(axis=1)
        self.progress.accept(replay[: n_verified + 1].copy(), losses)
        self.confirmed_paths.append(replay[:n_verified].copy())
        is_slow = drift.max() > max(
            SLOW_CONVERGENCE_RATIO * self.last_drift,
            IMMEDIATE_CHECK_DRIFT,
            self.mesh_error,
        )
        self.mesh_error = (
            COARSE_ERROR
            if self.last_drift > COARSE_DRIFT
            else ROUGH_ERROR * self.is_rough
        )
        self.last_drift = drift.max()
        self.hessian_drift += math.inf if is_slow else self.last_drift

        n_trusted = max(n_verified + 1, _count_leading_true(drift <= TRUSTED_DRIFT))
        replay[n_trusted:] = replay[n_trusted - 1]
        thresholds = np.where(
            self.was_calm, START_CHECKING_DRIFT, IMMEDIATE_CHECK_DRIFT
        )
        thresholds = np.where(
            np.arange(len(drift)) < self.checked, KEEP_CHECKING_DRIFT, thresholds
        )
        self.was_calm = (drift[n_verified:] <= START_CHECKING_DRIFT) & (
            self.n_exact >= self.checked
        )
        self._adopt(
            replay[n_verified:], _count_leading_true((drift <= thresholds)[n_verified:])
        )
        return n_verified

    def _gradient_of_every_step(
        self, gradients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return weights near the prediction and their gradients: evaluated for checked steps, else interpolated."""
        interp_weights = _compute_interpolation_weights(
            self.log_steps[self.mesh], self.log_steps[self.checked :]
        )
        evaluated = np.hstack([self.points, gradients])
        mesh_values = evaluated[np.searchsorted(self.measured, self.mesh)]
        return np.hsplit(
            np.vstack([evaluated[: self.checked], interp_weights @ mesh_values]), 2
        )

    def _keep_hessians(self, packed_hessians: np.ndarray) -> None:
        """Cache the mean Hessian at each anchor, retaining past steps' Hessians while other descents may warm-start."""
        # A cached Hessian too close to the first anchor would make the interpolation oscillate.
        keep_mask = (
            self.hessian_log_steps < self.log_steps[0] - math.log(HESSIAN_SPACING) / 2
        )
        keep_mask &= len(self.recently_confirmed) < STALL_PASSES
        n_weights = self.guess.shape[1]
        row_indices, col_indices = np.triu_indices(n_weights)
        hessians = np.empty((len(packed_hessians), n_weights, n_weights))
        hessians[:, row_indices, col_indices] = hessians[
            :, col_indices, row_indices
        ] = packed_hessians
        self.hessians = np.concatenate(
            [self.hessians[keep_mask], hessians / self.progress.n_rows]
        )
        self.hessian_log_steps = np.append(
            self.hessian_log_steps[keep_mask], self.log_steps[self.anchors]
        )
        self.hessian_drift = 0.0

    def _replay(self, points: np.ndarray, gradients: np.ndarray) -> np.ndarray:
        """Replay the descent with each step's gradient linearized around its evaluation point."""
        progress = self.progress
        objective_hessians = (
            progress.loss_scale * progress.n_rows * self.hessians
            + np.diag(progress.penalty)
        )
        # The Jacobian of an update propagates a small offset from its evaluation point to the next step.
        jacobians = (
            np.eye(points.shape[1]) - progress.descent.step_size * objective_hessians
        )

        stencils, interp_weights = _build_lagrange_stencils(
            self.hessian_log_steps, self.log_steps[:-1], HESSIAN_POINTS
        )
        path, size = [progress.weights], len(stencils)
        for start, coeffs, point, next_point in zip(
            stencils[0], interp_weights.T, points, progress.step_from(points, gradients)
        ):
            path.append(
                next_point
                + coeffs.dot(jacobians[start : start + size] @ (path[-1] - point))
            )
        return np.array(path)


def _build_log_mesh(log_steps: np.ndarray, spacing: float, at_least: int) -> np.ndarray:
    """Return approximately log-spaced indices from the first step to the last."""
    n_points = max(
        at_least, 2 + int((log_steps[-1] - log_steps[0]) / math.log(spacing))
    )
    return np.unique(
        np.searchsorted(log_steps, np.linspace(log_steps[0], log_steps[-1], n_points))
    )


def _build_lagrange_stencils(
    nodes: np.ndarray, targets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `size` nodes around each target and their Lagrange interpolation weights."""
    size = min(size, len(nodes))
    starts = np.clip(np.searchsorted(nodes, targets) - size // 2, 0, len(nodes) - size)
    stencils = np.add.outer(np.arange(size), starts)
    distances = targets - nodes[stencils]
    interp_weights = np.ones(stencils.shape)
    for shift in range(1, size):
        other_distances = distances[np.arange(size) - shift]
        interp_weights *= other_distances / (other_distances - distances)
    return stencils, interp_weights


def _compute_interpolation_weights(
    nodes: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the matrix of interpolation weights, with one row per target and one column per node."""
    stencils, interp_weights = _build_lagrange_stencils(
        nodes, targets, INTERPOLATION_POINTS
    )
    matrix = np.zeros((len(targets), len(nodes)))
    matrix[np.arange(len(targets)), stencils] = interp_weights
    return matrix


def _to_float32(values: np.ndarray) -> np.ndarray:
    """Cast to float32, letting out-of-range values overflow to infinity."""
    with np.errstate(over="ignore"):
        return values.astype(np.float32)


def _count_leading_true(mask: np.ndarray) -> int:
    """Count the True entries before the first False."""
    return len(mask) if mask.all() else int(mask.argmin())
