"""Newton's method on a classifier's primal objective (Chapelle, 2007), with one step per pass over the data.

The hinge loss is smoothed with a softplus whose width is annealed between passes; the logistic loss is already a
softplus. Training stops when the estimated duality gap puts the true objective within tolerance of its minimum,
which typically takes 5 to 25 passes regardless of row count. The Newton system is solved where the Hessians are
merged, so a large pass returns only a few values per weight to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np

from fitloom.operators.blocks import TILE_SIZE, add_parts, iter_tiles
from fitloom.operators.descent.losses import miss_probability, softplus
from fitloom.operators.kernels import LINEAR_KERNEL, Kernel, KernelModel, RbfKernel
from fitloom.operators.svm.centres import is_near_bounding_box
from fitloom.operators.svm.fields import (
    POINTS_PER_TILE,
    KernelField,
    add_fields,
    compute_kernel_field,
    compute_squared_norm,
    group_by_grid_cell,
)

# Multiplier applied to the softplus width at each annealing step.
SMOOTHING_DECAY = 0.5
# Fractions of the Newton step at which each pass evaluates the objective, in case the full step overshoots.
LINE_SEARCH_FRACTIONS = np.array(
    [1, 0.7, 0.5, 0.35, 0.25, 0.12, 0.06, 0.03, 1e-2, 1e-3, 1e-4, 1e-6, 0]
)
# Far from the margin the loss is linear, so a Newton step could change scores there without bound. Each point's
# curvature is therefore floored at this fraction of that of a quadratic bound on its loss, raised after an overshoot.
# Polynomial models must be able to give outliers very large scores, so they only damp enough to avoid a singular Hessian.
RBF_DAMPING = 0.04
POLYNOMIAL_DAMPING = 1e-12
DAMPING_GROWTH = 1.5
# Relative floating-point tolerances for the objective and the Hessian diagonal.
OBJECTIVE_TOLERANCE = 1e-12
HESSIAN_TOLERANCE = 1e-13
# If the kernel value of two centres is below this, no point is near both and their Hessian entry is negligible.
MIN_KERNEL_VALUE = HESSIAN_TOLERANCE**2
# Distance beyond which RBF kernel values are negligible, in units of the kernel width.
KERNEL_CUTOFF_RADIUS = math.sqrt(-math.log(HESSIAN_TOLERANCE))


@dataclass(frozen=True)
class Classifier:
    """Training configuration for a classifier. `tolerance` bounds the relative suboptimality of the objective.

    `unexplained_share` is the fraction of kernel variance over the rows that RBF centres may leave unexplained. If
    `centre_gap` is set, it is reduced until more centres could improve the objective by at most that relative amount.
    """

    name: str
    kernel: Kernel = LINEAR_KERNEL
    loss: str = "hinge"
    c: float = 1.0
    tolerance: float = 1e-5
    unexplained_share: float = 1e-5
    centre_gap: float | None = None

    def __post_init__(self):
        if self.loss not in ("hinge", "logistic"):
            raise ValueError(
                f"The loss must be 'hinge' or 'logistic', not '{self.loss}'."
            )

    @property
    def wanted_margin(self) -> float:
        return 1.0 if self.loss == "hinge" else 0.0


class Solution(NamedTuple):
    """A trained model and its objective value on the training data."""

    model: KernelModel
    objective: float


class TrainingAggregates(NamedTuple):
    """Sums over the training rows. All except `losses` are evaluated at the full trial step."""

    # The softplus loss at each of the `LINE_SEARCH_FRACTIONS`.
    losses: np.ndarray
    # The unsmoothed hinge loss, and the part of the duality gap caused by smoothing.
    hinge_loss: float
    smoothing_gap: float
    # The gradient of the softplus loss, and its derivative with respect to log(width).
    gradient: np.ndarray
    gradient_per_log_width: np.ndarray
    hessian_entries: np.ndarray


class LineSearchResult(NamedTuple):
    """The selected fraction (`share`) of a trial step. The other fields are set only if the full step is accepted."""

    share: float
    objective: float | None = None
    # The parts of the duality gap that further Newton steps and less smoothing would close, respectively.
    newton_gap: float | None = None
    smoothing_gap: float | None = None
    loss_gradient: np.ndarray | None = None
    # The next Newton step, and its derivative with respect to log(width).
    newton_step: np.ndarray | None = None
    step_per_log_width: np.ndarray | None = None


@dataclass(frozen=True)
class TrialStep:
    """A candidate `step` from `weights` (the bias, then one coefficient per centre) at the given softplus `width`."""

    classifier: Classifier
    centres: np.ndarray
    # Flat indices of the non-negligible Hessian entries to aggregate.
    entries: np.ndarray
    weights: np.ndarray
    step: np.ndarray
    damping: float
    width: float = 1.0

    @property
    def tried(self) -> np.ndarray:
        """The candidate weights at each of the `LINE_SEARCH_FRACTIONS`."""
        return self.weights + np.outer(LINE_SEARCH_FRACTIONS, self.step)

    def measure(
        self, points: np.ndarray, signs: np.ndarray, counts: np.ndarray
    ) -> tuple:
        """Compute `TrainingAggregates`, as a plain tuple, over points weighted by their row counts."""
        n_weights = len(self.weights)
        totals = (0.0, 0.0, 0.0)
        gradients = np.zeros((2, n_weights))
        hessian = np.zeros((n_weights, n_weights))
        for indices, active in self._neighbourhoods(points):
            batches = (
                indices[tile] for tile in iter_tiles(len(indices), POINTS_PER_TILE)
            )
            partial_sums = (
                self._measure_tile(points[batch], signs[batch], counts[batch], active)
                for batch in batches
            )
            *losses, local_gradients, local_hessian = reduce(add_parts, partial_sums)
            totals = add_parts(totals, losses)
            gradients[:, active] += local_gradients
            hessian[np.ix_(active, active)] += local_hessian
        return tuple(
            TrainingAggregates(*totals, *gradients, hessian.take(self.entries))
        )

    def conclude(self, summary: tuple) -> tuple:
        """Compute the `LineSearchResult`, as a plain tuple, from the `TrainingAggregates` of all rows."""
        aggregates = TrainingAggregates(*summary)
        candidates = self.tried
        penalty_matrix = np.pad(
            self.classifier.kernel(self.centres, self.centres), (1, 0)
        )
        penalties = ((candidates @ penalty_matrix) * candidates).sum(axis=1) / 2
        objectives = aggregates.losses + penalties
        if objectives[0] > objectives[-1] * (1 + OBJECTIVE_TOLERANCE):
            return tuple(LineSearchResult(LINE_SEARCH_FRACTIONS[objectives.argmin()]))

        gradient = aggregates.gradient + penalty_matrix @ candidates[0]
        rhs = np.column_stack([gradient, aggregates.gradient_per_log_width])
        newton_step, step_per_log_width = -np.linalg.solve(
            self._into_hessian(penalty_matrix, aggregates), rhs
        ).T
        newton_gap = abs(gradient @ newton_step)
        if self.classifier.loss == "hinge":
            objective = penalties[0] + aggregates.hinge_loss
            smoothing_gap = aggregates.smoothing_gap
        else:
            objective, smoothing_gap = objectives[0], 0.0
        return tuple(
            LineSearchResult(
                1.0,
                objective,
                newton_gap,
                smoothing_gap,
                aggregates.gradient,
                newton_step,
                step_per_log_width,
            )
        )

    def pull_field(
        self, points: np.ndarray, signs: np.ndarray, counts: np.ndarray
    ) -> KernelField:
        """Compute the RBF kernel field of the points, weighted by their dual coefficients at the full step."""
        kernel = self.classifier.kernel
        weights = self.tried[0]
        scores = np.empty(len(points))
        for indices, active in self._neighbourhoods(points):
            local_model = KernelModel(
                "",
                (),
                kernel,
                self.centres[active[1:] - 1],
                weights[active[1:]],
                weights[0],
            )
            scores[indices] = local_model.score(points[indices])
        duals = miss_probability(
            (signs * scores - self.classifier.wanted_margin) / self.width
        )
        return compute_kernel_field(
            points, self.classifier.c * counts * signs * duals, kernel
        )

    def _neighbourhoods(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of each group of nearby points and the indices of the weights that can affect it."""
        kernel = self.classifier.kernel
        if not isinstance(kernel, RbfKernel):
            yield np.arange(len(points)), np.arange(len(self.weights))
            return
        for _, indices in group_by_grid_cell(points, kernel):
            within_cutoff = is_near_bounding_box(
                self.centres, points[indices], KERNEL_CUTOFF_RADIUS * kernel.width
            )
            yield indices, np.flatnonzero(np.append(True, within_cutoff))

    def _measure_tile(
        self,
        points: np.ndarray,
        signs: np.ndarray,
        counts: np.ndarray,
        active: np.ndarray,
    ) -> tuple:
        """Return a tile's three loss aggregates, plus both gradient terms and the Hessian for the `active` weights."""
        design_matrix = np.ones((len(points), len(active)))
        centres = self.centres[active[1:] - 1]
        for tile in iter_tiles(len(points), max(1, TILE_SIZE // len(active))):
            design_matrix[tile, 1:] = self.classifier.kernel(points[tile], centres)
        costs = self.classifier.c * counts
        violations = self.classifier.wanted_margin - signs * (
            self.tried[:, active] @ design_matrix.T
        )
        losses = self.width * softplus(violations / self.width) @ costs

        violation = violations[0]
        hinge = np.maximum(violation, 0)
        duals = miss_probability(-violation / self.width)
        curvature = duals * (1 - duals) / self.width
        gradients = (
            signs * costs * np.array([-duals, curvature * violation])
        ) @ design_matrix

        bounding_curvature = np.abs(duals - 0.5) / np.maximum(
            np.abs(violation), self.width
        )
        design_matrix *= np.sqrt(
            costs * np.maximum(curvature, self.damping * bounding_curvature)
        )[:, None]
        return (
            losses,
            hinge @ costs,
            (hinge - duals * violation) @ costs,
            gradients,
            design_matrix.T @ design_matrix,
        )

    def _into_hessian(
        self, matrix: np.ndarray, aggregates: TrainingAggregates
    ) -> np.ndarray:
        """Convert the penalty matrix into the Hessian of the objective, in place."""
        matrix.flat[self.entries] = matrix.T.flat[self.entries] = (
            matrix.take(self.entries) + aggregates.hessian_entries
        )
        matrix[np.diag_indices_from(matrix)] *= 1 + HESSIAN_TOLERANCE
        return matrix


class NewtonSolver:
    """Solver state for one classifier between passes: the next `trial` or, once converged, the `solution`."""

    def __init__(
        self, classifier: Classifier, features: Sequence[str], centres: np.ndarray
    ):
        self.classifier = classifier
        self.features = tuple(features)
        hessian_mask = np.tri(1 + len(centres), dtype=bool)
        damping = POLYNOMIAL_DAMPING
        if isinstance(classifier.kernel, RbfKernel):
            hessian_mask[1:, 1:] &= (
                classifier.kernel(centres, centres) > MIN_KERNEL_VALUE
            )
            damping = RBF_DAMPING
        entries = np.flatnonzero(hessian_mask).astype(np.int32)
        zeros = np.zeros(len(hessian_mask))
        self.trial = TrialStep(
            classifier, centres, entries, weights=zeros, step=zeros, damping=damping
        )
        self.solution: Solution | None = None
        self.loss_gradient = zeros

    def advance(self, result: LineSearchResult) -> None:
        """Backtrack if the step overshot; otherwise accept it, then store the solution or prepare the next step."""
        trial = self.trial
        if result.share < 1:
            reduced_step = result.share * trial.step
            self.trial = replace(
                trial, step=reduced_step, damping=min(DAMPING_GROWTH * trial.damping, 1)
            )
            return

        weights, self.loss_gradient = trial.tried[0], result.loss_gradient
        if (
            result.newton_gap + result.smoothing_gap
            <= self.classifier.tolerance * result.objective
        ):
            self.solution = Solution(self._model(weights), float(result.objective))
        elif result.newton_gap < result.smoothing_gap / 2:
            step = (
                result.newton_step + (SMOOTHING_DECAY - 1) * result.step_per_log_width
            )
            self.trial = replace(
                trial, weights=weights, step=step, width=SMOOTHING_DECAY * trial.width
            )
        else:
            self.trial = replace(trial, weights=weights, step=result.newton_step)

    def centre_gap(self, dual_field: KernelField) -> float:
        """Bound the relative objective improvement from adding centres, given the `pull_field` of all rows.

        By duality, the improvement is at most half the squared norm of the dual field outside the span of the centres.
        """
        kernel = self.classifier.kernel
        centres = self.trial.centres
        negated_projection = np.linalg.solve(
            kernel(centres, centres), self.loss_gradient[1:]
        )
        residual_field = add_fields(
            dual_field, compute_kernel_field(centres, negated_projection, kernel)
        )
        return compute_squared_norm(residual_field) / 2 / self.solution.objective

    def _model(self, weights: np.ndarray) -> KernelModel:
        name = self.classifier.name
        kernel = self.classifier.kernel
        return KernelModel(
            name,
            self.features,
            kernel,
            self.trial.centres,
            weights[1:],
            float(weights[0]),
        )
