"""Exact subgradient descent for the hinge loss, taking many steps per pass.

A row's subgradient is constant until its margin crosses 1. Each pass therefore pre-aggregates the rows that cannot
cross while the weights stay near their predicted trajectory. Descent then needs only that aggregate and the
candidate rows that can cross, until the weights leave the region where the aggregate is guaranteed to be valid.

For a large table, the rows near the margin form a band that is cached on the executors and narrowed recursively.
Only the few rows nearest the margin of a small table or band are collected as candidates. Steps are computed where
the candidates are merged, so a pass over a large table returns only the weights and losses of its steps.
The size constants affect the number of passes but never the result: every row contributes to every step.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from fitloom.operators.blocks import Block, RowBlocks, as_matrix
from fitloom.operators.descent.progress import Progress

# Inputs larger than MAX_DIRECT_ROWS are filtered to a band containing about BAND_FRACTION of their rows.
MAX_DIRECT_ROWS = 4_000_000
BAND_FRACTION = 0.1
# The candidate budget scales with the square root of the row count to balance step cost against pass cost.
LISTED_PER_ROOT = 32
MAX_LISTED_ROWS = 50_000
MAX_LISTED_FRACTION = 0.2
# Rows near the margin are skewed across blocks, so each block may exceed its share of the budget by this many.
SPARE_ROWS_PER_BLOCK = 16
# Length ratios: the next segment to the previous one, and a band's first segment to that of the whole band.
STRETCH_GROWTH = 1.5
FIRST_STRETCH_IN_BAND = 0.3


@dataclass(frozen=True)
class Course:
    """A predicted weight trajectory: a line segment with displacement `stretch` from each of the `origins`.

    The first origin is the current weights. Descent often oscillates between two parallel lines, in which case
    the previous weights are a second origin.
    """

    origins: np.ndarray
    stretch: np.ndarray

    @classmethod
    def after(cls, path: Sequence[np.ndarray], n_steps: int) -> "Course":
        """Extrapolate a trajectory from the last `n_steps` steps of a path."""
        is_oscillating = (
            len(path) > 2 and (path[-1] - path[-2]) @ (path[-2] - path[-3]) < 0
        )
        # Use an even number of steps so that oscillations cancel out.
        displacement = path[-1] - path[-1 - n_steps // 2 * 2]
        return cls(
            np.array([path[-1], path[-2]] if is_oscillating else [path[-1]]),
            STRETCH_GROWTH * displacement,
        )

    def distance(self, weights: np.ndarray) -> float:
        """Return the Euclidean distance from the weights to this trajectory."""
        offsets = weights - self.origins
        projections = (
            offsets @ self.stretch / (self.stretch @ self.stretch or 1)
        ).clip(0, 1)
        return min(
            math.hypot(*residual)
            for residual in offsets - projections[:, None] * self.stretch
        )

    def clearance(self, rows: np.ndarray) -> np.ndarray:
        """For each row of y * [1, x], return the minimum deviation from this trajectory for its margin to cross 1."""
        excess = np.vstack([self.origins, self.origins + self.stretch]) @ rows.T - 1
        return np.maximum(
            np.maximum(excess.min(axis=0), -excess.max(axis=0)), 0
        ) / np.linalg.norm(rows, axis=1)


class ActiveSetSummary(NamedTuple):
    """Candidate rows (`listed`) and `sum_active_rows` of the others, valid within `radius` of the trajectory."""

    sums: np.ndarray
    listed: np.ndarray
    radius: float
    n_rows: int = 0
    # Proposed band radius times `n_rows`, so that merged summaries yield a row-weighted average.
    band_radii: float = 0.0


class VerifiedSteps(NamedTuple):
    """The steps verified by a pass over `n_rows` rows; none if the rows must first be filtered to a band."""

    path: np.ndarray
    losses: np.ndarray
    # `sum_active_rows` at the start of the path, for the whole table and for the rows that the pass did not scan.
    table_sums: np.ndarray
    outside_sums: np.ndarray | float
    n_rows: int
    band_radius: float


def sum_active_rows(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the sum of the rows whose margin is below 1, with their count appended."""
    is_active = rows @ weights < 1
    return np.append(is_active @ rows, np.count_nonzero(is_active))


@dataclass(frozen=True)
class MarginProbe:
    """Aggregates about `n_rows` rows along a trajectory to `ActiveSetSummary`, then `VerifiedSteps`, as plain tuples."""

    course: Course
    n_rows: int
    progress: Progress
    bounds: Sequence[tuple[Course, float]]
    outside_sums: np.ndarray | float
    # Set for the first pass over a band, which derives `outside_sums` by subtracting the band's sums from these.
    table_sums: np.ndarray | None

    @property
    def budget(self) -> int:
        return min(MAX_LISTED_ROWS, LISTED_PER_ROOT * math.isqrt(self.n_rows))

    @property
    def summary_bytes(self) -> int:
        return self.budget * self.course.stretch.nbytes

    def measure(self, rows: np.ndarray) -> tuple:
        """Compute the active-set summary of one block."""
        if not len(rows):
            return tuple(ActiveSetSummary(np.zeros(rows.shape[1] + 1), rows, math.inf))
        clearance = self.course.clearance(rows)
        block_budget = min(
            SPARE_ROWS_PER_BLOCK + self.budget * len(rows) // self.n_rows, self.budget
        )
        ranks = [
            min(block_budget, int(MAX_LISTED_FRACTION * len(rows))),
            int(BAND_FRACTION * len(rows)),
        ]
        radius, band_radius = np.partition(clearance, ranks)[ranks]
        return (
            *self._split(rows, clearance < radius),
            radius,
            len(rows),
            band_radius * len(rows),
        )

    def merge(self, left: tuple, right: tuple) -> tuple:
        """Merge two summaries. If candidates exceed the budget, aggregate those furthest from the margin."""
        left = ActiveSetSummary(*left)
        right = ActiveSetSummary(*right)
        sums = left.sums + right.sums
        radius = min(left.radius, right.radius)
        candidates = np.vstack([left.listed, right.listed])
        if len(candidates) > self.budget:
            clearance = self.course.clearance(candidates)
            radius = min(radius, np.partition(clearance, self.budget)[self.budget])
            evicted_sums, candidates = self._split(candidates, clearance < radius)
            sums += evicted_sums
        return (
            sums,
            candidates,
            radius,
            left.n_rows + right.n_rows,
            left.band_radii + right.band_radii,
        )

    def conclude(self, summary: tuple) -> tuple:
        """Compute every step the merged summary is valid for: at least one, unless a band is needed first."""
        merged = ActiveSetSummary(*summary)
        progress = self.progress
        path = [self.course.origins[0]]
        losses = []
        bounds = [(self.course, merged.radius), *self.bounds]
        inside_sums = merged.sums + sum_active_rows(merged.listed, path[0])
        outside_sums = (
            self.outside_sums
            if self.table_sums is None
            else self.table_sums - inside_sums
        )
        # Do not narrow a band again if duplicate rows prevented it from shrinking.
        if not (
            MAX_DIRECT_ROWS < merged.n_rows < self.n_rows / BAND_FRACTION / 2
            and merged.band_radii
        ):
            while not losses or (
                len(losses) < progress.remaining and _is_within_bounds(bounds, path[-1])
            ):
                weights = path[-1]
                sums = (
                    outside_sums + merged.sums + sum_active_rows(merged.listed, weights)
                )
                neg_gradient, n_active = sums[:-1], sums[-1]
                losses.append(n_active - neg_gradient @ weights)
                path.append(progress.step_from(weights, -neg_gradient))
        band_radius = merged.band_radii / max(merged.n_rows, 1)
        return (
            np.array(path),
            np.array(losses),
            outside_sums + inside_sums,
            outside_sums,
            merged.n_rows,
            band_radius,
        )

    def _split(
        self, rows: np.ndarray, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = self.course.origins[0]
        return (
            sum_active_rows(rows, weights)
            - sum_active_rows(rows[is_candidate], weights),
            rows[is_candidate],
        )


@dataclass
class HingeStepper:
    """Advances one descent over about `n_rows` rows of a table or band; `rows_of` maps a block to y * [1, x]."""

    progress: Progress
    blocks: RowBlocks
    rows_of: Callable[[Block], np.ndarray]
    n_rows: int
    path: list[np.ndarray]
    course: Course
    # For a band: each enclosing (trajectory, radius), and the sums of the excluded rows, valid within those bounds.
    bounds: Sequence[tuple[Course, float]] = ()
    outside_sums: np.ndarray | float = 0.0

    @classmethod
    def on_table(
        cls,
        progress: Progress,
        blocks: RowBlocks,
        rows_of: Callable[[Block], np.ndarray],
    ) -> "HingeStepper":
        """Create a stepper over all training rows, starting with a zero-length trajectory."""
        initial_trajectory = Course(
            np.array([progress.weights]), np.zeros_like(progress.weights)
        )
        return cls(
            progress,
            blocks,
            rows_of,
            progress.n_rows,
            [progress.weights],
            initial_trajectory,
        )

    def joins_pass(self) -> bool:
        """Return whether to run in the next pass; always True, as a hinge descent never waits for another."""
        return True

    def probe(self, table_sums: np.ndarray | None = None) -> MarginProbe:
        """Build the aggregator for the next pass."""
        return MarginProbe(
            self.course,
            self.n_rows,
            self.progress,
            self.bounds,
            self.outside_sums,
            table_sums,
        )

    def advance(self, *pass_results) -> None:
        """Apply the steps verified by a pass, or continue in a band if there are none."""
        verified = VerifiedSteps(*pass_results)
        start = len(self.path)
        self.outside_sums = verified.outside_sums
        if len(verified.losses):
            self._step_on_list(verified)
        else:
            self._step_in_band(verified)
        self.course = Course.after(self.path, len(self.path) - start)

    def _step_on_list(self, verified: VerifiedSteps) -> None:
        self.path.extend(verified.path[1:])
        self.progress.accept(verified.path, verified.losses)

    def _step_in_band(self, verified: VerifiedSteps) -> None:
        trajectory = self.course
        radius = verified.band_radius
        rows_of = self.rows_of

        def filter_to_band(block: Block) -> np.ndarray:
            rows = rows_of(block)
            return rows[trajectory.clearance(rows) < radius].T

        term_cols = [f"term_{index}" for index in range(len(trajectory.stretch))]
        with self.blocks.derived(filter_to_band, term_cols, BAND_FRACTION) as band:
            band_stepper = replace(
                self,
                blocks=band,
                rows_of=_band_rows,
                n_rows=math.ceil(BAND_FRACTION * verified.n_rows),
                course=Course(
                    trajectory.origins, FIRST_STRETCH_IN_BAND * trajectory.stretch
                ),
                bounds=[(trajectory, radius), *self.bounds],
            )
            band_stepper.advance(*band_stepper._measure(verified.table_sums))
            while self.progress.remaining and _is_within_bounds(
                band_stepper.bounds, self.path[-1]
            ):
                band_stepper.advance(*band_stepper._measure())

    def _measure(self, table_sums: np.ndarray | None = None) -> tuple:
        probe = self.probe(table_sums)
        rows_of = self.rows_of
        result = self.blocks.reduce(
            lambda block: probe.measure(rows_of(block)),
            probe.merge,
            probe.summary_bytes,
            probe.conclude,
        )
        return result or probe.conclude(
            probe.measure(np.empty((0, len(self.path[-1]))))
        )


def _band_rows(block: Block) -> np.ndarray:
    return as_matrix(block).T


def _is_within_bounds(
    bounds: Sequence[tuple[Course, float]], weights: np.ndarray
) -> bool:
    return all(trajectory.distance(weights) < radius for trajectory, radius in bounds)
