"""Train multiple classifiers on one DataFrame, sharing each pass over the data."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from fitloom.functions.columns import quote
from fitloom.operators.blocks import (
    Block,
    RowBlocks,
    add_parts,
    cached,
    choose_task_count,
)
from fitloom.operators.kernels import RbfKernel
from fitloom.operators.svm.centres import select_centres
from fitloom.operators.svm.fields import add_fields, estimate_field_bytes
from fitloom.operators.svm.newton import (
    Classifier,
    NewtonSolver,
    LineSearchResult,
    Solution,
    TrialStep,
)

logger = logging.getLogger(__name__)

MAX_PASSES = 200
# Each task returns one Hessian per model, so it needs enough points to justify that overhead.
MIN_POINTS_PER_TASK = 750


def fit_classifiers(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classifiers: Sequence[Classifier],
) -> list[Solution]:
    """Fit classifiers on standardised, non-null features. Labels above zero are the positive class.

    Duplicate rows are first aggregated into one point with a count, so they add no training cost.
    """
    sign = expr(f"2 * double(double({quote(label)}) > 0) - 1 AS _sign")
    grouped = df.groupBy(
        *(expr(f"double({quote(name)}) AS {quote(name)}") for name in features), sign
    )
    # Sorting keeps each block's points close together, so few RBF centres fall within the cutoff radius.
    with cached(
        grouped.agg(count("*").alias("_rows")).sortWithinPartitions(
            *map(quote, features)
        )
    ) as points_df:
        n_points = _validate_and_count_points(points_df, features)
        n_tasks = min(
            n_points // MIN_POINTS_PER_TASK + 1,
            choose_task_count(points_df, n_points),
            points_df.rdd.getNumPartitions(),
        )
        blocks = RowBlocks.of(points_df.coalesce(n_tasks))

        def create_solver(classifier: Classifier) -> NewtonSolver:
            centres = select_centres(
                points_df,
                features,
                "_rows",
                classifier.kernel,
                classifier.unexplained_share,
            )
            return NewtonSolver(classifier, features, centres)

        solvers = list(map(create_solver, classifiers))
        while pending_indices := [
            index for index, solver in enumerate(solvers) if solver.solution is None
        ]:
            _solve(blocks, features, solvers)
            for index in pending_indices:
                solvers[index] = _ensure_enough_centres(
                    blocks, solvers[index], create_solver
                )
        return [solver.solution for solver in solvers]


def _solve(
    blocks: RowBlocks, features: Sequence[str], solvers: Sequence[NewtonSolver]
) -> None:
    for _ in range(MAX_PASSES):
        unconverged = [solver for solver in solvers if solver.solution is None]
        if not unconverged:
            return
        for solver, result in zip(
            unconverged, _measure(blocks, features, [s.trial for s in unconverged])
        ):
            solver.advance(LineSearchResult(*result))
    names = [solver.classifier.name for solver in unconverged]
    raise ArithmeticError(
        f"{names} did not reach their tolerance in {MAX_PASSES} passes."
    )


def _ensure_enough_centres(
    blocks: RowBlocks,
    solver: NewtonSolver,
    create_solver: Callable[[Classifier], NewtonSolver],
) -> NewtonSolver:
    """Return `solver` if it meets its classifier's `centre_gap`, otherwise a new one with more centres if possible."""
    classifier = solver.classifier
    trial = solver.trial
    features = solver.features
    if classifier.centre_gap is None or not isinstance(classifier.kernel, RbfKernel):
        return solver
    n_bytes = estimate_field_bytes(trial.centres, classifier.kernel)
    dual_field = blocks.reduce(
        lambda block: trial.pull_field(*_unpack_block(block, features)),
        add_fields,
        n_bytes,
    )
    gap = solver.centre_gap(dual_field)
    logger.info(
        "'%s' has %d centres; more could save %.2g of its objective.",
        classifier.name,
        len(trial.centres),
        gap,
    )
    if gap <= classifier.centre_gap:
        return solver
    # The gap is roughly proportional to the fraction of unexplained variance.
    for fraction in (
        classifier.unexplained_share * classifier.centre_gap / gap / 2,
        0.0,
    ):
        refined_solver = create_solver(replace(classifier, unexplained_share=fraction))
        if len(refined_solver.trial.centres) > len(trial.centres):
            return refined_solver
    logger.warning(
        "'%s' may be %.2g above its minimum, but more centres would be singular.",
        classifier.name,
        gap,
    )
    return solver


def _validate_and_count_points(points_df: DataFrame, features: Sequence[str]) -> int:
    n_points, n_complete, has_both_classes = points_df.selectExpr(
        "count(*)",
        f"count(_sign, {', '.join(map(quote, features))})",
        "min(_sign) < max(_sign)",
    ).first()
    if n_complete < n_points:
        raise ValueError("The features or the label have gaps.")
    if not has_both_classes:
        raise ValueError("Training needs rows of both classes.")
    return n_points


def _measure(
    blocks: RowBlocks, features: Sequence[str], trials: Sequence[TrialStep]
) -> list[tuple]:
    def aggregate_block(block: Block) -> list[tuple]:
        arrays = _unpack_block(block, features)
        return [trial.measure(*arrays) for trial in trials]

    def finalise_trials(summaries: list[tuple]) -> list[tuple]:
        return [trial.conclude(summary) for trial, summary in zip(trials, summaries)]

    n_bytes = 8 * sum(len(trial.entries) for trial in trials)
    return blocks.reduce(
        aggregate_block,
        lambda left, right: list(map(add_parts, left, right)),
        n_bytes,
        finalise_trials,
    )


def _unpack_block(
    block: Block, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's feature matrix, label signs and row counts."""
    return (
        np.column_stack([block[name] for name in features]),
        block["_sign"],
        block["_rows"],
    )
