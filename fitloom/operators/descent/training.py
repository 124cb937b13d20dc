"""Train multiple gradient descent runs on one cached DataFrame, sharing each pass over the data."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from fitloom.functions.columns import create_local_dataframe, quote
from fitloom.operators.blocks import (
    Block,
    RowBlocks,
    add_parts,
    repartition_across_cores,
)
from fitloom.operators.descent.hinge import HingeStepper
from fitloom.operators.descent.losses import HINGE, SmoothLoss
from fitloom.operators.descent.progress import Descent, Progress
from fitloom.operators.descent.smooth import SmoothStepper
from fitloom.operators.linear import LinearModel

logger = logging.getLogger(__name__)

# A run has converged once its loss changes by less than this tolerance over CONVERGENCE_WINDOW steps.
CONVERGENCE_TOLERANCE = 1e-4
CONVERGENCE_WINDOW = 49


class _FeatureStatsAggregator:
    """Computes the row count and per-feature sum of squares of a run's training data."""

    merge = staticmethod(add_parts)
    conclude = tuple
    summary_bytes = 0

    @staticmethod
    def measure(rows: np.ndarray) -> tuple[int, np.ndarray]:
        return len(rows), (rows * rows).sum(axis=0)


def train(df: DataFrame, descents: Sequence[Descent]) -> list[LinearModel]:
    """Run gradient descent for each configuration and return the trained models."""
    return [progress.model for progress in descend(df, descents)]


def descend(
    df: DataFrame,
    descents: Sequence[Descent],
    resume: Mapping[str, Progress] | None = None,
    after_pass: Callable[[list[Progress]], None] | None = None,
    n_rows: int = 0,
) -> list[Progress]:
    """Run each gradient descent to its final step. Runs named in `resume` continue from their checkpoints.

    `n_rows` is an optional row count hint, used only to choose the number of tasks per pass.
    """
    conditions = dict.fromkeys(descent.where for descent in descents)
    columns = dict.fromkeys(
        name for descent in descents for name in (*descent.features, descent.label)
    )
    input_df = repartition_across_cores(df, tasks_per_core=1, n_rows=n_rows).selectExpr(
        *map(quote, columns),
        *(
            f"({condition}) AS {quote(_mask_column_name(condition))}"
            for condition in conditions
        ),
    )
    with RowBlocks.of(input_df).cached() as blocks:
        feature_stats = _measure(
            blocks, [(descent, _FeatureStatsAggregator) for descent in descents]
        )
        steppers = [
            _create_stepper(blocks, descent, *stats, resume or {})
            for descent, stats in zip(descents, feature_stats)
        ]
        states = [stepper.progress for stepper in steppers]
        _assign_leaders(steppers)
        while active := [
            stepper
            for stepper in steppers
            if stepper.progress.remaining and stepper.joins_pass()
        ]:
            aggregators = [
                (stepper.progress.descent, stepper.probe()) for stepper in active
            ]
            for stepper, aggregates in zip(active, _measure(blocks, aggregators)):
                stepper.advance(*aggregates)
            logger.info(
                "Descent pass done; at most %d steps remain.",
                max(state.remaining for state in states),
            )
            if after_pass:
                after_pass(states)
    return states


def _create_stepper(
    blocks: RowBlocks,
    descent: Descent,
    n_rows: int,
    sum_squares: np.ndarray,
    resume: Mapping[str, Progress],
) -> SmoothStepper | HingeStepper:
    if not n_rows:
        raise ValueError(f"There are no rows to train '{descent.name}' on.")
    if not np.isfinite(sum_squares).all():
        raise ValueError(f"The features or the label of '{descent.name}' have gaps.")
    progress = resume.get(descent.name) or Progress(
        descent, n_rows, np.zeros(len(sum_squares))
    )
    if progress.n_rows != n_rows:
        raise ValueError(
            f"'{descent.name}' was saved with {progress.n_rows} training rows, but now has {n_rows}."
        )
    if isinstance(descent.loss, SmoothLoss):
        return SmoothStepper(progress, np.sqrt(sum_squares / n_rows))
    if descent.loss is HINGE:
        return HingeStepper.on_table(progress, blocks, partial(_signed_rows, descent))
    raise ValueError(f"The loss of '{descent.name}' is neither smooth nor the hinge.")


def _assign_leaders(steppers: Sequence[SmoothStepper | HingeStepper]) -> None:
    """Assign the longest matching run as the leader of each new smooth-loss run.

    Prefer a run that differs only in its row filter, falling back to one that also differs in regularization.
    """
    leaders = {}
    for stepper in sorted(steppers, key=lambda s: -s.progress.remaining):
        if isinstance(stepper, SmoothStepper) and not stepper.progress.visited:
            descent = stepper.progress.descent
            config_key = (
                *descent.features,
                descent.label,
                descent.loss,
                descent.step_size,
                descent.average,
            )
            stepper.leader = leaders.get((config_key, descent.lam)) or leaders.get(
                config_key
            )
            leaders.setdefault((config_key, descent.lam), stepper)
            leaders.setdefault(config_key, stepper)


def _measure(blocks: RowBlocks, aggregators: Sequence[tuple]) -> list[tuple]:
    """Evaluate every (descent, aggregator) pair on that run's training rows in a single pass."""

    def aggregate_block(block: Block) -> list[tuple]:
        partials, cached_key, rows = [], None, None
        for descent, aggregator in aggregators:
            input_key = descent.features, descent.label, descent.where
            if input_key != cached_key:
                cached_key = input_key
                rows = _signed_rows(descent, block)
            partials.append(aggregator.measure(rows))
        return partials

    def merge_all(left: list[tuple], right: list[tuple]) -> list[tuple]:
        return [
            aggregator.merge(a, b)
            for (_, aggregator), a, b in zip(aggregators, left, right)
        ]

    def finalize_all(summaries: list[tuple]) -> list[tuple]:
        return [
            aggregator.conclude(summary)
            for (_, aggregator), summary in zip(aggregators, summaries)
        ]

    results = blocks.reduce(
        aggregate_block,
        merge_all,
        sum(agg.summary_bytes for _, agg in aggregators),
        finalize_all,
    )
    if results is None:
        raise ValueError("There are no rows to train on.")
    return results


def _mask_column_name(condition: str) -> str:
    """Return a unique column name for a filter, hex-encoded because Spark column names are case-insensitive."""
    return f"_where_{condition.encode().hex()}"


def _signed_rows(descent: Descent, block: Block) -> np.ndarray:
    """Return a run's rows as y * [1, x] with y = +-1, so their dot product with the weights is the margin."""
    row_indices = np.flatnonzero(block[_mask_column_name(descent.where)] == 1)
    labels = block[descent.label][row_indices]
    signs = np.select([labels > 0, labels <= 0], [1.0, -1.0], np.nan)
    terms = np.empty((1 + len(descent.features), len(row_indices)))
    terms[0] = signs
    for term, name in zip(terms[1:], descent.features):
        np.multiply(block[name].take(row_indices, mode="clip"), signs, out=term)
    return terms.T


def loss_curves(
    spark: SparkSession, completed_runs: Sequence[Progress], after_update: bool
) -> DataFrame:
    """Return each run's objective by `loss_name` and step, evaluated before or after the weight update."""
    rows = [
        (progress.descent.loss.name, step, loss)
        for progress in completed_runs
        for step, loss in enumerate(
            progress.objectives[1:] if after_update else progress.objectives[:-1],
            start=1,
        )
    ]
    lagged_loss = lag("loss", CONVERGENCE_WINDOW).over(
        Window.partitionBy("loss_name").orderBy("step")
    )
    curves_df = create_local_dataframe(
        spark, rows, "loss_name string, step int, loss double"
    )
    return curves_df.withColumn(
        "converged", F.abs(col("loss") - lagged_loss) < CONVERGENCE_TOLERANCE
    )
