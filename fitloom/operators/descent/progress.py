"""Training configuration and state for gradient descent."""

from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

import numpy as np

from fitloom.operators.descent.losses import Loss
from fitloom.operators.linear import LinearModel


@dataclass(frozen=True)
class Descent:
    """Config for training a linear classifier from zero weights for exactly `steps` steps on loss + lam / 2 * |w|^2.

    Labels above zero are the positive class, so both 0/1 and -1/+1 labels work. `where` is a SQL predicate
    that filters the training rows. Row losses are averaged if `average` is set, and summed otherwise.
    """

    name: str
    features: tuple[str, ...]
    label: str
    loss: Loss
    steps: int
    step_size: float
    lam: float = 0.0
    average: bool = True
    penalize_bias: bool = True
    where: str = "true"
    record_losses: bool = False


@dataclass(frozen=True)
class Tuning:
    """User overrides for a job's hyperparameters. Fields left as None keep the job's defaults."""

    steps: int | None = None
    step_size: float | None = None
    lam: float | None = None

    def applied_to(self, descent: Descent, **fixed_params) -> Descent:
        """Return a copy with these overrides; the job's `fixed_params`, such as a sweep's penalty, take precedence."""
        return replace(
            descent,
            **{name: value for name, value in asdict(self).items() if value is not None}
            | fixed_params,
        )


UNTUNED = Tuning()


@dataclass
class Progress:
    """Training state of a descent over `n_rows` rows. The first entry of `weights` is the bias.

    `visited` counts the iterates whose gradient has been used. It includes the final iterate, although no
    update follows, so that a completed descent has recorded `steps` + 1 objective values.
    """

    descent: Descent
    n_rows: int
    weights: np.ndarray
    visited: int = 0
    objectives: list[float] = field(default_factory=list)

    @cached_property
    def loss_scale(self) -> float:
        return 1 / self.n_rows if self.descent.average else 1.0

    @cached_property
    def penalty(self) -> np.ndarray:
        descent = self.descent
        return descent.lam * np.array(
            [descent.penalize_bias] + [1] * len(descent.features), dtype=float
        )

    @property
    def remaining(self) -> int:
        return self.descent.steps + 1 - self.visited

    @property
    def model(self) -> LinearModel:
        bias, *weights = self.weights.tolist()
        return LinearModel(
            self.descent.name, self.descent.features, tuple(weights), bias
        )

    def step_from(self, weights: np.ndarray, summed_gradient: np.ndarray) -> np.ndarray:
        """Return the weights after one update, given the gradient of the summed row losses."""
        return weights - self.descent.step_size * (
            self.loss_scale * summed_gradient + self.penalty * weights
        )

    def accept(self, path: np.ndarray, summed_losses: np.ndarray) -> None:
        """Advance along a verified path starting at the current weights, given the loss before each step."""
        if not np.isfinite(path).all():
            raise FloatingPointError(
                f"Descent '{self.descent.name}' has diverged; lower its step size."
            )
        if self.descent.record_losses:
            self.objectives += (
                self.loss_scale * summed_losses + path[:-1] ** 2 @ self.penalty / 2
            ).tolist()
        self.visited += len(path) - 1
        self.weights = path[-1 if self.remaining else -2]
