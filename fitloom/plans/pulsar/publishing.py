"""Train classifiers with custom hyperparameters and publish them in the stored linear model format."""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from fitloom.functions.columns import create_local_dataframe, lookup
from fitloom.operators.descent import UNTUNED, Descent, train
from fitloom.operators.evaluation import validate_reloaded_models
from fitloom.operators.imputation import fill_nulls
from fitloom.operators.linear import LinearModel, with_group_scores, with_scores
from fitloom.plans.pulsar.experiment import (
    FEATURES,
    LOSSES,
    PENALTY,
    STEPS,
    MarginExperiment,
    is_correct,
    build_margin_descent,
    compute_default_step_size,
)
from fitloom.plans.pulsar.stored import DATASET, load_stored_models
from fitloom.sources.catalog import PULSAR_TRAIN
from fitloom.sources.models import write_linear_models
from fitloom.sources.sinks import Reports, resolve_output_folder
from fitloom.sources.tables import read_table

LOSS_BY_NAME = {loss.name: loss for loss in LOSSES}
SETTINGS_SCHEMA = (
    "model string, loss_name string, lam double, step_size double, n_steps int"
)


@dataclass(frozen=True)
class Run:
    """Configuration for a training run: model name, loss, L2 penalty, step size and number of steps."""

    model: str
    loss_name: str
    lam: float
    step_size: float
    n_steps: int

    def __post_init__(self):
        if self.loss_name not in LOSS_BY_NAME:
            raise ValueError(
                f"The loss of '{self.model}' must be one of {list(LOSS_BY_NAME)}, not '{self.loss_name}'."
            )
        if not (
            0 <= self.lam < math.inf
            and 0 < self.step_size < math.inf
            and self.n_steps >= 0
        ):
            raise ValueError(
                f"'{self.model}' needs a positive step size, and no negative penalty or step count."
            )

    @classmethod
    def parse(cls, text: str) -> "Run":
        """Parse a run from five comma-separated values, e.g. 'gentle,hinge,0.1,1e-4,500'."""
        model, loss_name, lam, step_size, n_steps = text.rsplit(",", 4)
        return cls(model, loss_name, float(lam), float(step_size), int(n_steps))

    def descent(self, n_rows: int) -> Descent:
        """Build this run's gradient descent configuration for `n_rows` training rows."""
        hyperparams = {
            "lam": self.lam,
            "step_size": self.step_size,
            "steps": self.n_steps,
        }
        return build_margin_descent(
            self.model, LOSS_BY_NAME[self.loss_name], n_rows, UNTUNED, **hyperparams
        )


def build_default_runs(n_rows: int) -> list[Run]:
    """Return the default hinge run and a more strongly regularised run for each loss."""
    step_size = compute_default_step_size(n_rows)
    return [
        Run("hinge_default", "hinge", PENALTY, step_size, STEPS),
        Run("hinge_custom", "hinge", 1.0, step_size / 2, 1000),
        Run("logistic_custom", "logistic", 10.0, 2 * step_size, 500),
    ]


def train_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = (),
) -> DataFrame:
    """Train a classifier for each given run, or for three default runs, and publish them as `linear_models`.

    The runs share passes over the data but are otherwise independent. Their `settings` and the imputation `medians`
    are saved alongside the models. The models are then reloaded and must reproduce the trained models' scores on the
    validation split. Returns each stored model with its settings and `validation_accuracy`.
    """
    if len({run.model for run in runs}) < len(runs):
        raise ValueError("Every run needs a model name of its own.")
    output_path = resolve_output_folder(spark, output_dir, "pulsar-classifiers")
    with Reports(spark, output_path) as reports:
        experiment = MarginExperiment(read_table(spark, data_dir, PULSAR_TRAIN))
        n_rows = experiment.sizes["train"]
        runs = runs or build_default_runs(n_rows)
        trained_models = train(experiment.train, [run.descent(n_rows) for run in runs])
        reports.start(
            settings=lambda: create_local_dataframe(
                spark, map(astuple, runs), SETTINGS_SCHEMA
            ),
            medians=lambda: create_local_dataframe(
                spark, experiment.medians.items(), "feature string, median double"
            ),
        )
    write_linear_models(
        spark,
        output_path,
        DATASET,
        [replace(model, scaler=experiment.scaler) for model in trained_models],
    )

    registry = load_stored_models(spark, output_path)
    scores_df = registry.apply(
        lambda stored_models: _compute_validation_scores(
            experiment, trained_models, stored_models
        )
    )
    return registry.stored.join(reports["settings"], "model").select(
        *(
            "model",
            "dataset",
            "loss_name",
            "lam",
            "step_size",
            "n_steps",
            "bias",
            "weights",
            "means",
            "scales",
        ),
        lookup(
            "model", validate_reloaded_models(scores_df, is_correct()), "double"
        ).alias("validation_accuracy"),
    )


def _compute_validation_scores(
    experiment: MarginExperiment,
    trained_models: Sequence[LinearModel],
    stored_models: Sequence[LinearModel],
) -> DataFrame:
    """Score the imputed validation rows with each trained model (`trained_score`) and its stored copy (`score`)."""
    imputed_df = fill_nulls(
        experiment.raw.filter("split = 'validation'"), experiment.medians
    )
    scored_df = with_scores(
        experiment.prepare(imputed_df.withColumn("unscaled", struct(*FEATURES))),
        trained_models,
    )
    unscaled_df = scored_df.selectExpr(
        "model", "y", "score AS trained_score", "unscaled.*"
    )
    model_index = lookup(
        "model", {model.name: index for index, model in enumerate(stored_models)}, "int"
    )
    return with_group_scores(
        unscaled_df, [[model] for model in stored_models], model_index
    )
