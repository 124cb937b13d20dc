"""Linear pulsar classifiers trained by gradient descent on hinge or logistic loss (2000 steps by default)."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.functions.columns import signed_label
from fitloom.functions.scores import sign_class
from fitloom.operators.descent import (
    HINGE,
    LOGISTIC,
    UNTUNED,
    Loss,
    Tuning,
    descend,
    loss_curves,
    train,
)
from fitloom.operators.imputation import fill_nulls
from fitloom.operators.linear import with_scores
from fitloom.operators.scaling import Scaler
from fitloom.plans.pulsar.experiment import (
    STD_EPSILON,
    FEATURES,
    LABEL,
    LOSSES,
    MarginExperiment,
    activity_by_class,
    build_margin_descent,
    compute_margins,
    build_label_noise_table,
    read_train_and_test,
    results,
    compute_training_medians,
)
from fitloom.sources.catalog import PULSAR_TRAIN
from fitloom.sources.models import TrainingCheckpoint
from fitloom.sources.sinks import VersionedTable, resolve_output_folder
from fitloom.sources.tables import read_table


def _prepare_full_training_set(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int]:
    """Impute and standardise the full train file without splitting it, and return it with its row count."""
    candidates = read_table(spark, data_dir, PULSAR_TRAIN)
    imputed_df = fill_nulls(
        candidates, compute_training_medians(candidates)
    ).withColumn("y", signed_label(LABEL))
    return (
        Scaler.fit(imputed_df, FEATURES, STD_EPSILON).apply(imputed_df),
        candidates.count(),
    )


def _fit_weights(
    spark: SparkSession, data_dir: str, loss: Loss, tuning: Tuning
) -> DataFrame:
    train_df, n_rows = _prepare_full_training_set(spark, data_dir)
    (model,) = train(train_df, [build_margin_descent(loss.name, loss, n_rows, tuning)])
    return model.to_frame(spark)


def hinge_fit(
    spark: SparkSession, data_dir: str, tuning: Tuning = UNTUNED
) -> DataFrame:
    """Fit a linear SVM by subgradient descent on the full train file and return its weights."""
    return _fit_weights(spark, data_dir, HINGE, tuning)


def logistic_fit(
    spark: SparkSession, data_dir: str, tuning: Tuning = UNTUNED
) -> DataFrame:
    """Fit a logistic classifier by gradient descent on the full train file and return its weights."""
    return _fit_weights(spark, data_dir, LOGISTIC, tuning)


def resumable_loss_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tuning: Tuning = UNTUNED,
) -> DataFrame:
    """Train on both loss functions with checkpointing and return the objective value before each step.

    Weights and loss history are checkpointed to `progress` after each pass, and a rerun with the same output
    folder resumes from that checkpoint. The final weights are published to `weights`.
    """
    folder = resolve_output_folder(spark, output_dir, "pulsar-training")
    train_df, n_rows = _prepare_full_training_set(spark, data_dir)
    descents = [
        build_margin_descent(loss.name, loss, n_rows, tuning, record_losses=True)
        for loss in LOSSES
    ]
    checkpoint = TrainingCheckpoint(spark, f"{folder}/progress")
    fits = descend(
        train_df, descents, resume=checkpoint.load(descents), after_pass=checkpoint.save
    )
    weight_dfs = (
        fit.model.to_frame(spark).withColumn("loss_name", lit(fit.descent.name))
        for fit in fits
    )
    VersionedTable(spark, f"{folder}/weights").publish(
        reduce(DataFrame.union, weight_dfs)
    )
    return loss_curves(spark, fits, after_update=False).drop("converged")


def _load_experiment(
    spark: SparkSession, data_dir: str, tuning: Tuning
) -> MarginExperiment:
    return MarginExperiment(read_table(spark, data_dir, PULSAR_TRAIN), tuning)


def l2_sweep(spark: SparkSession, data_dir: str, tuning: Tuning = UNTUNED) -> DataFrame:
    """Compare six L2 penalties for the logistic model by accuracy and weight norm."""
    experiment = _load_experiment(spark, data_dir, tuning)
    return experiment.sweep_table(
        descend(experiment.train, experiment.sweep_descents())
    )


def refit_predictions(
    spark: SparkSession, data_dir: str, tuning: Tuning = UNTUNED
) -> DataFrame:
    """Refit the logistic model on the full train file with the best penalty, then classify the test file."""
    train_df, test_df = read_train_and_test(spark, data_dir)
    experiment = MarginExperiment(train_df, tuning)
    best_fit = experiment.refit(
        experiment.sweep_table(descend(experiment.train, experiment.sweep_descents()))
    )
    return with_scores(experiment.prepare(test_df), [best_fit.model]).select(
        "candidate_id",
        lit(best_fit.descent.lam).alias("lam"),
        "score",
        sign_class(col("score")).alias("predicted"),
    )


def noise_robustness(
    spark: SparkSession, data_dir: str, tuning: Tuning = UNTUNED
) -> DataFrame:
    """Measure the effect of 5% training label noise on validation accuracy and weight norm for each loss function."""
    experiment = _load_experiment(spark, data_dir, tuning)
    fits = descend(
        experiment.train, [*experiment.clean_descents(), *experiment.noisy_descents()]
    )
    return build_label_noise_table(
        results(experiment.rows.filter("split = 'validation'"), fits, ["validation"])
    )


def trained_margin_activity(
    spark: SparkSession, data_dir: str, tuning: Tuning = UNTUNED
) -> DataFrame:
    """Train a model per loss and summarise the training rows beyond the margin, to show how few rows affect the fit."""
    experiment = _load_experiment(spark, data_dir, tuning)
    models = train(experiment.train, experiment.clean_descents())
    return activity_by_class(compute_margins(experiment.train, models), models)


def trained_gradient_sample(
    spark: SparkSession, data_dir: str, tuning: Tuning = UNTUNED
) -> DataFrame:
    """Train a model per loss and return the margins and gradient norms of 3000 random training rows for plotting."""
    experiment = _load_experiment(spark, data_dir, tuning)
    return experiment.gradient_sample(
        train(experiment.train, experiment.clean_descents())
    )
