"""Scoring and diagnostics for the stored pulsar models. Each model applies its own scaling and mean imputation."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number

from fitloom.functions import losses
from fitloom.functions.columns import signed_label
from fitloom.functions.scores import sigmoid, sign_class, threshold_class
from fitloom.operators import diagnostics
from fitloom.operators.diagnostics import Objective
from fitloom.operators.evaluation import accuracy, fill_missing_models
from fitloom.operators.linear import LinearModel, with_scores
from fitloom.plans.pulsar.experiment import (
    FEATURES,
    LABEL,
    PENALTY,
    activity_by_class,
    build_gradient_norm_table,
    is_correct,
    compute_margins,
    weight_norm,
)
from fitloom.sources.catalog import PULSAR_TEST, PULSAR_TRAIN
from fitloom.sources.models import ModelRegistry, load_linear_registry
from fitloom.sources.tables import read_table

DATASET = "pulsar"
IS_LABELLED = f"{LABEL} IN (0, 1)"
OBJECTIVES = {
    "cross_entropy": Objective(losses.cross_entropy, average=True),
    "squared_error": Objective(losses.squared_error, average=True),
    "hinge": Objective(losses.hinge, average=False, lam=PENALTY),
    "logistic": Objective(losses.logistic, average=False, lam=PENALTY),
}


def load_stored_models(
    spark: SparkSession, data_dir: str
) -> ModelRegistry[LinearModel]:
    """Load the registry of stored pulsar models."""
    return load_linear_registry(spark, data_dir, DATASET, FEATURES)


def _build_diagnostic_report(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, list[LinearModel]], DataFrame],
) -> DataFrame:
    """Apply `report_fn` to the margins of all stored models on the labelled rows of the train file."""
    labelled_df = read_table(
        spark, data_dir, PULSAR_TRAIN, where=IS_LABELLED
    ).withColumn("y", signed_label(LABEL))
    return load_stored_models(spark, data_dir).apply(
        lambda models: report_fn(compute_margins(labelled_df, models), models)
    )


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score, probability, threshold class, sign class and margin per test candidate and stored model."""
    test_df = read_table(spark, data_dir, PULSAR_TEST)
    score = col("score")

    def classify(models: list[LinearModel]) -> DataFrame:
        return diagnostics.with_margins(with_scores(test_df, models), LABEL).select(
            *("model", "candidate_id", "score"),
            sigmoid(score).alias("probability"),
            threshold_class(score).alias("threshold_class"),
            sign_class(score).alias("sign_class"),
            expr(f"IF({IS_LABELLED}, margin, NULL) AS margin"),
        )

    return load_stored_models(spark, data_dir).apply(classify)


def stored_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored models by test accuracy.

    Unlike `labelled_accuracy`, `accuracy` treats missing labels as negative, favouring models that predict negative.
    """
    test_df = read_table(spark, data_dir, PULSAR_TEST).withColumn(
        "y", signed_label(LABEL)
    )
    correct = is_correct()
    metrics = accuracy(correct).alias("accuracy"), accuracy(
        correct, expr(IS_LABELLED)
    ).alias("labelled_accuracy")

    def evaluate(models: list[LinearModel]) -> DataFrame:
        accuracy_df = with_scores(test_df, models).groupBy("model").agg(*metrics)
        return fill_missing_models(accuracy_df, models).select("*", weight_norm(models))

    rank = row_number().over(Window.orderBy(desc("accuracy"), "model"))
    return load_stored_models(spark, data_dir).apply(evaluate).withColumn("place", rank)


def loss_and_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four training losses and their gradients for each stored model, to show how far it is from an optimum."""
    report_fn = partial(
        diagnostics.loss_and_gradient,
        features=FEATURES,
        label=LABEL,
        objectives=OBJECTIVES,
    )
    return _build_diagnostic_report(spark, data_dir, report_fn)


def margin_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows outside each stored model's margin, where the hinge gradient is zero."""
    return _build_diagnostic_report(spark, data_dir, activity_by_class)


def gradient_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hinge and logistic gradient norms per training row and stored model."""
    return _build_diagnostic_report(
        spark, data_dir, lambda margins_df, _: build_gradient_norm_table(margins_df)
    )


def vanishing_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows with a zero or near-zero logistic gradient for each stored model."""
    return _build_diagnostic_report(
        spark,
        data_dir,
        lambda margins_df, models: diagnostics.vanishing_gradients(
            build_gradient_norm_table(margins_df), models
        ),
    )
