"""Sigmoid classifiers trained on the base features of all labelled passengers."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from fitloom.functions.scores import sigmoid
from fitloom.operators import descent
from fitloom.operators.descent import (
    CROSS_ENTROPY,
    SQUARED_ERROR,
    UNTUNED,
    Progress,
    SmoothLoss,
    Tuning,
)
from fitloom.operators.linear import with_scores
from fitloom.operators.preprocessing import Preprocessor
from fitloom.operators.scaling import Scaler
from fitloom.plans.passengers.design import LABEL, ROLES, build_sigmoid_descent
from fitloom.plans.passengers.feed import read_deduplicated_records
from fitloom.sources.catalog import PASSENGERS
from fitloom.sources.models import (
    load_linear_registry,
    read_preprocessor,
    write_linear_models,
    write_preprocessor,
)
from fitloom.sources.sinks import resolve_output_folder
from fitloom.sources.tables import read_table
from fitloom.storage import save


def _train(
    spark: SparkSession,
    data_dir: str,
    losses: Sequence[SmoothLoss],
    tuning: Tuning,
    record_losses: bool = False,
) -> tuple[Preprocessor, Scaler, list[Progress]]:
    passengers_df = read_table(spark, data_dir, PASSENGERS)
    preprocessor = Preprocessor.fit(passengers_df, ROLES)
    labelled_df = preprocessor.apply(passengers_df.filter(isnotnull(LABEL)))
    features = preprocessor.features
    scaler = Scaler.fit(labelled_df, features)
    configs = [
        build_sigmoid_descent(
            loss.name, features, tuning, loss, record_losses=record_losses
        )
        for loss in losses
    ]
    return preprocessor, scaler, descent.descend(scaler.apply(labelled_df), configs)


def _fit_weights(
    spark: SparkSession, data_dir: str, loss: SmoothLoss, tuning: Tuning
) -> DataFrame:
    preprocessor, _, (result,) = _train(spark, data_dir, [loss], tuning)
    return result.model.to_frame(spark, preprocessor.indicator_names)


def cross_entropy_fit(
    spark: SparkSession, data_dir: str, tuning: Tuning = UNTUNED
) -> DataFrame:
    """Return logistic regression weights after gradient descent on cross-entropy (1000 steps by default)."""
    return _fit_weights(spark, data_dir, CROSS_ENTROPY, tuning)


def squared_error_fit(
    spark: SparkSession, data_dir: str, tuning: Tuning = UNTUNED
) -> DataFrame:
    """Return sigmoid classifier weights after gradient descent on squared error (1000 steps by default)."""
    return _fit_weights(spark, data_dir, SQUARED_ERROR, tuning)


def loss_curves(
    spark: SparkSession, data_dir: str, tuning: Tuning = UNTUNED
) -> DataFrame:
    """Return the loss after each step for the cross-entropy and squared error models, to check convergence."""
    _, _, results = _train(
        spark, data_dir, [CROSS_ENTROPY, SQUARED_ERROR], tuning, record_losses=True
    )
    return descent.loss_curves(spark, results, after_update=True)


def save_classifier(
    spark: SparkSession, data_dir: str, model_dir: str, tuning: Tuning = UNTUNED
) -> None:
    """Train the logistic classifier and save it with its imputation values, categories and scaler."""
    preprocessor, scaler, (result,) = _train(spark, data_dir, [CROSS_ENTROPY], tuning)
    write_linear_models(
        spark, model_dir, PASSENGERS.name, [replace(result.model, scaler=scaler)]
    )
    write_preprocessor(spark, model_dir, preprocessor)


def predict(records_df: DataFrame, model_dir: str) -> DataFrame:
    """Add `probability` and `predicted` to raw records, using only the artifacts written by `save_classifier`."""
    spark = records_df.sparkSession
    preprocessor = read_preprocessor(spark, model_dir, ROLES)
    if preprocessor is None:
        raise FileNotFoundError(f"No classifier has been saved in {model_dir}.")
    model = load_linear_registry(
        spark, model_dir, PASSENGERS.name, preprocessor.features
    ).named(CROSS_ENTROPY.name)
    scored_df = with_scores(preprocessor.apply(records_df), [model]).withColumn(
        "probability", sigmoid(col("score"))
    )
    return scored_df.withColumn("predicted", col("probability") >= 0.5)


def train_and_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tuning: Tuning = UNTUNED,
) -> DataFrame:
    """Train a classifier, save it to `model`, then reload it and write `predictions` for every feed record."""
    output_path = resolve_output_folder(spark, output_dir, "passenger-classifier")
    save_classifier(spark, data_dir, f"{output_path}/model", tuning)
    predictions_df = predict(
        read_deduplicated_records(spark, data_dir, "passengerid", *ROLES.columns),
        f"{output_path}/model",
    )
    return save(
        predictions_df.select("record_id", "passengerid", "probability", "predicted"),
        f"{output_path}/predictions",
    )
