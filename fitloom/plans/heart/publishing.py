"""Publish trained SVM classifiers in the kernel model registry format."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.columns import lookup
from fitloom.operators.blocks import repartition_across_cores
from fitloom.operators.evaluation import validate_reloaded_models
from fitloom.operators.kernels import kernel_score, with_kernel_scores
from fitloom.plans.heart.experiment import (
    FEATURES,
    LINEAR_SVM,
    POLYNOMIAL_SVMS,
    RBF_SVMS,
    HeartExperiment,
    is_correct,
)
from fitloom.sources.catalog import HEART_EXAMS
from fitloom.sources.models import load_kernel_registry, write_kernel_models
from fitloom.sources.sinks import resolve_output_folder
from fitloom.sources.tables import read_table

# The maximum relative reduction in a published model's objective still achievable by adding centres, and the
# kernel's unexplained variance ratio at which the search for additional centres starts.
MAX_CENTRE_GAP = 0.005
INITIAL_UNEXPLAINED_VARIANCE_RATIO = 0.005

PUBLISHED_CLASSIFIERS = [
    LINEAR_SVM,
    *POLYNOMIAL_SVMS,
    *(
        replace(
            svm,
            unexplained_share=min(
                svm.unexplained_share, INITIAL_UNEXPLAINED_VARIANCE_RATIO
            ),
            centre_gap=MAX_CENTRE_GAP,
        )
        for svm in RBF_SVMS.values()
    ),
]


def train_and_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the eight SVM classifiers and publish them with their scaler to `kernel_models`.

    Reloads the published models and validates that their test set scores match those of the in-memory models.
    Returns the stored rows with an added `test_accuracy` column.
    """
    output_path = resolve_output_folder(spark, output_dir, "heart-classifiers")
    experiment = HeartExperiment(read_table(spark, data_dir, HEART_EXAMS), holdout=True)
    trained_models = experiment.fit(PUBLISHED_CLASSIFIERS)
    write_kernel_models(
        spark,
        output_path,
        [replace(model, scaler=experiment.scaler) for model in trained_models],
    )

    registry = load_kernel_registry(spark, output_path, FEATURES)
    test_df = repartition_across_cores(experiment.raw.filter("split = 'test'"))
    scored_df = registry.apply(
        lambda stored_models: with_kernel_scores(test_df, FEATURES, stored_models)
    )
    model_index = lookup(
        "model",
        {model.name: index for index, model in enumerate(trained_models)},
        "int",
    )
    comparison_df = experiment.scaler.apply(scored_df).withColumn(
        "trained_score", kernel_score(trained_models, model_index, FEATURES)
    )
    accuracies = validate_reloaded_models(comparison_df, is_correct())
    return registry.stored.withColumn(
        "test_accuracy", lookup("model", accuracies, "double")
    )
