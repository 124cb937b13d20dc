"""Training jobs for heart disease classifiers. All use C = 1, with weights and centres in standardised units."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fitloom.functions.columns import create_local_dataframe, lookup
from fitloom.functions.scores import positive_class
from fitloom.operators import diagnostics, surfaces
from fitloom.operators.evaluation import accuracy
from fitloom.operators.linear import with_scores
from fitloom.operators.svm import Classifier
from fitloom.plans.heart.experiment import (
    FEATURES,
    LABEL,
    LINEAR_SVM,
    LOGISTIC,
    POLYNOMIAL_SVMS,
    RBF_SVMS,
    HeartExperiment,
    score_far_point,
    is_correct,
)
from fitloom.plans.heart.stored import kernel_scores
from fitloom.sources.catalog import HEART_EXAMS
from fitloom.sources.models import write_kernel_models
from fitloom.sources.sinks import resolve_output_folder
from fitloom.sources.tables import read_table
from fitloom.storage import save


def _load_experiment(
    spark: SparkSession, data_dir: str, holdout: bool
) -> HeartExperiment:
    return HeartExperiment(read_table(spark, data_dir, HEART_EXAMS), holdout)


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train regularised logistic regression to convergence on all valid exams and return its weights."""
    return (
        _load_experiment(spark, data_dir, holdout=False)
        .solve(LOGISTIC)
        .model.as_linear()
        .to_frame(spark)
    )


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a soft-margin linear SVM on all valid exams and return its weights, objective and accuracy as one row."""
    experiment = _load_experiment(spark, data_dir, holdout=False)
    solution = experiment.solve(LINEAR_SVM)
    model = solution.model.as_linear()
    return with_scores(experiment.train, [model]).agg(
        count("*").alias("n_rows"),
        *(lit(model.weight(feature)).alias(f"w_{feature}") for feature in FEATURES),
        lit(model.bias).alias("bias"),
        lit(solution.objective).alias("objective"),
        accuracy(is_correct()).alias("accuracy"),
    )


def support_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag the exams on or inside the linear SVM's margin and write `support_vector_count`."""
    experiment = _load_experiment(spark, data_dir, holdout=False)
    flagged_df = experiment.support_flags(experiment.solve(LINEAR_SVM).model)
    output_path = resolve_output_folder(spark, output_dir, "support-vectors")
    diagnostics.count_support_vectors(flagged_df).write.parquet(
        f"{output_path}/support_vector_count"
    )
    return flagged_df.select("exam_id", LABEL, "margin", "is_support")


def _classify(
    spark: SparkSession,
    data_dir: str,
    classifiers: Sequence[Classifier],
    kernel_param: str,
    data_type: str,
) -> DataFrame:
    """Train the classifiers, then score and classify each valid exam, identifying models by `kernel_param` value."""
    experiment = _load_experiment(spark, data_dir, holdout=True)
    param_by_model = {
        classifier.name: getattr(classifier.kernel, kernel_param)
        for classifier in classifiers
    }
    return experiment.score(experiment.fit(classifiers)).select(
        lookup("model", param_by_model, data_type).alias(kernel_param),
        *("exam_id", "split", LABEL, "score"),
        positive_class(col("score")).alias("predicted"),
    )


def polynomial_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the training and test exams with polynomial kernels of degree 2, 3 and 5."""
    return _classify(spark, data_dir, POLYNOMIAL_SVMS, "degree", "int")


def rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the training and test exams with RBF kernels at four gamma values, from smooth to overfitted."""
    return _classify(spark, data_dir, list(RBF_SVMS.values()), "gamma", "double")


def rbf_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an RBF SVM with gamma 1 and return its centres, coefficients and score at `FAR_POINT`."""
    model, objective = _load_experiment(spark, data_dir, holdout=False).solve(
        RBF_SVMS[1.0]
    )
    model_stats = model.bias, objective, *score_far_point(model)
    centres = enumerate(
        zip(model.centres.tolist(), model.coefficients.tolist()), start=1
    )
    return create_local_dataframe(
        spark,
        [
            (index, *centre, coefficient, *model_stats)
            for index, (centre, coefficient) in centres
        ],
        "center_no int, u double, v double, coef double, "
        "bias double, objective double, far_score double, far_gap double",
    )


def train_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an RBF SVM, save it with its scaler to `kernel_models`, and write `scores` from the reloaded model."""
    experiment = _load_experiment(spark, data_dir, holdout=False)
    output_path = resolve_output_folder(spark, output_dir, "rbf-classifier")
    write_kernel_models(
        spark,
        output_path,
        [replace(experiment.solve(RBF_SVMS[1.0]).model, scaler=experiment.scaler)],
    )
    return save(
        kernel_scores(spark, data_dir, model_dir=output_path), f"{output_path}/scores"
    )


def boundary_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score one grid with the linear SVM and logistic regression to show where their predictions differ."""
    experiment = _load_experiment(spark, data_dir, holdout=True)
    svm, logistic = (
        model.as_linear() for model in experiment.fit([LINEAR_SVM, LOGISTIC])
    )
    return surfaces.compare_boundaries(
        spark, {"svm_score": svm, "logistic_score": logistic}, experiment.train_ranges()
    )


def trained_surfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all nine classifiers and return their decision regions and margins for comparison across kernels."""
    experiment = _load_experiment(spark, data_dir, holdout=True)
    return surfaces.decision_surfaces(
        spark, experiment.fit_all(), experiment.train_ranges()
    )
