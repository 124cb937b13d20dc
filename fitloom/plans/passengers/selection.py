"""L2 penalty selection for the full passenger model, and interpretation of the tuned model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, desc, explode, when

from fitloom.functions.columns import create_local_dataframe, lookup
from fitloom.functions.scores import threshold_class
from fitloom.operators import surfaces
from fitloom.operators.descent import UNTUNED, Descent, Progress, Tuning, train
from fitloom.operators.evaluation import (
    select_by_highest_accuracy,
    mark_best,
    compute_split_accuracies,
)
from fitloom.operators.linear import LinearModel, rank_weights, with_scores
from fitloom.operators.profiling import class_points
from fitloom.operators.validation import cross_validate, cross_validate_and_train
from fitloom.plans.passengers.design import (
    LABEL,
    SPLITS,
    STEPS,
    ZERO_SPEND,
    PassengerDesignMatrix,
    build_sigmoid_descent,
)
from fitloom.sources.catalog import PASSENGERS
from fitloom.sources.tables import read_table

# Candidate L2 penalties, and the number of gradient descent steps per cross-validation fit.
PENALTIES = (0.0, 1e-4, 1e-3, 0.01, 0.1, 1.0)
CV_STEPS = 500
# Number of weights reported for the tuned model, and the two features used to plot its decision boundary.
TOP_WEIGHTS = 3
BOUNDARY_AXES = ("cryosleep", ZERO_SPEND)


def build_all_features_descent(
    design: PassengerDesignMatrix, lam: float, steps: int = STEPS
) -> Descent:
    """Build the training configuration for a logistic model on all features with L2 penalty `lam`."""
    return build_sigmoid_descent(
        f"full_{lam}", design.full, design.tuning, steps=steps, lam=lam
    )


def _is_correct() -> Column:
    return threshold_class(col("score")) == col(LABEL).cast("int")


def accuracies(
    design: PassengerDesignMatrix,
    descents: Sequence[Descent],
    models: Sequence[LinearModel],
) -> DataFrame:
    """Return each trained model's penalty, feature count and accuracy on every split."""
    return compute_split_accuracies(
        with_scores(design.rows, models), _is_correct(), SPLITS
    ).select(
        "model",
        lookup(
            "model", {descent.name: descent.lam for descent in descents}, "double"
        ).alias("lam"),
        lookup(
            "model",
            {descent.name: len(descent.features) for descent in descents},
            "int",
        ).alias("n_features"),
        *(f"{split}_accuracy" for split in SPLITS),
    )


def _compute_sweep_accuracies(design: PassengerDesignMatrix) -> DataFrame:
    descents = [build_all_features_descent(design, lam) for lam in PENALTIES]
    return accuracies(design, descents, train(design.split("train"), descents))


def _mark_best_by_validation(sweep_df: DataFrame) -> DataFrame:
    return mark_best(sweep_df, desc("validation_accuracy"), "lam")


def sweep_table(sweep_df: DataFrame) -> DataFrame:
    """Build the penalty sweep report from `accuracies` output, flagging the best model by validation accuracy."""
    return _mark_best_by_validation(sweep_df).select(
        "lam", "train_accuracy", "validation_accuracy", "is_best"
    )


def _build_cv_descents(design: PassengerDesignMatrix) -> list[Descent]:
    return [build_all_features_descent(design, lam, CV_STEPS) for lam in PENALTIES]


def compute_cv_accuracies(design: PassengerDesignMatrix) -> dict[float, float]:
    """Compute five-fold cross-validation accuracy on the training split for each penalty."""
    descents = _build_cv_descents(design)
    accuracy_by_model = cross_validate(
        design.split("train"), "passengerid", descents, _is_correct()
    )
    return {descent.lam: accuracy_by_model[descent.name] for descent in descents}


def compute_cv_accuracies_and_fits(
    design: PassengerDesignMatrix, extra_descents: Sequence[Descent]
) -> tuple[dict[float, float], list[Progress]]:
    """Cross-validate as in `compute_cv_accuracies` and also fit `extra_descents` on the full training split.

    The extra fits share input rows, data passes and speculative estimates with the cross-validation folds.
    """
    descents = _build_cv_descents(design)
    accuracy_by_model, fits = cross_validate_and_train(
        design.split("train"), "passengerid", descents, _is_correct(), extra_descents
    )
    return {descent.lam: accuracy_by_model[descent.name] for descent in descents}, fits


def build_cv_table(
    spark: SparkSession, accuracy_by_penalty: dict[float, float]
) -> DataFrame:
    """Convert `compute_cv_accuracies` output to a DataFrame, flagging the best penalty."""
    rows = [
        (lam, accuracy, lam == select_by_highest_accuracy(accuracy_by_penalty))
        for lam, accuracy in accuracy_by_penalty.items()
    ]
    return create_local_dataframe(
        spark, rows, "lam double, cv_accuracy double, is_best boolean"
    )


def build_comparison_table(sweep_df: DataFrame, cv_penalty: float) -> DataFrame:
    """Compare test accuracy for the penalties selected by cross-validation and by the validation split."""
    selection_methods = array(
        when(col("lam") == cv_penalty, "cv"), when(col("is_best"), "single_split")
    )
    chosen_by = explode(array_compact(selection_methods)).alias("chosen_by")
    return _mark_best_by_validation(sweep_df).select(chosen_by, "lam", "test_accuracy")


def build_top_weight_table(
    design: PassengerDesignMatrix, model: LinearModel
) -> DataFrame:
    """Return the model's largest weights with their feature display names."""
    ranked_weights = rank_weights(
        {design.names[feature]: model.weight(feature) for feature in model.features}
    )
    return create_local_dataframe(
        design.spark,
        ranked_weights[:TOP_WEIGHTS],
        "place int, feature string, weight double",
    )


def build_boundary_point_table(design: PassengerDesignMatrix) -> DataFrame:
    """Count test passengers by class at each (x, y) point of the decision boundary plot."""
    points_df = class_points(
        design.split("test"),
        BOUNDARY_AXES,
        LABEL,
        {"n_other": False, "n_transported": True},
    )
    return points_df.withColumnsRenamed(dict(zip(BOUNDARY_AXES, "xy")))


def _load_design_matrix(
    spark: SparkSession, data_dir: str, tuning: Tuning = UNTUNED
) -> PassengerDesignMatrix:
    return PassengerDesignMatrix(read_table(spark, data_dir, PASSENGERS), tuning)


def _select_penalty_and_refit(
    design: PassengerDesignMatrix,
) -> tuple[float, list[Descent], list[LinearModel]]:
    """Return the cross-validated penalty, plus each penalty's configuration and model fit on the full training split.

    The six refits share data passes and speculative estimates with the cross-validation folds, so together they
    cost less than a single refit afterwards.
    """
    refit_descents = [build_all_features_descent(design, lam) for lam in PENALTIES]
    accuracy_by_penalty, fits = compute_cv_accuracies_and_fits(design, refit_descents)
    return (
        select_by_highest_accuracy(accuracy_by_penalty),
        refit_descents,
        [fit.model for fit in fits],
    )


def _fit_tuned_model(design: PassengerDesignMatrix) -> LinearModel:
    cv_penalty, _, models = _select_penalty_and_refit(design)
    return models[PENALTIES.index(cv_penalty)]


def l2_sweep(spark: SparkSession, data_dir: str, tuning: Tuning = UNTUNED) -> DataFrame:
    """Compare six L2 penalties by training and validation accuracy."""
    return sweep_table(
        _compute_sweep_accuracies(_load_design_matrix(spark, data_dir, tuning))
    )


def logistic_cv(
    spark: SparkSession, data_dir: str, tuning: Tuning = UNTUNED
) -> DataFrame:
    """Compare six L2 penalties by five-fold cross-validation; all 30 fits share the same passes over the data."""
    return build_cv_table(
        spark, compute_cv_accuracies(_load_design_matrix(spark, data_dir, tuning))
    )


def selection_comparison(
    spark: SparkSession, data_dir: str, tuning: Tuning = UNTUNED
) -> DataFrame:
    """Evaluate on the test split whether cross-validation selects a better penalty than a single validation split."""
    design = _load_design_matrix(spark, data_dir, tuning)
    cv_penalty, descents, models = _select_penalty_and_refit(design)
    return build_comparison_table(accuracies(design, descents, models), cv_penalty)


def top_weights(
    spark: SparkSession, data_dir: str, tuning: Tuning = UNTUNED
) -> DataFrame:
    """Return the three most influential features of the model trained with the cross-validated penalty."""
    design = _load_design_matrix(spark, data_dir, tuning)
    return build_top_weight_table(design, _fit_tuned_model(design))


def boundary_line(
    spark: SparkSession, data_dir: str, tuning: Tuning = UNTUNED
) -> DataFrame:
    """Return the tuned model's decision boundary, where x is standardised `cryosleep` and y is the zero-spend flag."""
    design = _load_design_matrix(spark, data_dir, tuning)
    return surfaces.boundary_line(
        design.split("test"), _fit_tuned_model(design), *BOUNDARY_AXES
    )


def boundary_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test passengers by class on the same axes as `boundary_line`, to show how it separates the classes."""
    return build_boundary_point_table(_load_design_matrix(spark, data_dir))
