"""Evaluation metrics and model selection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, isnan, row_number, when

from fitloom.functions.columns import column, create_local_dataframe


def accuracy(is_correct: Column, condition: Column | None = None) -> Column:
    """Return an aggregate expression for accuracy, optionally filtered by `condition`. Unlabeled rows are ignored."""
    return avg(
        (is_correct if condition is None else when(condition, is_correct)).cast(
            "double"
        )
    )


def compute_split_accuracies(
    scored_df: DataFrame, is_correct: Column, splits: Sequence[str]
) -> DataFrame:
    """Return one row per model, with a `<split>_accuracy` column for each split."""
    flagged_df = scored_df.withColumn("_correct", is_correct)
    return flagged_df.groupBy("model").agg(
        *(
            accuracy(column("_correct"), column("split") == split).alias(
                f"{split}_accuracy"
            )
            for split in splits
        )
    )


def mean_squared_error(prediction: Column, label: Column) -> Column:
    """Return an aggregate expression for the mean squared error."""
    error = prediction - label
    return avg(error * error)


def fill_missing_models(
    summary_df: DataFrame, models: Sequence, count_columns: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each model missing from a per-model summary, with 0 in `count_columns` and null elsewhere."""
    models_df = create_local_dataframe(
        summary_df.sparkSession, [(model.name,) for model in models], "model string"
    )
    joined_df = models_df.join(broadcast(summary_df), "model", "left")
    return joined_df.fillna(0, list(count_columns)) if count_columns else joined_df


def mark_best(results_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add `is_best` to a DataFrame with one row per model, true for the first row when sorted by `order_by`."""
    return results_df.withColumn(
        "is_best", row_number().over(Window.orderBy(*order_by)) == 1
    )


def select_by_lowest_error(
    errors: Mapping[float, float], tolerance: float = 1e-9
) -> float:
    """Return the smallest parameter whose error is within a relative tolerance of the minimum.

    Very small penalties give errors that differ only by floating-point noise, which must not affect the selection.
    """
    min_error = min(errors.values())
    return min(
        parameter
        for parameter, error in errors.items()
        if error <= min_error * (1 + tolerance)
    )


def select_by_highest_accuracy(accuracies: Mapping[float, float]) -> float:
    """Return the parameter with the highest accuracy, choosing the smallest on ties."""
    return max(sorted(accuracies), key=accuracies.get)


def validate_reloaded_models(
    scored_df: DataFrame, is_correct: Column, tolerance: float = 1e-9
) -> dict[str, float]:
    """Return each reloaded model's accuracy. Raise unless every `score` matches `trained_score` within tolerance."""
    scores_match = F.abs(col("score") - col("trained_score")) <= tolerance * (
        1 + F.abs("trained_score")
    )
    n_differing = count_if(~scores_match.eqNullSafe(True) | isnan("trained_score"))
    metrics = (
        scored_df.groupBy("model")
        .agg(accuracy(is_correct).alias("accuracy"), n_differing.alias("n_differing"))
        .collect()
    )
    if mismatches := {row.model: row.n_differing for row in metrics if row.n_differing}:
        raise ValueError(
            f"Reloaded models do not give their trained scores in so many rows: {mismatches}"
        )
    return {row.model: row.accuracy for row in metrics}
