"""Cross-validation for classifiers trained by gradient descent."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fitloom.operators import sampling
from fitloom.operators.descent import Descent, Progress, descend
from fitloom.operators.evaluation import accuracy
from fitloom.operators.linear import with_group_scores


def cross_validate(
    df: DataFrame,
    id_col: str,
    configs: Sequence[Descent],
    is_correct: Column,
    n_folds: int = 5,
) -> dict[str, float]:
    """Return mean validation accuracy by model name; `is_correct` checks a row's prediction from its `score`.

    All configurations and folds are fitted in the same passes over the data, without copying any fold.
    """
    return cross_validate_and_train(df, id_col, configs, is_correct, (), n_folds)[0]


def cross_validate_and_train(
    df: DataFrame,
    id_col: str,
    configs: Sequence[Descent],
    is_correct: Column,
    full_data_configs: Sequence[Descent],
    n_folds: int = 5,
) -> tuple[dict[str, float], list[Progress]]:
    """Return the `cross_validate` accuracies and the results of fitting `full_data_configs` in the same passes."""
    kfold_split = sampling.build_kfold_split(df, id_col, n_folds)
    if not kfold_split.sizes[0]:
        raise ValueError(f"Cross-validation needs at least {n_folds} training rows.")
    folds_df = kfold_split.assign(df, "_fold")

    fold_configs = [
        replace(config, where=f"({config.where}) AND _fold <> {fold}")
        for fold in range(n_folds)
        for config in configs
    ]
    results = descend(
        folds_df,
        [*fold_configs, *full_data_configs],
        n_rows=sum(kfold_split.sizes.values()),
    )
    models = [progress.model for progress in results[: len(fold_configs)]]
    validation_df = with_group_scores(
        folds_df, list(batched(models, len(configs))), col("_fold")
    )
    # Folds are the same size, so pooled accuracy equals the mean across folds, and equal counts give exact ties.
    return (
        dict(validation_df.groupBy("model").agg(accuracy(is_correct)).collect()),
        results[len(fold_configs) :],
    )
