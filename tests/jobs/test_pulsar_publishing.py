"""Test published pulsar models against reference gradient descent on a design matrix built with NumPy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fitloom.functions.columns import create_local_dataframe
from fitloom.operators.evaluation import validate_reloaded_models
from fitloom.plans import pulsar
from fitloom.plans.pulsar.publishing import Run
from fitloom.sources.catalog import LINEAR_MODELS, PULSAR_FEATURES
from tests import brute_force, made_up
from tests.compare import assert_same_rows

FEATURES = list(PULSAR_FEATURES)
SETTINGS = ["model", "loss_name", "lam", "step_size", "n_steps"]


def fit_reference_models(data_dir, runs):
    candidates = brute_force.load(data_dir, "pulsar_train")
    medians = candidates[FEATURES].median().fillna(0)
    imputed = candidates[FEATURES].fillna(medians).to_numpy()
    labels = (candidates.target_class == 1).to_numpy(float)
    train = (
        brute_force.hash_ranks(candidates.candidate_id, "split") < len(imputed) * 3 // 4
    )
    means = imputed[train].mean(axis=0)
    scales = imputed[train].std(axis=0) + 1e-8
    design = brute_force.add_intercept((imputed - means) / scales)
    fits = []
    for _, loss, lam, step_size, steps in runs:
        penalty = np.array([0] + [lam] * 8)
        weights, _ = brute_force.run_gradient_descent(
            design[train], labels[train], loss, steps, step_size, penalty, False
        )
        correct = (2 * labels - 1) * (design @ weights) > 0
        fits.append((weights[0], weights[1:], means, scales, correct[~train].mean()))
    fitted = pd.DataFrame(
        fits, columns=["bias", "weights", "means", "scales", "validation_accuracy"]
    )
    models = pd.DataFrame(runs, columns=SETTINGS).join(fitted)
    models.insert(1, "dataset", "pulsar")
    return models, medians.rename_axis("feature").reset_index(name="median")


def test_default_runs_with_all_null_feature(spark, tmp_path):
    table = made_up.TABLES["pulsar_train"]
    null_feature_table = table.drop_columns("sd_dm").append_column(
        "sd_dm", pa.nulls(table.num_rows, pa.float64())
    )
    made_up.write_tables(tmp_path, {"pulsar_train": null_feature_table})
    runs = [
        ("hinge_default", "hinge", 0.001, 1e-3, 2000),
        ("hinge_custom", "hinge", 1.0, 5e-4, 1000),
        ("logistic_custom", "logistic", 10.0, 2e-3, 500),
    ]
    models, medians = fit_reference_models(tmp_path, runs)

    assert_same_rows(
        pulsar.train_and_publish(spark, str(tmp_path), f"{tmp_path}/out"), models
    )
    assert_same_rows(
        pd.read_parquet(tmp_path / "out/linear_models.parquet"),
        models[list(LINEAR_MODELS.columns)],
    )
    assert_same_rows(pd.read_parquet(tmp_path / "out/settings"), models[SETTINGS])
    assert_same_rows(pd.read_parquet(tmp_path / "out/medians"), medians)


@pytest.mark.parametrize(
    "text",
    [
        "a,huber,1,1,1",
        "a,hinge,-1,1,1",
        "a,hinge,1,0,1",
        "a,hinge,nan,1,1",
        "a,hinge,1",
    ],
)
def test_rejects_invalid_run_config(text):
    with pytest.raises(ValueError):
        Run.parse(text)


def test_rejects_duplicate_run_names(spark, odd_dir):
    with pytest.raises(ValueError, match="name of its own"):
        pulsar.train_and_publish(
            spark,
            odd_dir,
            runs=[Run.parse("a,hinge,1,1,1"), Run.parse("a,logistic,1,1,1")],
        )


@pytest.mark.parametrize(
    "scores", [(1.001, 1.0), (None, 1.0), (float("nan"), 1.0), (1.0, float("nan"))]
)
def test_reloaded_model_score_mismatch_raises(spark, scores):
    scored_df = create_local_dataframe(
        spark,
        [("a", 2.0, 2.0), ("b", *scores)],
        "model string, score double, trained_score double",
    )
    with pytest.raises(ValueError, match="{'b': 1}"):
        validate_reloaded_models(scored_df, col("score") > 0)
