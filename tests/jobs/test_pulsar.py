"""Test pulsar models against reference gradient descent, and the error bounds of approximate quantiles."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from fitloom.plans import pulsar
from fitloom.plans.pulsar import sql
from fitloom.sources.catalog import PULSAR_FEATURES, PULSAR_HEADERS
from fitloom.sources.models import TrainingCheckpoint
from fitloom.sources.sinks import VersionedTable
from tests import brute_force
from tests.compare import assert_same_rows, run_sql, to_pandas

FEATURES = list(PULSAR_FEATURES)
LOSSES = ("hinge", "logistic")
SPLITS = ("train", "validation", "test")
PENALTIES = [1e-4, 1e-3, 0.01, 0.1, 1.0, 10.0]


def descend(design, labels, loss, lam=1e-3):
    penalty = np.array([0] + [lam] * 8)
    return brute_force.run_gradient_descent(
        design, labels, loss, 2000, min(1e-3, 1 / len(design)), penalty, average=False
    )


class PulsarReference:
    """Reference models fitted on splits of the SQL-defined design matrix."""

    def __init__(self, data_dir):
        self.rows = run_sql(data_dir, sql.DESIGN_MATRIX).to_pandas()
        self.design = brute_force.add_intercept(self.rows[FEATURES].to_numpy())
        self.train = self.rows.split == "train"
        self.fit = cache(self._fit)

    def _fit(self, loss, noisy=False, lam=1e-3, splits=("train",)):
        fit_mask = self.rows.split.isin(splits)
        flip_mask = noisy & (
            brute_force.hash_ids(self.rows.candidate_id, "noise", 0) < "0ccccccd"
        )
        return descend(
            self.design[fit_mask],
            ((self.rows.y > 0) ^ flip_mask)[fit_mask].to_numpy(float),
            loss,
            lam,
        )[0]

    def results(self, weights):
        correct = self.rows.y * (self.design @ weights) > 0
        accuracies = {
            f"{name}_accuracy": correct[self.rows.split == name].mean()
            for name in SPLITS
        }
        return {**accuracies, "weight_norm": np.sqrt(weights[1:] @ weights[1:])}

    def sweep(self):
        table = pd.DataFrame(
            {"lam": lam, **self.results(self.fit("logistic", lam=lam))}
            for lam in PENALTIES
        )
        return table.assign(
            is_best=table.index == table.validation_accuracy.idxmax()
        ).drop(columns="test_accuracy")

    def refit(self):
        lam = self.sweep().query("is_best").lam.item()
        return lam, self.fit("logistic", lam=lam, splits=("train", "validation"))

    def noise(self):
        rows = [{"loss_name": loss} for loss in LOSSES]
        for row in rows:
            for metric, result_key in (
                ("accuracy", "validation_accuracy"),
                ("norm", "weight_norm"),
            ):
                clean, noisy = (
                    self.results(self.fit(row["loss_name"], noisy))[result_key]
                    for noisy in (False, True)
                )
                row |= {
                    f"clean_{metric}": clean,
                    f"noisy_{metric}": noisy,
                    f"{metric}_change": noisy - clean,
                }
        return pd.DataFrame(rows)

    def train_margins(self):
        return pd.concat(
            self.rows.assign(
                model=loss, margin=self.rows.y * (self.design @ self.fit(loss))
            )[self.train]
            for loss in LOSSES
        )

    def activity(self):
        margins = self.train_margins().eval("inactive = margin >= 1")
        by_class = margins.assign(
            label_group=np.where(margins.y > 0, "pulsar", "other")
        )
        groups = pd.concat([by_class, margins.assign(label_group="all")]).groupby(
            ["model", "label_group"]
        )
        return groups.inactive.agg(n_rows="size", n_inactive="sum").reset_index()

    def gradient_norms(self):
        margins = self.train_margins()
        feature_norms = np.sqrt((margins[FEATURES] ** 2).sum(axis=1))
        return margins[["model", "candidate_id", "margin"]].assign(
            x_norm=feature_norms,
            hinge_norm=feature_norms * (margins.margin < 1),
            logistic_norm=feature_norms * brute_force.sigmoid(-margins.margin),
        )


@pytest.fixture(scope="module")
def dense(odd_dir):
    return PulsarReference(odd_dir)


@pytest.fixture(scope="module")
def whole_file(odd_dir):
    """Return the weights and objective values for each loss, fitted on the full training file."""
    train = brute_force.load(odd_dir, "pulsar_train")
    imputed = train[FEATURES].fillna(train[FEATURES].median()).to_numpy()
    design = brute_force.add_intercept(brute_force.standardize(imputed, imputed, 1e-8))
    return {
        loss: descend(design, (train.target_class == 1).to_numpy(float), loss)
        for loss in LOSSES
    }


@pytest.mark.parametrize(
    ("job", "loss"), [(pulsar.hinge_fit, "hinge"), (pulsar.logistic_fit, "logistic")]
)
def test_fit(spark, odd_dir, whole_file, job, loss):
    assert_same_rows(
        job(spark, odd_dir),
        pd.DataFrame({"term": ["bias", *FEATURES], "weight": whole_file[loss][0]}),
    )


def test_training_resumes_from_checkpoint(
    spark, odd_dir, whole_file, tmp_path, monkeypatch
):
    saved_steps = []
    original_save = TrainingCheckpoint.save

    def save_and_interrupt_once(checkpoint, progress):
        original_save(checkpoint, progress)
        saved_steps.append(sum(state.visited for state in progress))
        if len(saved_steps) == 6:
            raise KeyboardInterrupt

    monkeypatch.setattr(TrainingCheckpoint, "save", save_and_interrupt_once)
    with pytest.raises(KeyboardInterrupt):
        pulsar.resumable_loss_curves(spark, odd_dir, str(tmp_path))
    resumed_df = pulsar.resumable_loss_curves(spark, odd_dir, str(tmp_path))
    rerun_df = pulsar.resumable_loss_curves(spark, odd_dir, str(tmp_path))

    assert saved_steps == sorted(set(saved_steps))
    expected_curves = pd.concat(
        pd.DataFrame(
            {"loss_name": loss, "step": range(1, 2001), "loss": objectives[:-1]}
        )
        for loss, (_, objectives) in whole_file.items()
    )
    assert_same_rows(resumed_df, expected_curves)
    assert_same_rows(rerun_df, expected_curves)
    expected_weights = pd.concat(
        pd.DataFrame(
            {"term": ["bias", *FEATURES], "weight": final_weights, "loss_name": loss}
        )
        for loss, (final_weights, _) in whole_file.items()
    )
    assert_same_rows(
        VersionedTable(spark, str(tmp_path / "weights")).latest(), expected_weights
    )


def test_l2_sweep(spark, odd_dir, dense):
    assert_same_rows(pulsar.l2_sweep(spark, odd_dir), dense.sweep())


def test_refit_predictions(spark, odd_dir, dense):
    lam, weights = dense.refit()
    scores = dense.design @ weights
    expected = dense.rows[["candidate_id"]].assign(
        lam=lam, score=scores, predicted=np.sign(scores)
    )
    assert_same_rows(
        pulsar.refit_predictions(spark, odd_dir), expected[dense.rows.split == "test"]
    )


def test_noise_robustness(spark, odd_dir, dense):
    assert_same_rows(pulsar.noise_robustness(spark, odd_dir), dense.noise())


def test_trained_margin_activity(spark, odd_dir, dense):
    assert_same_rows(pulsar.trained_margin_activity(spark, odd_dir), dense.activity())


def test_trained_gradient_sample_includes_all_rows_of_small_train_split(
    spark, odd_dir, dense
):
    assert_same_rows(
        pulsar.trained_gradient_sample(spark, odd_dir), dense.gradient_norms()
    )


def test_study_from_csv_files_with_long_headers(spark, odd_dir, dense, tmp_path):
    for name in ("pulsar_train", "pulsar_test"):
        brute_force.load(odd_dir, name).rename(columns=PULSAR_HEADERS).to_csv(
            tmp_path / f"{name}.csv", index=False
        )

    summary_df = pulsar.margin_study(spark, str(tmp_path), str(tmp_path / "out"))

    models = [
        (loss + "_noisy" * noisy, 1e-3, dense.fit(loss, noisy))
        for loss in LOSSES
        for noisy in (False, True)
    ]
    models.append(("logistic_best", *dense.refit()))
    expected = pd.DataFrame(
        {"model": name, "lam": lam, **dense.results(fit)} for name, lam, fit in models
    )
    assert_same_rows(summary_df, expected)

    reports = {
        path.name: pd.read_parquet(path) for path in (tmp_path / "out").iterdir()
    }
    expected_reports = {
        "model_summary": expected,
        "penalty_sweep": dense.sweep(),
        "noise_comparison": dense.noise(),
        "margin_activity": dense.activity(),
        "gradient_sample": dense.gradient_norms(),
        "summary_statistics": run_sql(odd_dir, sql.COMBINED_PROFILE),
        "class_balance": run_sql(odd_dir, sql.CLASS_BALANCE),
        "class_densities": run_sql(odd_dir, sql.CLASS_DENSITIES),
    }
    for name, table in expected_reports.items():
        assert_same_rows(reports[name], table)
    assert reports["loss_curves"].groupby(
        "loss_name"
    ).size().to_dict() == dict.fromkeys(LOSSES, 2000)
    vanishing_counts = (
        dense.gradient_norms()
        .eval("tiny = logistic_norm < 1e-6")
        .groupby("model")
        .tiny.sum()
    )
    assert (
        reports["vanishing_gradients"].set_index("model").n_tiny.to_dict()
        == vanishing_counts.to_dict()
    )


def test_approx_quartiles_are_within_rank_error(spark, odd_dir):
    combined = pd.concat(
        brute_force.load(odd_dir, name) for name in ("pulsar_train", "pulsar_test")
    )
    rows = pulsar.approx_quartiles(spark, odd_dir).collect()
    assert sorted(row.feature for row in rows) == sorted(FEATURES)
    for row in rows:
        values = combined[row.feature].dropna()
        rank_error = 0.001 * len(values) + 1
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for p, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            assert (
                (values < estimate).sum() - rank_error
                <= p * len(values)
                <= (values <= estimate).sum() + rank_error
            )


def test_approx_median_imputation_fills_only_missing_values(spark, odd_dir):
    source = (
        brute_force.load(odd_dir, "pulsar_train")
        .set_index("candidate_id")
        .sort_index()[FEATURES]
    )
    imputed = (
        to_pandas(pulsar.approx_median_imputation(spark, odd_dir))
        .set_index("candidate_id")
        .sort_index()
    )
    assert list(imputed.n_gaps) == list(source.isna().sum(axis=1))
    for name, values in source.items():
        (estimate,) = imputed[name][values.isna()].unique()
        assert imputed[name].equals(values.fillna(estimate))
        assert (
            max((values < estimate).sum(), (values > estimate).sum())
            <= 0.501 * values.count() + 1
        )
