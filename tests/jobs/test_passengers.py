"""Test passenger models against reference gradient descent, and the jobs that persist tables."""

import shutil
from functools import cache

import numpy as np
import pandas as pd
import pytest

from fitloom.operators.blocks import RowBlocks
from fitloom.operators.descent import Tuning
from fitloom.plans import passengers
from fitloom.plans.passengers import sql
from fitloom.plans.passengers.design import ROLES
from fitloom.plans.passengers.models import predict
from fitloom.sources.catalog import PASSENGER_FEED
from fitloom.sources.models import read_preprocessor
from fitloom.sources.tables import read_table
from tests import brute_force, made_up
from tests.compare import assert_same_rows, run_sql, to_pandas

PENALTIES = [0.0, 1e-4, 1e-3, 0.01, 0.1, 1.0]
BASE_TERMS = [
    *(
        "bias",
        "age",
        "roomservice",
        "foodcourt",
        "shoppingmall",
        "spa",
        "vrdeck",
        "cryosleep",
        "vip",
    ),
    *(f"HP_{planet}" for planet in sorted(made_up.PLANETS)[1:]),
    *(f"Dst_{destination}" for destination in sorted(made_up.DESTINATIONS)[1:]),
]
ENGINEERED_TERMS = [*BASE_TERMS, "ZeroSpend", "LogSpend"]
FULL_TERMS = [*ENGINEERED_TERMS, *(f"Spend_inter_{i}" for i in range(15))]


def descend(design, labels, loss="cross_entropy", lam=0.0, steps=1000):
    return brute_force.run_gradient_descent(
        design, labels, loss, steps, 0.1, lam, average=True
    )


class PassengerReference:
    """Reference models fitted on the training split of the SQL-defined design matrix."""

    def __init__(self, data_dir):
        self.rows = run_sql(data_dir, sql.DESIGN_MATRIX).to_pandas()
        self.design, self.positive = (
            np.stack(self.rows.features),
            self.rows.label.to_numpy(),
        )
        self.train = (self.rows.split == "train").to_numpy()
        self.fit = cache(self._fit)

        design = self.design[self.train]
        labels = self.positive[self.train]
        holdout_masks = [
            brute_force.assign_folds(self.rows.passengerid[self.train]) == fold
            for fold in range(5)
        ]

        def is_correct(mask, lam):
            return (
                design[mask]
                @ descend(design[~mask], labels[~mask], lam=lam, steps=500)[0]
                >= 0
            ) == labels[mask]

        accuracies = [
            np.mean([is_correct(mask, lam) for mask in holdout_masks])
            for lam in PENALTIES
        ]
        self.cv_penalty = PENALTIES[np.argmax(accuracies)]
        self.cv = pd.DataFrame({"lam": PENALTIES, "cv_accuracy": accuracies})
        self.cv["is_best"] = self.cv.lam == self.cv_penalty
        self.tuned = pd.Series(self.fit(self.cv_penalty), FULL_TERMS)

    def _fit(self, lam=0.0, width=len(FULL_TERMS), loss="cross_entropy"):
        return descend(
            self.design[self.train, :width], self.positive[self.train], loss, lam
        )[0]

    def accuracies(self, weights):
        correct = (self.design[:, : len(weights)] @ weights >= 0) == self.positive
        return {
            f"{name}_accuracy": correct[self.rows.split == name].mean()
            for name in ("train", "validation", "test")
        }

    def sweep(self):
        scores = pd.DataFrame(
            {"lam": lam, **self.accuracies(self.fit(lam))} for lam in PENALTIES
        )
        return scores.assign(
            is_best=scores.index == scores.validation_accuracy.idxmax()
        )

    def comparison(self):
        sweep = self.sweep()
        chosen = pd.concat([sweep[self.cv.is_best], sweep[sweep.is_best]]).assign(
            chosen_by=["cv", "single_split"]
        )
        return chosen[["chosen_by", "lam", "test_accuracy"]]

    def top_weights(self):
        top = self.tuned[self.tuned.drop("bias").abs().nlargest(3).index]
        return pd.DataFrame(
            {"place": [1, 2, 3], "feature": top.index, "weight": top.to_numpy()}
        )

    def boundary_line(self):
        cryosleep = self.design[
            self.rows.split == "test", FULL_TERMS.index("cryosleep")
        ]
        x = cryosleep.min() + np.arange(200) / 199 * np.ptp(cryosleep)
        y = (
            -(self.tuned["bias"] + self.tuned["cryosleep"] * x)
            / self.tuned["ZeroSpend"]
        )
        return pd.DataFrame({"point_no": range(200), "x": x, "y": y})


@pytest.fixture(scope="module")
def dense(odd_dir):
    return PassengerReference(odd_dir)


@pytest.fixture
def cached_blocks(monkeypatch):
    """Record each RowBlocks instance that is cached for training."""
    calls, original_cached = [], RowBlocks.cached
    monkeypatch.setattr(
        RowBlocks,
        "cached",
        lambda blocks: calls.append(blocks) or original_cached(blocks),
    )
    return calls


@pytest.fixture(scope="module")
def labelled(odd_dir):
    """Return the unscaled base features, design matrix and labels of all labelled passengers."""
    labelled_df = run_sql(
        odd_dir, f"WITH {sql.PASSENGER_CTES} SELECT features, transported FROM labelled"
    ).to_pandas()
    raw = np.stack(labelled_df.features)
    return (
        raw,
        brute_force.add_intercept(brute_force.standardize(raw, raw)),
        labelled_df.transported.to_numpy(float),
    )


@pytest.mark.parametrize(
    ("job", "loss"),
    [
        (passengers.cross_entropy_fit, "cross_entropy"),
        (passengers.squared_error_fit, "squared_error"),
    ],
)
def test_fit(spark, odd_dir, labelled, job, loss):
    weights, _ = descend(*labelled[1:], loss)
    assert_same_rows(
        job(spark, odd_dir), pd.DataFrame({"term": BASE_TERMS, "weight": weights})
    )


def test_loss_curves(spark, odd_dir, labelled):
    curves = []
    for name in ("cross_entropy", "squared_error"):
        losses = descend(*labelled[1:], name)[1][1:]
        converged = [None] * 49 + [
            abs(end - start) < 1e-4 for start, end in zip(losses, losses[49:])
        ]
        curves.append(
            pd.DataFrame(
                {
                    "loss_name": name,
                    "step": range(1, 1001),
                    "loss": losses,
                    "converged": converged,
                }
            )
        )
    assert_same_rows(passengers.loss_curves(spark, odd_dir), pd.concat(curves))


def test_l2_sweep(spark, odd_dir, dense):
    assert_same_rows(
        passengers.l2_sweep(spark, odd_dir), dense.sweep().drop(columns="test_accuracy")
    )


def test_logistic_cv(spark, odd_dir, dense):
    assert_same_rows(passengers.logistic_cv(spark, odd_dir), dense.cv)


def test_selection_comparison(spark, odd_dir, dense):
    assert_same_rows(
        passengers.selection_comparison(spark, odd_dir), dense.comparison()
    )


def test_top_weights(spark, odd_dir, dense):
    assert_same_rows(passengers.top_weights(spark, odd_dir), dense.top_weights())


def test_top_weights_caches_blocks_once_for_cv_and_refit(spark, odd_dir, cached_blocks):
    assert passengers.top_weights(spark, odd_dir, Tuning(steps=1)).count() == 3
    assert len(cached_blocks) == 1


def test_boundary_line(spark, odd_dir, dense):
    assert_same_rows(passengers.boundary_line(spark, odd_dir), dense.boundary_line())


def test_boundary_line_caches_blocks_once_for_cv_and_refit(
    spark, odd_dir, cached_blocks
):
    assert passengers.boundary_line(spark, odd_dir, Tuning(steps=1)).count() == 200
    assert len(cached_blocks) == 1


def test_transport_study_caches_blocks_once_for_cv_and_models(
    spark, odd_dir, cached_blocks, tmp_path
):
    assert (
        passengers.transport_study(
            spark, odd_dir, str(tmp_path), Tuning(steps=1)
        ).count()
        == 5
    )
    assert len(cached_blocks) == 1


def test_transport_study(spark, odd_dir, dense, tmp_path):
    models = [
        ("ce_base", 0.0, dense.fit(width=len(BASE_TERMS))),
        ("mse_base", 0.0, dense.fit(width=len(BASE_TERMS), loss="squared_error")),
        ("ce_engineered", 0.0, dense.fit(width=len(ENGINEERED_TERMS))),
        ("ce_full", 0.0, dense.fit()),
        ("ce_full_cv", dense.cv_penalty, dense.fit(dense.cv_penalty)),
    ]
    expected = pd.DataFrame(
        {
            "model": name,
            "lam": lam,
            "n_features": len(coef) - 1,
            **dense.accuracies(coef),
        }
        for name, lam, coef in models
    )
    assert_same_rows(
        passengers.transport_study(spark, odd_dir, str(tmp_path)), expected
    )

    reports = {path.name: pd.read_parquet(path) for path in tmp_path.iterdir()}
    expected_reports = {
        "model_summary": expected,
        "cross_validation": dense.cv,
        "penalty_sweep": dense.sweep().drop(columns="test_accuracy"),
        "selection_comparison": dense.comparison(),
        "top_weights": dense.top_weights(),
        "boundary_line": dense.boundary_line(),
        "missing_report": run_sql(odd_dir, sql.MISSING_REPORT),
        "category_rates": run_sql(odd_dir, sql.CATEGORY_RATES),
        "spend_boxes": run_sql(odd_dir, sql.SPEND_BOXES),
        "split_balance": run_sql(odd_dir, sql.SPLIT_BALANCE),
    }
    for name, expected_report in expected_reports.items():
        assert_same_rows(reports[name], expected_report)
    assert (
        reports["completeness"].n_left_out.item()
        == made_up.TABLES["passengers"]["transported"].null_count
    )
    assert list(reports["prepared_features"].n_missing) == [0] * (len(FULL_TERMS) - 1)
    assert dict(reports["loss_curves"].loss_name.value_counts()) == {
        "cross_entropy": 1000,
        "squared_error": 1000,
    }
    assert len(reports["histograms"]) == 6 * 40


def test_saved_classifier_predicts_without_training_table(
    spark, odd_dir, labelled, tmp_path
):
    raw, design, labels = labelled
    records = run_sql(
        odd_dir, f"WITH {sql.PASSENGER_CTES} SELECT * FROM encoded_records"
    ).to_pandas()
    feed_design = brute_force.add_intercept(
        brute_force.standardize(raw, np.stack(records.features))
    )
    probability = brute_force.sigmoid(feed_design @ descend(design, labels)[0])
    expected = records[["record_id", "passengerid"]].assign(
        probability=probability, predicted=probability >= 0.5
    )

    assert_same_rows(
        passengers.train_and_predict(spark, odd_dir, str(tmp_path)), expected
    )
    assert_same_rows(pd.read_parquet(tmp_path / "predictions"), expected)

    shutil.copytree(tmp_path / "model", tmp_path / "shipped")
    predictions_df = predict(
        read_table(spark, odd_dir, PASSENGER_FEED).distinct(), str(tmp_path / "shipped")
    )
    assert_same_rows(predictions_df.select(*expected.columns), expected)


def test_preprocessor_save_load_round_trip(spark, odd_dir, tmp_path):
    state_df = passengers.preprocess_fit(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        read_preprocessor(spark, str(tmp_path), ROLES).to_frame(spark),
        state_df,
        rtol=0,
        atol=0,
    )


def test_feed_label_name_and_cabin_columns_are_optional(spark, odd_dir, tmp_path):
    minimal_feed = made_up.TABLES["passenger_feed"].drop_columns(
        ["transported", "name", "cabin"]
    )
    made_up.write_tables(
        tmp_path,
        {"passengers": made_up.TABLES["passengers"], "passenger_feed": minimal_feed},
    )
    expected = run_sql(odd_dir, sql.PREPARED_RECORDS).to_pandas().assign(label=np.nan)
    assert_same_rows(passengers.preprocess_apply(spark, str(tmp_path)), expected)


def test_design_matrix_writes_split_partitions_and_feature_names(
    spark, odd_dir, tmp_path
):
    passengers.design_matrix(spark, odd_dir, str(tmp_path))
    assert (
        list(
            pd.read_parquet(tmp_path / "feature_names").sort_values("position").feature
        )
        == FULL_TERMS
    )
    assert {path.name for path in tmp_path.glob("design/split=*")} == {
        "split=train",
        "split=validation",
        "split=test",
    }


def test_three_way_split_writes_balance_report(spark, odd_dir, tmp_path):
    passengers.three_way_split(spark, odd_dir, str(tmp_path))
    row_counts = (
        pd.read_parquet(tmp_path / "split_balance").set_index("split").n_rows.to_dict()
    )
    assert row_counts == {"train": 240, "validation": 80, "test": 80}


def test_incremental_upsert_with_interrupted_write_matches_single_merge(
    spark, odd_dir, tmp_path
):
    feed = made_up.TABLES["passenger_feed"]
    output_dir = tmp_path / "out"
    for batch_id, batch in enumerate(
        [feed[200:], feed[:120], feed[100:220], feed[:120]]
    ):
        tables = {"passengers": made_up.TABLES["passengers"], "passenger_feed": batch}
        made_up.write_tables(tmp_path / f"in{batch_id}", tables)
        if batch_id == 1:
            # Simulate partial output from a merge that was interrupted mid-write.
            (output_dir / "passengers" / "0000000001-changes").mkdir()
            (
                output_dir / "passengers" / "0000000001-changes" / "part-0.parquet"
            ).write_text("cut off")
        merged_df = passengers.feed_upsert(
            spark, str(tmp_path / f"in{batch_id}"), str(output_dir)
        )

    assert_same_rows(merged_df, run_sql(odd_dir, sql.MERGED_PASSENGERS))
    null_key_records = run_sql(
        odd_dir,
        "SELECT DISTINCT record_id FROM passenger_feed WHERE passengerid IS NULL",
    )
    assert_same_rows(
        pd.read_parquet(output_dir / "quarantine", columns=["record_id"]),
        null_key_records,
    )


def test_approx_distinct(spark, odd_dir):
    df = brute_force.load(odd_dir, "passengers")
    actual = (
        to_pandas(passengers.approx_distinct(spark, odd_dir))
        .set_index("column_name")
        .loc[df.columns]
    )
    assert list(actual.n_values) == list(df.count())
    assert (
        (actual.approx_distinct - df.nunique()).abs()
        <= np.maximum(1, 0.05 * df.nunique())
    ).all()
