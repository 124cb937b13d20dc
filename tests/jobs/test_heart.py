"""Test the heart classifiers against exact solutions computed from the full kernel matrix."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from fitloom.operators import blocks
from fitloom.plans import heart
from fitloom.plans.heart import sql
from tests import brute_force
from tests.compare import assert_same_rows, run_sql, to_pandas

MODELS = [
    "logistic",
    "linear",
    "poly_2",
    "poly_3",
    "poly_5",
    "rbf_0.1",
    "rbf_1",
    "rbf_10",
    "rbf_100",
]


def total_hinge_loss(scores, signs):
    return np.clip(1 - signs * scores, 0, None).sum()


class HeartReference:
    def __init__(self, data_dir, holdout):
        exams = brute_force.load(data_dir, "heart_exams").dropna()
        self.exams = exams[exams.target.isin([0, 1])].sort_values("exam_id")
        ranks = brute_force.hash_ranks(self.exams.exam_id, "split")
        self.train = ranks < (len(ranks) * 4 // 5 if holdout else len(ranks))
        raw = self.exams[["thalach", "oldpeak"]].to_numpy()
        self.points = brute_force.standardize(raw[self.train], raw)
        self.signs = 2.0 * self.exams.target.to_numpy() - 1
        self.solve = cache(self._solve)

    def gram(self, model, points):
        kernel, _, parameter = model.partition("_")
        if kernel == "rbf":
            return brute_force.rbf_kernel_matrix(
                points, self.points[self.train], float(parameter)
            )
        dot_products = points @ self.points[self.train].T
        return (
            (dot_products / 2) ** int(parameter) if kernel == "poly" else dot_products
        )

    def _solve(self, model):
        return brute_force.fit_exact_svm(
            self.gram(model, self.points[self.train]), self.signs[self.train]
        )

    def minimum(self, model):
        return self.solve(model)[2]

    def logistic_weights(self):
        return brute_force.fit_exact_logistic(
            brute_force.add_intercept(self.points[self.train]),
            self.signs[self.train] > 0,
        )

    def scores(self, model, points):
        if model == "logistic":
            return brute_force.add_intercept(points) @ self.logistic_weights()
        coefficients, bias, _ = self.solve(model)
        return self.gram(model, points) @ coefficients + bias

    def check_rows(self, predictions):
        assert list(predictions.exam_id) == list(self.exams.exam_id)
        assert list(predictions.target) == list(self.exams.target)
        assert list(predictions.split) == list(np.where(self.train, "train", "test"))
        assert list(predictions.predicted) == list(predictions.score > 0)
        assert (predictions.score.groupby([*self.points.T]).nunique() == 1).all()


@pytest.fixture(scope="module")
def whole(odd_dir):
    return HeartReference(odd_dir, holdout=False)


@pytest.fixture(scope="module")
def split(odd_dir):
    return HeartReference(odd_dir, holdout=True)


def test_logistic_fit(spark, odd_dir, whole):
    expected = pd.DataFrame(
        {"term": ["bias", "thalach", "oldpeak"], "weight": whole.logistic_weights()}
    )
    assert_same_rows(heart.logistic_fit(spark, odd_dir), expected, atol=1e-6)


def test_linear_svm(spark, odd_dir, whole):
    (row,) = heart.linear_svm(spark, odd_dir).collect()
    weights = np.array([row.w_thalach, row.w_oldpeak])
    scores = whole.points @ weights + row.bias
    assert row.n_rows == len(scores)
    assert row.objective == pytest.approx(
        weights @ weights / 2 + total_hinge_loss(scores, whole.signs), rel=1e-12
    )
    assert 1 <= row.objective / whole.minimum("linear") <= 1.0001
    assert row.accuracy == pytest.approx(np.mean((scores > 0) == (whole.signs > 0)))


def test_support_vectors(spark, odd_dir, whole, tmp_path):
    actual = to_pandas(
        heart.support_vectors(spark, odd_dir, str(tmp_path))
    ).sort_values("exam_id")
    scores = actual.margin.to_numpy() * whole.signs
    weights, residual_ss, *_ = np.linalg.lstsq(
        brute_force.add_intercept(whole.points), scores
    )
    assert residual_ss < 1e-18
    assert weights[1:] @ weights[1:] / 2 + total_hinge_loss(
        scores, whole.signs
    ) <= 1.0001 * whole.minimum("linear")
    assert list(actual.is_support) == list(actual.margin <= 1.001)
    assert (
        pd.read_parquet(tmp_path / "support_vector_count").n_support_vectors.item()
        == actual.is_support.sum()
    )


def test_polynomial_svm(spark, odd_dir, split):
    actual = to_pandas(heart.polynomial_svm(spark, odd_dir)).sort_values("exam_id")
    assert set(actual.degree) == {2, 3, 5}
    for degree, predictions in actual.groupby("degree"):
        split.check_rows(predictions)
        binomials = np.polynomial.polynomial.polypow([0.5, 0.5], degree)
        u, v = split.points.T
        terms = np.column_stack(
            [
                np.sqrt(coef) * u**k * v ** (degree - k)
                for k, coef in enumerate(binomials)
            ]
        )
        weights, residual_ss, *_ = np.linalg.lstsq(
            brute_force.add_intercept(terms), predictions.score.to_numpy()
        )
        objective = weights[1:] @ weights[1:] / 2 + total_hinge_loss(
            predictions.score[split.train], split.signs[split.train]
        )
        assert residual_ss < 1e-12
        assert objective <= 1.001 * split.minimum(f"poly_{degree}")


def test_rbf_svm(spark, odd_dir, split):
    actual = to_pandas(heart.rbf_svm(spark, odd_dir)).sort_values("exam_id")
    assert set(actual.gamma) == {0.1, 1, 10, 100}
    for gamma, predictions in actual.groupby("gamma"):
        split.check_rows(predictions)
        assert (
            np.mean(
                predictions.predicted
                == (split.scores(f"rbf_{gamma:g}", split.points) > 0)
            )
            >= 0.98
        )


def test_rbf_model_export(spark, odd_dir, whole):
    model = to_pandas(heart.rbf_model_export(spark, odd_dir))
    centers, coefficients, (bias,) = (
        model[["u", "v"]].to_numpy(),
        model.coef.to_numpy(),
        model.bias.unique(),
    )
    scores = (
        brute_force.rbf_kernel_matrix(whole.points, centers, 1) @ coefficients + bias
    )
    squared_norm = (
        coefficients @ brute_force.rbf_kernel_matrix(centers, centers, 1) @ coefficients
    )
    assert sorted(model.center_no) == list(range(1, len(model) + 1))
    np.testing.assert_allclose(
        model.objective,
        squared_norm / 2 + total_hinge_loss(scores, whole.signs),
        rtol=1e-9,
    )
    assert 1 <= model.objective[0] / whole.minimum("rbf_1") <= 1.005
    np.testing.assert_allclose(
        model[["far_score", "far_gap"]], [[bias, 0]] * len(model), atol=1e-9
    )


def test_boundary_comparison(spark, odd_dir, split):
    grid = to_pandas(heart.boundary_comparison(spark, odd_dir)).sort_values(["i", "j"])
    u_axis, v_axis = (
        np.arange(axis.min() - 0.5, axis.max() + 0.5, 0.02)
        for axis in split.points[split.train].T
    )
    points = grid[["u", "v"]].to_numpy()
    np.testing.assert_allclose(
        points, [(u, v) for u in u_axis for v in v_axis], atol=1e-9
    )
    np.testing.assert_allclose(
        grid.logistic_score, split.scores("logistic", points), atol=1e-5
    )
    np.testing.assert_allclose(
        grid.svm_score, split.scores("linear", points), atol=0.05
    )
    assert list(grid.agree) == list((grid.svm_score > 0) == (grid.logistic_score > 0))


def test_trained_surfaces(spark, odd_dir, split):
    coarse_grid = to_pandas(
        heart.trained_surfaces(spark, odd_dir).where("i % 9 = 0 AND j % 9 = 0")
    )
    assert set(coarse_grid.model) == set(MODELS)
    for model, grid in coarse_grid.groupby("model"):
        assert (
            np.mean(
                (grid.band >= 2)
                == (split.scores(model, grid[["u", "v"]].to_numpy()) > 0)
            )
            >= 0.97
        )


def test_surface_points(spark, odd_dir, split):
    points = pd.DataFrame(split.points, columns=["u", "v"]).assign(
        n_healthy=split.signs < 0, n_diseased=split.signs > 0
    )
    assert_same_rows(
        heart.surface_points(spark, odd_dir),
        points[split.train].groupby(["u", "v"]).sum().reset_index(),
    )


def test_saved_model_scores_match_trained_model(spark, odd_dir, whole, tmp_path):
    model = to_pandas(heart.rbf_model_export(spark, odd_dir))
    expected = (
        brute_force.rbf_kernel_matrix(whole.points, model[["u", "v"]].to_numpy(), 1)
        @ model.coef
        + model.bias[0]
    )
    scores = heart.train_and_score(spark, odd_dir, str(tmp_path))
    np.testing.assert_allclose(
        to_pandas(scores).set_index("exam_id").score[whole.exams.exam_id],
        expected,
        atol=1e-6,
    )
    assert_same_rows(
        heart.kernel_scores(spark, odd_dir, model_dir=str(tmp_path)), scores
    )


def test_published_models_are_near_optimal_and_match_stored_model_scores(
    spark, odd_dir, split, tmp_path
):
    published = to_pandas(heart.train_and_publish(spark, odd_dir, str(tmp_path)))
    stored_scores = to_pandas(
        heart.kernel_scores(spark, odd_dir, model_dir=str(tmp_path))
    ).set_index(["model", "exam_id"])
    assert sorted(published.model) == sorted(MODELS[1:])
    for row in published.itertuples():
        centers, coefficients = np.hsplit(
            pd.DataFrame(list(row.centers)).to_numpy(), [2]
        )
        points = np.vstack(
            [(split.exams[["thalach", "oldpeak"]] - row.means) / row.scales, centers]
        )
        if row.kernel == "rbf":
            kernel_matrix = brute_force.rbf_kernel_matrix(points, centers, row.gamma)
        else:
            kernel_matrix = (row.gamma * points @ centers.T) ** row.degree
        exam_sums, center_sums = np.split(
            kernel_matrix @ coefficients.ravel(), [len(split.exams)]
        )
        scores = exam_sums + row.bias
        objective = center_sums @ coefficients.ravel() / 2 + total_hinge_loss(
            scores[split.train], split.signs[split.train]
        )
        assert 1 <= objective / split.minimum(row.model) <= 1.006
        assert row.test_accuracy == pytest.approx(
            np.mean(((scores > 0) == (split.signs > 0))[~split.train])
        )
        np.testing.assert_allclose(
            stored_scores.score[row.model][split.exams.exam_id], scores, atol=1e-6
        )


def test_kernel_study(spark, odd_dir, split, tmp_path):
    summary = to_pandas(heart.kernel_study(spark, odd_dir, str(tmp_path))).set_index(
        "model"
    )
    assert sorted(summary.index) == sorted(MODELS)
    for model, row in summary.iterrows():
        correct = (split.scores(model, split.points) > 0) == (split.signs > 0)
        assert (row.n_train, row.n_test) == (split.train.sum(), (~split.train).sum())
        assert row.train_accuracy == pytest.approx(
            correct[split.train].mean(), abs=0.01
        )
        assert row.test_accuracy == pytest.approx(
            correct[~split.train].mean(), abs=2.5 / row.n_test
        )

    reports = {path.name: pd.read_parquet(path) for path in tmp_path.iterdir()}
    assert_same_rows(reports["class_points"], run_sql(odd_dir, sql.CLASS_POINTS))
    assert_same_rows(
        reports["summary_statistics"], run_sql(odd_dir, sql.SUMMARY_STATISTICS)
    )
    assert reports["completeness"].n_used.item() == len(split.exams)
    assert set(reports["decision_surfaces"].model) == set(MODELS)
    assert (
        len(reports["support_vectors"])
        == reports["support_vector_count"].n_support_vectors.item()
        > 0
    )
    assert reports["far_point"].far_score.item() == pytest.approx(
        split.solve("rbf_1")[1], abs=0.02
    )


def test_trained_surfaces_collect_bounded_bytes_per_weight_per_pass(
    spark, odd_dir, monkeypatch, collected_bytes
):
    monkeypatch.setattr(blocks, "MAX_COLLECTED_BYTES", 0)
    models_df = heart.trained_surfaces(spark, odd_dir).select("model").distinct()
    assert sorted(row.model for row in models_df.collect()) == sorted(MODELS)
    reference = HeartReference(odd_dir, holdout=True)
    max_centers = len(np.unique(reference.points[reference.train], axis=0)) * sum(
        "rbf" in model for model in MODELS
    )
    assert max(collected_bytes) < 32 * max_centers
