"""Tests for kernel classifiers beyond the two-feature, C = 1 configuration used by the heart jobs."""

from dataclasses import replace

import numpy as np
import pytest

from fitloom.functions.columns import create_local_dataframe
from fitloom.operators import blocks
from fitloom.operators.kernels import LINEAR_KERNEL, PolynomialKernel, RbfKernel
from fitloom.operators.svm import Classifier, fit_classifiers
from fitloom.operators.svm.centres import select_centres
from fitloom.operators.svm.fields import (
    add_fields,
    compute_kernel_field,
    compute_squared_norm,
)
from fitloom.plans.heart.experiment import RBF_SVMS
from tests import brute_force


def fit(spark, points, labels, *classifiers):
    feature_cols = list("abc"[: points.shape[1]])
    schema = ", ".join(f"{name} double" for name in [*feature_cols, "y"])
    return fit_classifiers(
        create_local_dataframe(spark, zip(*points.T, labels), schema),
        feature_cols,
        "y",
        classifiers,
    )


def test_only_nonlinear_kernels_separate_xor(spark):
    points = np.array([(1, 1), (-1, -1), (1, -1), (-1, 1)] * 5, dtype=float)
    labels = points.prod(axis=1)
    kernels = LINEAR_KERNEL, PolynomialKernel(0.5, 2), RbfKernel(1.0)
    solutions = fit(
        spark, points, labels, *(Classifier("model", kernel) for kernel in kernels)
    )
    assert [
        bool((labels * model.score(points) > 0.5).all()) for model, _ in solutions
    ] == [False, True, True]


@pytest.mark.parametrize("c", [0.05, 20.0])
def test_objective_matches_exact_solver_with_three_features(spark, c):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(150, 3))
    labels = np.sign(points[:, 0] * points[:, 1] + points[:, 2] + rng.normal(size=150))
    gram_matrices = {
        LINEAR_KERNEL: points @ points.T,
        PolynomialKernel(0.4, 3): (0.4 * points @ points.T) ** 3,
        RbfKernel(2.0): brute_force.rbf_kernel_matrix(points, points, 2.0),
    }
    solutions = fit(
        spark,
        points,
        labels,
        *(Classifier("model", kernel, c=c) for kernel in gram_matrices),
    )
    for solution, gram in zip(solutions, gram_matrices.values()):
        assert (
            1
            <= solution.objective / brute_force.fit_exact_svm(gram, labels, c)[2]
            <= 1.005
        )


def test_correctly_classified_outliers_do_not_increase_objective(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(300, 2))
    labels = np.sign(points[:, 0] - points[:, 1] + rng.normal(size=300))
    optimal_objective = brute_force.fit_exact_svm((points @ points.T / 2) ** 5, labels)[
        2
    ]
    data_with_outliers = np.vstack([points, [(60, 0), (0, 60)]]), [*labels, 1, -1]
    (solution,) = fit(
        spark, *data_with_outliers, Classifier("model", PolynomialKernel(0.5, 5))
    )
    assert 1 <= solution.objective / optimal_objective <= 1.001


def test_distributed_training_on_many_distinct_points_uses_few_centres(spark):
    rng = np.random.default_rng(1)
    points, test_points = rng.normal(size=(2, 6000, 2))
    is_inside = np.hypot(*points.T) + rng.normal(0, 0.2, 6000) < 1.2
    ((model, _),) = fit(
        spark,
        points,
        is_inside * 1.0,
        Classifier("ring", RbfKernel(1.0), unexplained_share=0.01),
    )
    assert len(model.centres) < 100
    assert (
        np.mean((model.score(test_points) > 0) == (np.hypot(*test_points.T) < 1.2))
        > 0.97
    )


@pytest.mark.parametrize("gamma", [10.0, 100.0])
def test_high_gamma_rbf_predictions_approximate_exact_model_on_continuous_features(
    spark, gamma
):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(5000, 2))
    test_points = rng.normal(size=(1250, 2))
    labels = np.where(
        rng.random(5000) < brute_force.sigmoid(points @ [1.2, -0.8]), 1.0, -1.0
    )
    ((model, _),) = fit(spark, points, labels, RBF_SVMS[gamma])
    coefficients, bias = brute_force.fit_exact_rbf_svm(points, labels, gamma)
    exact_model = replace(model, centres=points, coefficients=coefficients, bias=bias)
    actual, expected = (
        np.sign(svm.score(np.vstack([points, test_points])))
        for svm in (model, exact_model)
    )
    assert np.mean(actual == expected) > 0.95
    assert (
        abs(np.mean(actual[:5000] == labels) - np.mean(expected[:5000] == labels))
        < 0.02
    )


def test_centre_count_scales_with_area_and_meets_explained_variance_target(spark):
    kernel, centre_counts = RbfKernel(100.0), []
    for side_length in (1, 4):
        points = np.random.default_rng(5).uniform(
            0, side_length, (400 * side_length**2, 2)
        )
        df = create_local_dataframe(
            spark,
            [(*point, 1) for point in points.tolist()],
            "a double, b double, n long",
        )
        centres = select_centres(df, ["a", "b"], "n", kernel, unexplained_share=0.03)
        similarities = kernel(centres, points)
        explained_variance = (
            similarities * np.linalg.solve(kernel(centres, centres), similarities)
        ).sum(axis=0)
        assert 0.96 < explained_variance.mean() < 0.99
        centre_counts.append(len(centres))
    assert centre_counts[1] > 10 * centre_counts[0] > 1024


@pytest.mark.parametrize(
    ("dimensions", "gamma"), [(1, 3.0), (2, 0.1), (2, 100.0), (3, 2.0)]
)
def test_kernel_field_squared_norm_matches_pairwise_computation(dimensions, gamma):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(700, dimensions))
    coefficients = rng.normal(size=700)
    points[0] = 500
    partial_fields = (
        compute_kernel_field(points[batch], coefficients[batch], RbfKernel(gamma))
        for batch in (np.s_[:600], np.s_[600:])
    )
    expected = (
        coefficients
        @ brute_force.rbf_kernel_matrix(points, points, gamma)
        @ coefficients
    )
    assert compute_squared_norm(add_fields(*partial_fields)) == pytest.approx(
        expected, rel=1e-8
    )


def test_centres_are_added_until_optimality_gap_is_within_tolerance(spark):
    rng = np.random.default_rng(7)
    points = np.round(rng.normal(size=(300, 2)), 1)
    labels = np.sign(points[:, 0] + rng.normal(size=300))
    classifier = Classifier(
        "model", RbfKernel(10.0), tolerance=2e-4, unexplained_share=0.4
    )
    coarse, refined = fit(
        spark, points, labels, classifier, replace(classifier, centre_gap=0.005)
    )
    optimal_objective = brute_force.fit_exact_svm(
        brute_force.rbf_kernel_matrix(points, points, 10.0), labels
    )[2]
    assert (
        1
        <= refined.objective / optimal_objective
        <= 1.006
        < 1.05
        < coarse.objective / optimal_objective
    )


def test_collected_hessian_and_field_bytes_do_not_grow_with_partition_count(
    spark, setting, monkeypatch, collected_bytes
):
    monkeypatch.setattr(blocks, "MAX_COLLECTED_BYTES", 0, raising=False)
    rng = np.random.default_rng(8)
    points = rng.normal(size=(3000, 2))
    labels = np.sign(points[:, 0] + rng.normal(size=3000))
    classifier = Classifier(
        "model", RbfKernel(3.0), tolerance=0.05, unexplained_share=0.01, centre_gap=0.5
    )
    result_sizes, objectives = [], []
    for n_partitions in ("1", "4"):
        setting("spark.sql.shuffle.partitions", n_partitions)
        collected_bytes.clear()
        objectives.append(fit(spark, points, labels, classifier)[0].objective)
        result_sizes.append(list(collected_bytes))
    assert result_sizes[0] and result_sizes[1] == pytest.approx(
        result_sizes[0], rel=0.05
    )
    assert objectives[1] == pytest.approx(objectives[0], rel=1e-9)


def test_solving_large_hessians_on_executors_matches_driver_solution(
    spark, monkeypatch, collected_bytes
):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(400, 2))
    labels = np.sign(points[:, 0] + rng.normal(size=400))
    (driver_solution,) = fit(spark, points, labels, RBF_SVMS[10.0])
    monkeypatch.setattr(blocks, "MAX_COLLECTED_BYTES", 0)
    collected_bytes.clear()
    (executor_solution,) = fit(spark, points, labels, RBF_SVMS[10.0])
    assert max(collected_bytes) < 32 * len(executor_solution.model.centres)
    assert executor_solution.objective == pytest.approx(
        driver_solution.objective, rel=1e-9
    )
    np.testing.assert_allclose(
        executor_solution.model.score(points),
        driver_solution.model.score(points),
        atol=1e-9,
    )


def test_hessian_task_count_uses_default_parallelism_not_shuffle_partitions(
    spark, setting, monkeypatch
):
    partition_counts = []
    original_reduce = blocks.RowBlocks.reduce

    def record_partition_count(row_blocks, *args):
        partition_counts.append(row_blocks.partitions)
        return original_reduce(row_blocks, *args)

    monkeypatch.setattr(blocks.RowBlocks, "reduce", record_partition_count)
    setting("spark.sql.shuffle.partitions", "16")
    rng = np.random.default_rng(10)
    points = rng.normal(size=(12_000, 2))
    is_positive = points[:, 0] + rng.normal(size=12_000) > 0
    df = create_local_dataframe(
        spark, zip(*points.T, is_positive * 1.0), "a double, b double, y double"
    ).repartition(2)
    ((model, _),) = fit_classifiers(
        df, ["a", "b"], "y", [Classifier("model", loss="logistic", tolerance=1e-16)]
    )
    assert set(partition_counts) == {spark.sparkContext.defaultParallelism}
    expected_weights = brute_force.fit_exact_logistic(
        brute_force.add_intercept(points), is_positive
    )
    np.testing.assert_allclose(
        [model.bias, *model.as_linear().weights], expected_weights, atol=1e-7
    )


def test_training_converges_when_each_point_represents_millions_of_rows(spark):
    rng = np.random.default_rng(2)
    points = np.round(rng.normal(size=(900, 2)), 1)
    labels = rng.random(900) < brute_force.sigmoid(2 * points[:, 0])
    classifiers = [
        Classifier("model", kernel, c=1e7, tolerance=2e-4)
        for kernel in (LINEAR_KERNEL, RbfKernel(0.1), RbfKernel(10.0))
    ]
    solutions = fit(spark, points, labels * 1.0, *classifiers)
    linear_objective, low_gamma_objective, high_gamma_objective = (
        solution.objective for solution in solutions
    )
    assert high_gamma_objective < low_gamma_objective < linear_objective


def test_rejects_invalid_labels_and_unsupported_loss(spark):
    with pytest.raises(ValueError, match="both classes"):
        fit(spark, np.eye(2), [1, 1], Classifier("model"))
    with pytest.raises(ValueError, match="gaps"):
        fit(spark, np.eye(3), [1, 0, None], Classifier("model"))
    with pytest.raises(ValueError, match="hinge"):
        Classifier("model", loss="huber")
