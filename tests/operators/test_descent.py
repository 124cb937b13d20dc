"""Tests that running multiple gradient descent steps per pass matches step-by-step weights and losses."""

from dataclasses import replace

import numpy as np
import pytest

from fitloom.functions.columns import create_local_dataframe
from fitloom.operators.descent import (
    CROSS_ENTROPY,
    HINGE,
    LOGISTIC,
    SQUARED_ERROR,
    Descent,
    descend,
    hinge,
    smooth,
)
from fitloom.operators.descent.progress import Progress
from tests import brute_force

FEATURES = ("a", "b", "c")
LOSSES = [CROSS_ENTROPY, SQUARED_ERROR, LOGISTIC, HINGE]
BASE_CONFIG = Descent(
    "model",
    FEATURES,
    "y",
    LOGISTIC,
    steps=300,
    step_size=0.3,
    lam=0.01,
    record_losses=True,
)


def generate_training_data(n_rows=600, sizes=(1, 1, 1)):
    rng = np.random.default_rng(0)
    features = rng.standard_t(5, (n_rows, 3))
    features[: n_rows // 3] = features[0]
    is_positive = rng.random(n_rows) < brute_force.sigmoid(
        features @ [2, -1, 0.3] - 0.5
    )
    return features * sizes, is_positive * 1.0


def create_training_df(spark, features, labels):
    rows = zip(range(len(labels)), *features.T, labels)
    return create_local_dataframe(
        spark, rows, "id int, a double, b double, c double, y double"
    )


def assert_matches_reference(progress, features, labels):
    config = progress.descent
    design_matrix = brute_force.add_intercept(
        features[:, [FEATURES.index(name) for name in config.features]]
    )
    penalty = config.lam * np.array([config.penalize_bias] + [1] * len(config.features))
    expected_weights, expected_objectives = brute_force.run_gradient_descent(
        design_matrix,
        labels,
        config.loss.name,
        config.steps,
        config.step_size,
        penalty,
        config.average,
    )
    np.testing.assert_allclose(
        progress.weights, expected_weights, rtol=1e-9, atol=1e-10
    )
    np.testing.assert_allclose(progress.objectives, expected_objectives, rtol=1e-9)


def test_trains_multiple_losses_and_configs_in_shared_passes(spark):
    features, labels = generate_training_data()
    sum_config = replace(
        BASE_CONFIG,
        average=False,
        penalize_bias=False,
        step_size=1e-3,
        lam=2.0,
        steps=450,
        features=("c", "a"),
    )
    configs = [
        replace(config, loss=loss)
        for config in (BASE_CONFIG, sum_config)
        for loss in LOSSES
    ]
    passes = []
    for progress in descend(
        create_training_df(spark, features, labels), configs, after_pass=passes.append
    ):
        assert_matches_reference(progress, features, labels)
    assert len(passes) <= 40


@pytest.mark.parametrize(
    ("sizes", "changes"),
    [
        ((1, 1, 1), {"steps": 0}),
        ((1, 1, 1), {"steps": 1}),
        ((1, 1, 1), {"steps": 40, "step_size": 9.0}),
        ((1e4, 1, 0), {"steps": 60, "step_size": 1e-8}),
    ],
    ids=["no_steps", "one_step", "oscillating", "unscaled"],
)
def test_edge_case_configs_match_reference(spark, sizes, changes):
    features, labels = generate_training_data(sizes=sizes)
    configs = [
        replace(BASE_CONFIG, loss=loss, **changes)
        for loss in (LOGISTIC, SQUARED_ERROR, HINGE)
    ]
    for progress in descend(create_training_df(spark, features, labels), configs):
        assert_matches_reference(progress, features, labels)


@pytest.fixture
def probes(monkeypatch):
    """Record every probe that SmoothStepper creates for Spark tasks to evaluate."""
    recorded = []
    original_probe = smooth.SmoothStepper.probe
    monkeypatch.setattr(
        smooth.SmoothStepper,
        "probe",
        lambda stepper: recorded.append(original_probe(stepper)) or recorded[-1],
    )
    return recorded


@pytest.mark.parametrize("lam", [0.0, 0.1])
def test_failed_speculation_on_outliers_at_most_doubles_gradient_evaluations(
    probes, lam
):
    features, labels = generate_training_data()
    features[-8:, 2], labels[-8:] = 90, [0, 1] * 4
    signed_rows = brute_force.add_intercept(features) * (2 * labels - 1)[:, None]
    progress = Progress(
        replace(BASE_CONFIG, steps=1000, step_size=0.1, lam=lam),
        len(signed_rows),
        np.zeros(4),
    )
    stepper = smooth.SmoothStepper(
        progress, np.sqrt(np.square(signed_rows).mean(axis=0))
    )
    while progress.remaining:
        stepper.advance(*stepper.probe().measure(signed_rows))
    assert_matches_reference(progress, features, labels)
    assert sum(len(probe.points) for probe in probes) <= 2000
    assert sum(len(probe.anchors) > 0 for probe in probes) < 20 < len(probes)


def test_speculation_resumes_after_backoff(spark, monkeypatch, probes):
    monkeypatch.setattr(smooth, "STALL_PASSES", 2)
    monkeypatch.setattr(smooth, "FIRST_PAUSE", 2)
    features, labels = generate_training_data()
    (progress,) = descend(
        create_training_df(spark, features, labels), [replace(BASE_CONFIG, steps=20)]
    )
    assert_matches_reference(progress, features, labels)
    assert "".join("g" if len(probe.anchors) else "p" for probe in probes).startswith(
        "ggppggppppppppg"
    )


def test_folds_and_penalties_share_predicted_path_and_match_reference(spark, probes):
    features, labels = generate_training_data(6000)
    param_grid = [(fold, lam) for fold in range(5) for lam in (0.0, 1e-3, 0.1)]
    configs = [
        replace(BASE_CONFIG, where=f"id % 5 <> {fold}", lam=lam)
        for fold, lam in param_grid
    ]
    for (fold, _), progress in zip(
        param_grid, descend(create_training_df(spark, features, labels), configs)
    ):
        train_mask = np.arange(6000) % 5 != fold
        assert_matches_reference(progress, features[train_mask], labels[train_mask])
    assert sum(len(probe.anchors) > 0 for probe in probes) <= 2 * len(configs)


def run_single_block_descent(config, features, labels):
    signed_rows = brute_force.add_intercept(features) * (2 * labels - 1)[:, None]
    progress = Progress(config, len(signed_rows), np.zeros(signed_rows.shape[1]))
    stepper = smooth.SmoothStepper(
        progress, np.sqrt(np.square(signed_rows).mean(axis=0))
    )
    while progress.remaining:
        stepper.advance(*stepper.probe().measure(signed_rows))
    return progress


def with_size_tracking(loss, sizes):
    return replace(
        loss, pull=lambda margins: sizes.append(margins.size) or loss.pull(margins)
    )


def test_long_smooth_descent_uses_fewer_gradient_evaluations_per_row_than_steps():
    (features, labels), sizes = generate_training_data(), []
    config = replace(
        BASE_CONFIG,
        loss=with_size_tracking(CROSS_ENTROPY, sizes),
        steps=1000,
        step_size=0.1,
    )
    assert_matches_reference(
        run_single_block_descent(config, features, labels), features, labels
    )
    assert sum(sizes) / len(labels) < config.steps / 2


def test_single_precision_is_used_for_speculation_but_not_step_verification():
    (features, labels), float32_sizes = generate_training_data(), []

    def perturbed_negative_derivative(margins):
        if margins.dtype == np.float64:
            return CROSS_ENTROPY.pull(margins)
        float32_sizes.append(margins.size)
        # Inject an error well above rounding error so that any step relying on it fails the comparison.
        return CROSS_ENTROPY.pull(margins) + 2e-6

    config = replace(
        BASE_CONFIG,
        loss=replace(CROSS_ENTROPY, pull=perturbed_negative_derivative),
        steps=500,
        step_size=0.1,
    )
    assert_matches_reference(
        run_single_block_descent(config, features, labels), features, labels
    )
    assert sum(float32_sizes) / len(labels) > 100


def test_squared_error_curve_uses_fewer_loss_evaluations_per_row_than_steps():
    (features, labels), sizes = generate_training_data(), []
    loss = replace(
        SQUARED_ERROR,
        value=lambda margins: sizes.append(margins.size)
        or SQUARED_ERROR.value(margins),
    )
    config = replace(BASE_CONFIG, loss=loss, steps=1000, step_size=0.1)
    assert_matches_reference(
        run_single_block_descent(config, features, labels), features, labels
    )
    assert sum(sizes) / len(labels) < config.steps / 2


def test_follower_fold_uses_fewer_gradient_evaluations_per_row_than_steps():
    (features, labels), sizes = generate_training_data(6000), []
    config = replace(
        BASE_CONFIG,
        loss=with_size_tracking(CROSS_ENTROPY, sizes),
        steps=500,
        step_size=0.1,
    )
    signed_rows = brute_force.add_intercept(features) * (2 * labels - 1)[:, None]
    leader = None
    for fold in range(2):
        train_mask = np.arange(len(signed_rows)) % 5 != fold
        stepper = smooth.SmoothStepper(
            Progress(config, train_mask.sum(), np.zeros(4)), np.ones(4)
        )
        stepper.leader, leader = leader, stepper
        sizes.clear()
        while stepper.progress.remaining and stepper.joins_pass():
            stepper.advance(*stepper.probe().measure(signed_rows[train_mask]))
        assert_matches_reference(
            stepper.progress, features[train_mask], labels[train_mask]
        )
    assert sum(sizes) / train_mask.sum() < config.steps / 2


@pytest.mark.parametrize(
    "loss", [CROSS_ENTROPY, SQUARED_ERROR, LOGISTIC], ids=lambda loss: loss.name
)
def test_outliers_crossing_decision_boundary_are_evaluated_at_every_step(loss):
    features, labels = generate_training_data()
    features[-20:] *= 300
    signed_rows = brute_force.add_intercept(features) * (2 * labels - 1)[:, None]
    log_steps = np.log1p(np.arange(19, 500))
    path = np.cos(np.outer(log_steps, [0.1, 0.4, 0.7, 1.0]))
    curve = smooth.Curve.through(path[1:], log_steps[1:], np.full(4, 1e-10))
    path[1:] = curve.weights_at(curve.places)
    gradients, losses, _ = smooth.PathProbe(
        loss, path, len(path), path[:0], curve
    ).measure(signed_rows)
    np.testing.assert_allclose(
        gradients,
        -loss.pull(path @ signed_rows.T) @ signed_rows,
        rtol=0,
        atol=1e-12 * len(signed_rows),
    )
    np.testing.assert_allclose(
        losses, loss.value(path @ signed_rows.T).sum(axis=1), rtol=1e-12
    )
    assert (
        0
        < len(curve.measure(loss, signed_rows, with_losses=True)[2])
        < len(signed_rows)
    )


def test_curve_fit_returns_none_for_oscillating_path():
    steps = np.arange(20, 500)
    path = np.column_stack([np.log1p(steps), 1e-8 * (-1.0) ** steps])
    assert smooth.Curve.through(path, np.log1p(steps), np.full(2, 1e-9)) is None


def test_path_predicted_from_dissimilar_rows_does_not_affect_results(spark):
    features, labels = generate_training_data()
    features[1::2] *= -3
    configs = [
        replace(BASE_CONFIG, where="id % 2 = 0", steps=120),
        replace(BASE_CONFIG, where="id % 2 = 1"),
    ]
    even_progress, odd_progress = descend(
        create_training_df(spark, features, labels), configs
    )
    assert_matches_reference(even_progress, features[::2], labels[::2])
    assert_matches_reference(odd_progress, features[1::2], labels[1::2])


def test_wide_model_skips_hessian_computation(spark, monkeypatch, probes):
    monkeypatch.setattr(smooth, "MAX_GUESSED_WIDTH", 3)
    features, labels = generate_training_data()
    (progress,) = descend(
        create_training_df(spark, features, labels), [replace(BASE_CONFIG, steps=5)]
    )
    assert_matches_reference(progress, features, labels)
    assert [(len(probe.points), len(probe.anchors)) for probe in probes] == [(1, 0)] * 6


@pytest.mark.parametrize("budget", [0, 12])
def test_hinge_matches_reference_regardless_of_row_budget(spark, monkeypatch, budget):
    monkeypatch.setattr(hinge, "MAX_LISTED_ROWS", budget)
    features, labels = generate_training_data()
    (progress,) = descend(
        create_training_df(spark, features, labels),
        [replace(BASE_CONFIG, loss=HINGE, steps=25)],
    )
    assert_matches_reference(progress, features, labels)


@pytest.mark.parametrize(
    ("step_size", "depth"), [(0.3, 2), (2.0, 1)], ids=["steady", "zigzagging"]
)
def test_hinge_matches_reference_with_nested_margin_bands(
    spark, monkeypatch, step_size, depth
):
    depths = set()
    original_step_on_list = hinge.HingeStepper._step_on_list

    def record_depth(stepper, stats):
        depths.add(len(stepper.bounds))
        original_step_on_list(stepper, stats)

    monkeypatch.setattr(hinge, "MAX_DIRECT_ROWS", 500)
    monkeypatch.setattr(hinge.HingeStepper, "_step_on_list", record_depth)
    features, labels = generate_training_data(30_000)
    config = replace(BASE_CONFIG, loss=HINGE, steps=60, step_size=step_size)
    (progress,) = descend(create_training_df(spark, features, labels), [config])
    assert_matches_reference(progress, features, labels)
    assert max(depths) >= depth


@pytest.mark.parametrize(
    "direct_rows", [hinge.MAX_DIRECT_ROWS, 5000], ids=["table", "band"]
)
def test_rows_near_margin_are_not_collected_to_driver(
    spark, monkeypatch, collected_bytes, direct_rows
):
    monkeypatch.setattr(hinge, "MAX_DIRECT_ROWS", direct_rows)
    monkeypatch.setattr(hinge, "LISTED_PER_ROOT", 1000)
    features, labels = generate_training_data(30_000)
    (progress,) = descend(
        create_training_df(spark, features, labels),
        [replace(BASE_CONFIG, loss=HINGE, steps=12)],
    )
    assert_matches_reference(progress, features, labels)
    assert max(collected_bytes) < 2000


def test_each_descent_applies_its_own_row_filter(spark):
    features, labels = generate_training_data()
    configs = [
        replace(BASE_CONFIG, where="id % 2 = 0"),
        replace(BASE_CONFIG, loss=HINGE, where="id = 599", steps=5),
    ]
    even_progress, last_row_progress = descend(
        create_training_df(spark, features, labels), configs
    )
    assert_matches_reference(even_progress, features[::2], labels[::2])
    assert_matches_reference(last_row_progress, features[-1:], labels[-1:])


@pytest.mark.parametrize(
    ("rows", "changes", "error", "message"),
    [
        ([], {}, ValueError, "no rows"),
        ([(1, 1, 1, 1)], {"where": "a > 5"}, ValueError, "no rows"),
        ([(1, None, 1, 1)], {}, ValueError, "gaps"),
        ([(1, 1, 1, None)], {}, ValueError, "gaps"),
        (
            [(1, 1, 1, 1)],
            {"lam": 1e100, "record_losses": False},
            FloatingPointError,
            "diverged",
        ),
    ],
)
def test_raises_on_invalid_input_or_divergence(spark, rows, changes, error, message):
    with pytest.raises(error, match=message):
        descend(
            create_local_dataframe(
                spark, rows, "a double, b double, c double, y double"
            ),
            [replace(BASE_CONFIG, **changes)],
        )
