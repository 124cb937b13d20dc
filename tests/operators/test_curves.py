"""Test curve approximation of long gradient descent trajectories."""

import numpy as np

from fitloom.operators.descent import CROSS_ENTROPY
from fitloom.operators.descent.curves import Curve


def test_curve_approximates_long_trajectory_with_small_oscillations():
    log_steps = np.log1p(np.arange(32, 1000))
    trajectory = (
        np.cos(np.outer(log_steps, [0.1, 0.3, 0.5]))
        + 1e-8 * np.sin(18 * log_steps)[:, None]
    )
    curve = Curve.through(trajectory, log_steps, np.full(3, 2.5e-10))
    assert curve is not None and curve.n_nodes < len(trajectory) / 15
    weights = curve.weights_at(curve.places)
    np.testing.assert_allclose(weights, trajectory, rtol=0, atol=2.5e-10)

    rows = np.random.default_rng(0).normal(size=(300, 3))
    gradients, _, remaining_rows = curve.measure(CROSS_ENTROPY, rows, with_losses=False)
    assert len(remaining_rows) == 0
    np.testing.assert_allclose(
        gradients,
        -CROSS_ENTROPY.pull(weights @ rows.T) @ rows,
        rtol=0,
        atol=1e-12 * len(rows),
    )
