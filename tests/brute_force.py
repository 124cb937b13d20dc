"""Naive single-machine reference implementations of each model, sharing no code with the library."""

import hashlib
from collections.abc import Iterable

import numpy as np
import pandas as pd


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    float_df = df.select_dtypes(float)
    return df.assign(**float_df.where(np.isfinite(float_df)))


def hash_ids(ids: Iterable, salt: str, seed: int = 42) -> np.ndarray:
    return np.array(
        [hashlib.md5(f"{salt}:{seed}:{row_id}".encode()).hexdigest() for row_id in ids]
    )


def hash_ranks(ids: Iterable, salt: str) -> np.ndarray:
    return hash_ids(ids, salt).argsort().argsort()


def assign_folds(ids: Iterable) -> np.ndarray:
    ranks = hash_ranks(ids, "fold")
    folds = ranks // (len(ranks) // 5)
    return np.where(folds < 5, folds, -1)


def standardize(
    train_values: np.ndarray, values: np.ndarray, epsilon: float = 0.0
) -> np.ndarray:
    stddevs = train_values.std(axis=0) + epsilon
    return (values - train_values.mean(axis=0)) / np.where(stddevs == 0, 1, stddevs)


def add_intercept(features: np.ndarray) -> np.ndarray:
    return np.insert(features, 0, 1.0, axis=1)


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(scores / 2)) / 2


def compute_loss_and_derivative(
    loss: str, scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row loss and its derivative with respect to the score."""
    sign, p = 2.0 * labels - 1, sigmoid(scores)
    match loss:
        case "cross_entropy":
            return -np.log(np.where(labels, p, 1 - p) + 1e-12), p - labels
        case "squared_error":
            return (p - labels) ** 2, 2 * (p - labels) * p * (1 - p)
        case "logistic":
            return np.logaddexp(0, -sign * scores), p - labels
        case "hinge":
            return np.clip(1 - sign * scores, 0, None), np.where(
                sign * scores < 1, -sign, 0
            )
    raise ValueError(loss)


def run_gradient_descent(
    design: np.ndarray,
    labels: np.ndarray,
    loss: str,
    n_steps: int,
    learning_rate: float,
    penalty,
    average: bool,
) -> tuple[np.ndarray, list[float]]:
    """Return the final weights and the objective value at the start and after each step."""
    loss_scale = 1 / len(design) if average else 1
    weight_history = [np.zeros(design.shape[1])]
    objectives = []
    while len(objectives) <= n_steps:
        weights = weight_history[-1]
        losses, derivatives = compute_loss_and_derivative(
            loss, design @ weights, labels
        )
        objectives.append(loss_scale * losses.sum() + np.sum(penalty * weights**2) / 2)
        weight_history.append(
            weights
            - learning_rate * (loss_scale * (derivatives @ design) + penalty * weights)
        )
    return weight_history[n_steps], objectives


def rbf_kernel_matrix(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    return np.exp(-gamma * ((a[:, None] - b[None]) ** 2).sum(axis=2))


def fit_exact_svm(
    gram: np.ndarray, signs: np.ndarray, c: float = 1.0
) -> tuple[np.ndarray, float, float]:
    """Solve the full SVM dual with a log-barrier method; return per-row coefficients, bias and minimum objective."""
    n_rows = len(signs)
    quadratic = gram * np.outer(signs, signs)
    class_sizes = np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum())
    alpha = c / 2 * class_sizes.min() / class_sizes
    for barrier in np.geomspace(1, 1e-8, 9):
        for _ in range(60):
            gradient = quadratic @ alpha - 1 - barrier / alpha + barrier / (c - alpha)
            hessian = quadratic + np.diag(
                barrier / alpha**2 + barrier / (c - alpha) ** 2
            )
            kkt_matrix = np.block([[hessian, signs[:, None]], [signs, 0]])
            solution = np.linalg.solve(kkt_matrix, np.append(-gradient, 0))
            step, bias = solution[:n_rows], solution[n_rows]
            max_step_sizes = np.where(step > 0, c - alpha, alpha) / np.maximum(
                np.abs(step), 1e-300
            )
            alpha = alpha + min(1, 0.95 * max_step_sizes.min()) * step
            if step @ hessian @ step < barrier / 10:
                break
    return alpha * signs, bias, alpha.sum() - alpha @ quadratic @ alpha / 2


def fit_exact_rbf_svm(
    points: np.ndarray, signs: np.ndarray, gamma: float
) -> tuple[np.ndarray, float]:
    """Return per-row coefficients and bias for C = 1, using SMO with maximal violating pair selection."""
    lower = np.minimum(signs, 0)
    upper = np.maximum(signs, 0)
    coefficients = np.zeros(len(signs))
    residuals = signs.copy()
    while True:
        i = np.where(coefficients < upper, residuals, -np.inf).argmax()
        j = np.where(coefficients > lower, residuals, np.inf).argmin()
        if (gap := residuals[i] - residuals[j]) < 1e-3:
            return coefficients, residuals[[i, j]].mean()
        kernel_i, kernel_j = rbf_kernel_matrix(points[[i, j]], points, gamma)
        step = min(
            gap / (2 - 2 * kernel_i[j]),
            upper[i] - coefficients[i],
            coefficients[j] - lower[j],
        )
        coefficients[[i, j]] += step, -step
        residuals -= step * (kernel_i - kernel_j)


def fit_exact_logistic(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the weights minimizing |w|^2 / 2 plus the total logistic loss, with an unregularized bias in column 0."""
    penalty = np.arange(design.shape[1]) > 0
    learning_rate = 1 / (1 + np.linalg.norm(design, 2) ** 2 / 4)
    return run_gradient_descent(
        design, labels, "logistic", 3000, learning_rate, penalty, average=False
    )[0]
