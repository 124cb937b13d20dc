"""Test the concrete strength models against dense least squares on the full design matrix."""

from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fitloom.plans import concrete
from fitloom.plans.concrete import sql
from fitloom.sources.catalog import CONCRETE_FEATURES
from tests import brute_force, made_up
from tests.compare import assert_same_rows, rows_of, run_sql

FEATURES = list(CONCRETE_FEATURES)
PENALTIES = [1e-4, 1e-3, 0.01, 0.1, 1.0, 10.0, 100.0]
TERMS = [
    indices
    for degree in range(4)
    for indices in product(range(8), repeat=degree)
    if list(indices) == sorted(indices)
]
TERM_NAMES = [
    "*".join(FEATURES[index] for index in indices) or "bias" for indices in TERMS
]
N_TERMS_BY_DEGREE = {1: 9, 2: 45, 3: 165}


def solve(design, labels, lam=0.0):
    augmented = np.vstack([design, np.sqrt(lam) * np.eye(design.shape[1])])
    return np.linalg.pinv(augmented)[:, : len(labels)] @ labels


class ConcreteReference:
    def __init__(self, data_dir, holdout):
        self.tests = brute_force.load(data_dir, "concrete_tests").dropna()
        ranks = brute_force.hash_ranks(self.tests.sample_id, "split")
        self.train = ranks < (len(ranks) * 4 // 5 if holdout else len(ranks))
        raw = self.tests[FEATURES].to_numpy(float)
        scaled = brute_force.standardize(raw[self.train], raw)
        self.design = np.column_stack(
            [scaled[:, list(indices)].prod(axis=1) for indices in TERMS]
        )
        self.labels = self.tests.csmpa.to_numpy()

    def fit(self, degree=3, lam=0.0):
        return solve(
            self.design[self.train, : N_TERMS_BY_DEGREE[degree]],
            self.labels[self.train],
            lam,
        )

    def fit_weighted(self):
        ages = self.tests.age[self.train]
        sqrt_weights = np.sqrt(len(ages) / ages.map(ages.value_counts())).to_numpy()
        return solve(
            self.design[self.train, :9] * sqrt_weights[:, None],
            self.labels[self.train] * sqrt_weights,
        )

    def errors(self, weights):
        squared_errors = (self.design[:, : len(weights)] @ weights - self.labels) ** 2
        return {
            "train_mse": squared_errors[self.train].mean(),
            "test_mse": squared_errors[~self.train].mean(),
        }

    def ridge_path(self):
        fits = {lam: self.fit(lam=lam) for lam in PENALTIES}
        path_df = pd.DataFrame(
            {"lam": lam, **self.errors(w), "squared_norm": w @ w}
            for lam, w in fits.items()
        )
        return path_df.assign(is_best=path_df.test_mse == path_df.test_mse.min())

    def ridge_cv(self):
        design = self.design[self.train]
        labels = self.labels[self.train]
        fold_masks = [
            brute_force.assign_folds(self.tests.sample_id[self.train]) == fold
            for fold in range(5)
        ]
        errors = [
            np.mean(
                [
                    (
                        design[mask] @ solve(design[~mask], labels[~mask], lam)
                        - labels[mask]
                    )
                    ** 2
                    for mask in fold_masks
                ]
            )
            for lam in PENALTIES
        ]
        return pd.DataFrame(
            {"lam": PENALTIES, "cv_mse": errors, "is_best": errors == min(errors)}
        )


@pytest.fixture(scope="module")
def whole(odd_dir):
    return ConcreteReference(odd_dir, holdout=False)


@pytest.fixture(scope="module")
def split(odd_dir):
    return ConcreteReference(odd_dir, holdout=True)


@pytest.fixture(scope="module")
def cv(split):
    return split.ridge_cv()


def test_least_squares(spark, odd_dir, whole):
    expected = pd.DataFrame({"term": TERM_NAMES[:9], "weight": whole.fit(1)})
    expected["place"] = expected.weight[1:].abs().rank(ascending=False)
    assert_same_rows(concrete.least_squares(spark, odd_dir), expected)


def test_ridge_weights(spark, odd_dir, whole):
    expected = pd.concat(
        pd.DataFrame({"lam": lam, "term": TERM_NAMES, "weight": whole.fit(3, lam)})
        for lam in PENALTIES
    )
    assert_same_rows(concrete.ridge_weights(spark, odd_dir), expected, atol=1e-8)


def test_polynomial_regression(spark, odd_dir, split):
    expected = [
        {"degree": degree, "n_terms": n, **split.errors(split.fit(degree))}
        for degree, n in N_TERMS_BY_DEGREE.items()
    ]
    assert_same_rows(
        concrete.polynomial_regression(spark, odd_dir), pd.DataFrame(expected)
    )


def test_weighted_regression(spark, odd_dir, split):
    expected = pd.concat(
        pd.DataFrame(
            {
                "model": name,
                "term": TERM_NAMES[:9],
                "weight": weights,
                **split.errors(weights),
            }
        )
        for name, weights in {
            "ordinary": split.fit(1),
            "weighted": split.fit_weighted(),
        }.items()
    )
    assert_same_rows(concrete.weighted_regression(spark, odd_dir), expected)


def test_ridge_path(spark, odd_dir, split):
    assert_same_rows(concrete.ridge_path(spark, odd_dir), split.ridge_path())


def test_ridge_cv(spark, odd_dir, cv):
    assert_same_rows(concrete.ridge_cv(spark, odd_dir), cv)


def test_best_ridge_predictions(spark, odd_dir, split, cv):
    lam = cv.lam[cv.is_best].item()
    expected = split.tests.assign(lam=lam, predicted=split.design @ split.fit(3, lam))[
        ~split.train
    ]
    actual = concrete.best_ridge_predictions(spark, odd_dir)
    assert_same_rows(actual, expected[["sample_id", "lam", "csmpa", "predicted"]])


def test_delivery_predictions(spark, whole, tmp_path):
    header, first, second = (
        FEATURES,
        *whole.tests[FEATURES][:2].astype(str).to_numpy().tolist(),
    )
    # These delivery files and their malformed records are synthetic test data.
    files = {
        "measured": [
            [*header, "csMPa", "age"],
            [*first, "junk", "NA\r"],
            [*second, "", ""],
            [""],
            first,
        ],
        "planned": [
            header[::-1],
            first[::-1],
            ["NA", *first[1:]],
            ["1e999", *first[1:]],
            ['"1', *first[1:]],
        ],
        "short": [header[1:], first[1:]],
        "headless": [[""], first],
    }
    lines = [
        {
            "file_name": name,
            "line_no": line_no,
            "dataset": "concrete",
            "line_text": ",".join(fields),
        }
        for name, records in files.items()
        for line_no, fields in enumerate(records, start=1)
    ]
    input_tables = {"csv_lines": pa.Table.from_pylist(lines * 2)}
    made_up.write_tables(
        tmp_path / "both",
        input_tables | {"concrete_tests": made_up.TABLES["concrete_tests"]},
    )
    made_up.write_tables(tmp_path / "lines", input_tables)

    actual = concrete.delivery_predictions(spark, f"{tmp_path}/both", f"{tmp_path}/out")

    lam = whole.ridge_cv().query("is_best").lam.item()
    keys = pd.DataFrame(
        {"file_name": ["measured", "measured", "planned"], "line_no": [2, 3, 2]}
    )
    assert_same_rows(
        actual,
        keys.assign(lam=lam, predicted=whole.design[[0, 1, 0]] @ whole.fit(3, lam)),
    )
    assert_same_rows(
        concrete.delivery_predictions(
            spark, f"{tmp_path}/lines", model_dir=f"{tmp_path}/out"
        ),
        actual,
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/quarantine").drop("status")) == [
        (name, line_no, reason, ",".join(files[name][line_no - 1]))
        for name, line_no, reason in [
            ("headless", 2, "no header line"),
            ("measured", 5, "wrong number of fields"),
            ("planned", 3, "missing value"),
            ("planned", 4, "unreadable value"),
            ("planned", 5, "broken quoting"),
            ("short", 2, "header lacks a column"),
        ]
    ]


def test_study_from_csv_files(spark, odd_dir, split, cv, tmp_path):
    samples = brute_force.load(odd_dir, "concrete_tests").rename(
        columns={"csmpa": "csMPa"}
    )
    (tmp_path / "concrete_tests.csv").mkdir()
    samples[:300].to_csv(tmp_path / "concrete_tests.csv" / "a.csv", index=False)
    samples.iloc[300:, ::-1].to_csv(
        tmp_path / "concrete_tests.csv" / "b.csv", index=False, na_rep="NA"
    )

    summary = concrete.strength_study(spark, str(tmp_path), str(tmp_path / "out"))

    lam = cv.lam[cv.is_best].item()
    models = [
        ("linear", None, split.fit(1)),
        ("poly2", None, split.fit(2)),
        ("poly3", None, split.fit(3)),
        ("ridge_cv", lam, split.fit(3, lam)),
        ("weighted", None, split.fit_weighted()),
    ]
    expected = pd.DataFrame(
        {"model": name, "lam": penalty, **split.errors(w)}
        for name, penalty, w in models
    )
    assert_same_rows(summary, expected)

    reports = {
        path.name: pd.read_parquet(path) for path in (tmp_path / "out").iterdir()
    }
    assert_same_rows(reports["model_summary"], expected)
    assert_same_rows(reports["ridge_cv"], cv)
    assert_same_rows(reports["ridge_path"], split.ridge_path())
    reference_queries = {
        "summary_statistics": sql.SUMMARY_STATISTICS,
        "zero_shares": sql.ZERO_SHARES,
        "correlations": sql.CORRELATION_MATRIX,
        "strength_correlations": sql.TARGET_CORRELATION_RANK,
        "scaling_audit": sql.SCALING_AUDIT,
        "train_age_histogram": sql.TRAIN_AGE_HISTOGRAM,
    }
    for name, query in reference_queries.items():
        assert_same_rows(reports[name], run_sql(odd_dir, query))
    assert reports["completeness"].n_left_out.item() == len(samples) - len(split.tests)
    assert reports["train_age_counts"].n_rows.sum() == split.train.sum()
    assert (
        reports["largest_linear_weight"].term.item()
        == FEATURES[np.abs(split.fit(1)[1:]).argmax()]
    )
    assert len(reports["histograms"]) == 9 * 30
