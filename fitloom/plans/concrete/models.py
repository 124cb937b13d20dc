"""Least-squares models of concrete strength, fitted on samples with no missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fitloom.functions.columns import create_local_dataframe
from fitloom.operators.evaluation import (
    fill_missing_models,
    mark_best,
    mean_squared_error,
)
from fitloom.operators.least_squares import (
    Factor,
    PolynomialModel,
    merge_factors,
    compute_qr_factors,
)
from fitloom.operators.linear import LinearModel, rank_weights, with_scores
from fitloom.plans.concrete.experiment import (
    FEATURES,
    MAX_DEGREE,
    PENALTIES,
    STRENGTH,
    StrengthExperiment,
    filter_complete_tests,
    standardise_tests,
)
from fitloom.sources.catalog import CONCRETE_TESTS
from fitloom.sources.models import load_linear_registry
from fitloom.sources.tables import read_table


def ranked_weights(spark: SparkSession, model: PolynomialModel) -> DataFrame:
    """Return the model's weights ranked by absolute value. The bias has a null rank."""
    weights = model.terms
    bias = weights.pop("bias")
    rows = [
        ("bias", bias, None),
        *((term, weight, rank) for rank, term, weight in rank_weights(weights)),
    ]
    return create_local_dataframe(spark, rows, "term string, weight double, place int")


def _factorise_full_table(spark: SparkSession, data_dir: str, degree: int) -> Factor:
    scaled_df = standardise_tests(read_table(spark, data_dir, CONCRETE_TESTS))
    return merge_factors(
        compute_qr_factors(scaled_df, FEATURES, STRENGTH, degree).values()
    )


def least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model on all samples and rank the features by their standardised weights."""
    return ranked_weights(spark, _factorise_full_table(spark, data_dir, degree=1).fit())


def ridge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights of cubic ridge models fitted on all samples, showing shrinkage as the penalty increases."""
    models = _factorise_full_table(spark, data_dir, MAX_DEGREE).fit_ridge(PENALTIES)
    rows = [
        (lam, term, weight)
        for lam, model in models.items()
        for term, weight in model.terms.items()
    ]
    return create_local_dataframe(spark, rows, "lam double, term string, weight double")


def polynomial_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test MSE for degrees one to three. A widening gap indicates overfitting."""
    experiment = StrengthExperiment(read_table(spark, data_dir, CONCRETE_TESTS))
    models = [experiment.train.fit(degree) for degree in range(1, MAX_DEGREE + 1)]
    rows = [
        (model.degree, len(model.weights), *experiment.errors(model))
        for model in models
    ]
    return create_local_dataframe(
        spark, rows, "degree int, n_terms int, train_mse double, test_mse double"
    )


def weighted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the coefficients and MSE of ordinary least squares with a fit that weights all ages equally."""
    experiment = StrengthExperiment(
        read_table(spark, data_dir, CONCRETE_TESTS), degree=1
    )
    models = {
        "ordinary": experiment.train.fit(),
        "weighted": experiment.fit_age_weighted(),
    }
    rows = [
        (name, term, weight, *experiment.errors(model))
        for name, model in models.items()
        for term, weight in model.terms.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "model string, term string, weight double, train_mse double, test_mse double",
    )


def ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cubic ridge model's train MSE, test MSE and squared weight norm for each of seven penalties."""
    return StrengthExperiment(read_table(spark, data_dir, CONCRETE_TESTS)).ridge_path()


def ridge_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cubic model's ridge penalty by five-fold cross-validation on the training set only."""
    return StrengthExperiment(
        read_table(spark, data_dir, CONCRETE_TESTS), with_folds=True
    ).ridge_cv()


def best_ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict on the test set with the cubic ridge model, refitted with its cross-validated penalty."""
    experiment = StrengthExperiment(
        read_table(spark, data_dir, CONCRETE_TESTS), with_folds=True
    )
    lam = experiment.best_penalty
    test_df = experiment.scaler.apply(experiment.raw.filter("split = 'test'"))
    return test_df.select(
        "sample_id",
        lit(lam).alias("lam"),
        STRENGTH,
        experiment.ridge_models[lam].prediction().alias("predicted"),
    )


def stored_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE of every stored strength model on all samples and flag the best model."""
    samples_df = filter_complete_tests(read_table(spark, data_dir, CONCRETE_TESTS))
    metrics = count("*").alias("n_rows"), mean_squared_error(
        col("score"), col(STRENGTH)
    ).alias("mse")

    def evaluate_models(models: list[LinearModel]) -> DataFrame:
        return fill_missing_models(
            with_scores(samples_df, models).groupBy("model").agg(*metrics),
            models,
            ["n_rows"],
        )

    return mark_best(
        load_linear_registry(spark, data_dir, "concrete", FEATURES).apply(
            evaluate_models
        ),
        "mse",
        "model",
    )
