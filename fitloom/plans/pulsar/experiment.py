"""Preprocessing, training and evaluation helpers for margin classifiers on pulsar candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from fitloom.functions.columns import lookup, signed_label
from fitloom.functions.scores import sign_class
from fitloom.operators import diagnostics, sampling
from fitloom.operators.blocks import RepartitionFn, unshared
from fitloom.operators.descent import (
    HINGE,
    LOGISTIC,
    UNTUNED,
    Descent,
    Loss,
    Progress,
    Tuning,
    descend,
)
from fitloom.operators.evaluation import mark_best, compute_split_accuracies
from fitloom.operators.imputation import compute_medians, fill_nulls
from fitloom.operators.linear import LinearModel, with_scores
from fitloom.operators.scaling import Scaler
from fitloom.sources.catalog import PULSAR_FEATURES as FEATURES
from fitloom.sources.catalog import PULSAR_TEST, PULSAR_TRAIN
from fitloom.sources.tables import read_table

LABEL = "target_class"
LOSSES = (HINGE, LOGISTIC)

# Fraction of the train file used for training, and the epsilon added to standard deviations to avoid division by zero.
TRAIN_SHARE = 0.75
STD_EPSILON = 1e-8
# Number of gradient descent steps, maximum step size, default L2 penalty, and candidate penalties for the sweep.
STEPS = 2000
MAX_STEP_SIZE = 1e-3
PENALTY = 1e-3
PENALTIES = (1e-4, 1e-3, 0.01, 0.1, 1.0, 10.0)
# Number of rows sampled for inspection or plotting.
SAMPLE_SIZE = 3000


def read_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the pulsar train and test files."""
    return read_table(spark, data_dir, PULSAR_TRAIN), read_table(
        spark, data_dir, PULSAR_TEST
    )


def union_train_and_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test data, prepending an `origin` column and renaming the target column to `label`."""
    combined_df = train_df.selectExpr("'train' AS origin", "*").unionByName(
        test_df.selectExpr("'test' AS origin", "*")
    )
    return combined_df.withColumnRenamed(LABEL, "label")


def compute_training_medians(train_df: DataFrame) -> dict[str, float]:
    """Compute each feature's exact median for imputation, defaulting to 0 if the feature has no non-null values."""
    return {
        name: median or 0.0
        for name, median in compute_medians(train_df, FEATURES).items()
    }


def compute_default_step_size(n_rows: int) -> float:
    """Return a step size that decreases with the row count, so gradient descent on the summed loss does not diverge."""
    return min(MAX_STEP_SIZE, 1 / max(n_rows, 1))


def build_margin_descent(
    name: str, loss: Loss, n_rows: int, tuning: Tuning, **fixed_params
) -> Descent:
    """Build a training configuration that minimises the summed loss with an unregularised bias."""
    step_size = compute_default_step_size(n_rows)
    default_descent = Descent(
        name,
        FEATURES,
        "y",
        loss,
        STEPS,
        step_size,
        PENALTY,
        average=False,
        penalize_bias=False,
    )
    return tuning.applied_to(default_descent, **fixed_params)


def is_correct() -> Column:
    """Return a boolean column that is true when the sign of `score` matches the true label `y`."""
    return sign_class(col("score")) == col("y")


def compute_margins(df: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Return one row per input row and model, with its `score` and `margin`. Requires a signed label `y`."""
    return diagnostics.with_margins(with_scores(df, models), "y")


def activity_by_class(margins: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Summarise each model's inactive rows (those beyond the margin) for pulsars, non-pulsars and overall."""
    return diagnostics.margin_activity(
        margins, models, "y", positive_name="pulsar", negative_name="other"
    )


def build_gradient_norm_table(margins: DataFrame) -> DataFrame:
    """Return the margin and gradient norms for each candidate and model."""
    norms_df = diagnostics.with_gradient_norms(margins, FEATURES)
    return norms_df.select(
        "model", "candidate_id", "margin", "x_norm", "hinge_norm", "logistic_norm"
    )


def weight_norm(models: Sequence[LinearModel]) -> Column:
    """Look up the weight norm for each row's `model`."""
    return lookup(
        "model", {model.name: model.norm for model in models}, "double"
    ).alias("weight_norm")


def results(
    df: DataFrame, fits: Sequence[Progress], splits: Sequence[str]
) -> DataFrame:
    """Return each trained model's penalty, accuracy per split and weight norm."""
    models = [fit.model for fit in fits]
    return compute_split_accuracies(
        with_scores(df, models), is_correct(), splits
    ).select(
        "model",
        lookup(
            "model", {fit.descent.name: fit.descent.lam for fit in fits}, "double"
        ).alias("lam"),
        *(f"{split}_accuracy" for split in splits),
        weight_norm(models),
    )


def build_label_noise_table(model_results: DataFrame) -> DataFrame:
    """Compare validation accuracy and weight norm per loss function, given `results` for the clean and noisy models."""
    variants_df = model_results.withColumn(
        "loss_name", expr("replace(model, '_noisy')")
    )
    agg_exprs = []
    for metric, source_column in {
        "accuracy": "validation_accuracy",
        "norm": "weight_norm",
    }.items():
        clean = expr(f"max({source_column}) FILTER (WHERE model = loss_name)")
        noisy = expr(f"max({source_column}) FILTER (WHERE model <> loss_name)")
        change = noisy - clean
        agg_exprs += (
            clean.alias(f"clean_{metric}"),
            noisy.alias(f"noisy_{metric}"),
            change.alias(f"{metric}_change"),
        )
    filtered_df = variants_df.filter(
        col("loss_name").isin([loss.name for loss in LOSSES])
    )
    return filtered_df.groupBy("loss_name").agg(*agg_exprs)


class MarginExperiment:
    """Prepares the train file for margin classifiers and builds their training configurations.

    The data is median-imputed, split 75:25 into train and validation, and standardised using training split
    statistics. `y` is the signed label, and `y_noisy` is a copy with a random 5% of the labels flipped.
    """

    def __init__(
        self,
        train_df: DataFrame,
        tuning: Tuning = UNTUNED,
        share: RepartitionFn = unshared,
    ):
        self.tuning = tuning
        self.medians = compute_training_medians(train_df)
        holdout_split = sampling.build_holdout_split(
            train_df, "candidate_id", TRAIN_SHARE, holdout="validation"
        )
        self.sizes = holdout_split.sizes
        self.raw = split_df = share(holdout_split.assign(train_df, "split"))
        self.train_file = split_df.drop("split")
        self.scaler = Scaler.fit(
            fill_nulls(split_df.filter("split = 'train'"), self.medians),
            FEATURES,
            STD_EPSILON,
        )
        self.rows = self.prepare(split_df)
        self.train = sampling.flip_labels(
            self.rows.filter("split = 'train'"), "candidate_id", "y"
        )

    def prepare(self, candidates: DataFrame) -> DataFrame:
        """Impute and scale candidates with the fitted medians and scaler, and add the signed label `y`."""
        return self.scaler.apply(fill_nulls(candidates, self.medians)).withColumn(
            "y", signed_label(LABEL)
        )

    def with_test(self, test_df: DataFrame) -> DataFrame:
        """Union the train and validation rows with the preprocessed test data as the 'test' split."""
        return self.rows.unionByName(
            self.prepare(test_df).withColumn("split", lit("test"))
        )

    def clean_descents(self, record_losses: bool = False) -> list[Descent]:
        """Build one training configuration per loss function on the clean labels, named after the loss."""
        return [
            self._descent(loss.name, loss, record_losses=record_losses)
            for loss in LOSSES
        ]

    def noisy_descents(self) -> list[Descent]:
        """Build one training configuration per loss function on the noisy labels."""
        return [
            self._descent(f"{loss.name}_noisy", loss, label="y_noisy")
            for loss in LOSSES
        ]

    def sweep_descents(self) -> list[Descent]:
        """Build one logistic training configuration per L2 penalty."""
        return [self._descent(f"sweep_{lam}", LOGISTIC, lam=lam) for lam in PENALTIES]

    def sweep_table(self, sweep_fits: Sequence[Progress]) -> DataFrame:
        """Evaluate the models trained from `sweep_descents`, flagging the best by validation accuracy."""
        results_df = results(self.rows, sweep_fits, ["train", "validation"]).drop(
            "model"
        )
        return mark_best(results_df, desc("validation_accuracy"), "lam")

    def refit(self, sweep_df: DataFrame) -> Progress:
        """Refit the logistic model with the best penalty on the combined train and validation splits."""
        lam = sweep_df.filter("is_best").first().lam
        n_rows = sum(self.sizes.values())
        (fit,) = descend(
            self.rows,
            [
                build_margin_descent(
                    "logistic_best", LOGISTIC, n_rows, self.tuning, lam=lam
                )
            ],
        )
        return fit

    def gradient_sample(self, models: Sequence[LinearModel]) -> DataFrame:
        """Compute margins and gradient norms for a random sample of training rows small enough to plot."""
        return build_gradient_norm_table(
            compute_margins(
                sampling.sample_rows(self.train, "candidate_id", SAMPLE_SIZE), models
            )
        )

    def _descent(self, name: str, loss: Loss, **fixed_params) -> Descent:
        return build_margin_descent(
            name, loss, self.sizes["train"], self.tuning, **fixed_params
        )
