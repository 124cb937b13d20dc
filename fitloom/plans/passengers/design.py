"""Feature engineering and training configuration for the passenger models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from fitloom.operators import profiling, sampling
from fitloom.operators.blocks import RepartitionFn, unshared
from fitloom.operators.descent import (
    CROSS_ENTROPY,
    UNTUNED,
    Descent,
    SmoothLoss,
    Tuning,
)
from fitloom.operators.features import pairwise_products, total_features
from fitloom.operators.preprocessing import ColumnRoles, Preprocessor
from fitloom.operators.scaling import Scaler
from fitloom.sources.catalog import SPENDS

LABEL = "transported"
ROLES = ColumnRoles(
    numbers=("age", *SPENDS),
    flags=("cryosleep", "vip"),
    categories={"homeplanet": "HP_", "destination": "Dst_"},
)
ZERO_SPEND = "ZeroSpend"
LOG_SPEND = "LogSpend"
SPLITS = ("train", "validation", "test")

# Default iteration count and learning rate for gradient descent.
STEPS = 1000
STEP_SIZE = 0.1


def build_sigmoid_descent(
    name: str,
    features: tuple[str, ...],
    tuning: Tuning,
    loss: SmoothLoss = CROSS_ENTROPY,
    steps: int = STEPS,
    **fixed_params
) -> Descent:
    """Configure gradient descent on the mean loss, with the bias regularised like any other weight."""
    default_config = Descent(
        name, features, LABEL, loss, steps, STEP_SIZE, average=True, penalize_bias=True
    )
    return tuning.applied_to(default_config, **fixed_params)


def compute_class_balance_by_split(df: DataFrame) -> DataFrame:
    """Return each split's row count and the fraction of its labelled passengers who were transported."""
    rates_df = profiling.with_class_rates(
        profiling.compute_class_counts(df, LABEL, ["split"])
    )
    return rates_df.selectExpr(
        "split", "n_rows", "n_labelled", "positive_rate AS transported_rate"
    )


class PassengerDesignMatrix:
    """Design matrix of labelled passengers: imputed, encoded, split 60:20:20 and standardised on the training set.

    Provides three nested feature sets: `base`; `engineered`, which adds a zero-spend flag and the log of total
    spend; and `full`, which adds pairwise interactions between the spend columns.
    """

    def __init__(
        self,
        passengers: DataFrame,
        tuning: Tuning = UNTUNED,
        share: RepartitionFn = unshared,
    ):
        self.spark = passengers.sparkSession
        self.tuning = tuning
        preprocessor = Preprocessor.fit(passengers, ROLES)
        labelled_df = passengers.filter(isnotnull(LABEL)).select(
            "passengerid", *ROLES.columns, LABEL
        )
        self.raw = share(
            sampling.three_way_split(labelled_df, "passengerid").assign(
                labelled_df, "split"
            )
        )

        _, zero_spend, log_spend = total_features(SPENDS)
        unscaled_df = preprocessor.apply(self.raw).withColumns(
            {ZERO_SPEND: zero_spend, LOG_SPEND: log_spend}
        )
        scaler = Scaler.fit(
            unscaled_df.filter("split = 'train'"), [*preprocessor.features, LOG_SPEND]
        )
        interactions = pairwise_products(SPENDS, "Spend_inter_")

        self.base = preprocessor.features
        self.engineered = (*self.base, ZERO_SPEND, LOG_SPEND)
        self.full = (*self.engineered, *interactions)
        self.names = {
            feature: feature for feature in self.full
        } | preprocessor.indicator_names
        self.rows = scaler.apply(unscaled_df).withColumns(interactions)

    def split(self, name: str) -> DataFrame:
        """Return the rows of the named split, one of `SPLITS`."""
        return self.rows.filter(col("split") == name)
