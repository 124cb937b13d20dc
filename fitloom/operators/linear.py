"""Linear models and multi-model scoring in a single scan."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, get, lit

from fitloom.functions.columns import typed_literal, create_local_dataframe, quote
from fitloom.operators.scaling import Scaler

MODEL_TYPE = "struct<name string, bias double, weights array<double>, means array<double>, scales array<double>>"


@dataclass(frozen=True)
class LinearModel:
    """A linear model that scores a row as bias + dot(weights, features).

    A model with a `scaler` expects raw features: it standardises them and imputes nulls with the mean.
    """

    name: str
    features: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float
    scaler: Scaler | None = None

    @property
    def norm(self) -> float:
        """The L2 norm of the weights, excluding the bias."""
        return math.hypot(*self.weights)

    def weight(self, feature: str) -> float:
        """Return the weight of a feature, or 0 if the model does not use it."""
        return (
            self.weights[self.features.index(feature)]
            if feature in self.features
            else 0.0
        )

    def to_frame(
        self, spark: SparkSession, display_names: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return a (term, weight) row for the bias and each feature, using `display_names` where provided."""
        terms = [
            "bias",
            *((display_names or {}).get(feature, feature) for feature in self.features),
        ]
        return create_local_dataframe(
            spark, zip(terms, [self.bias, *self.weights]), "term string, weight double"
        )


def rank_weights(weights: Mapping[str, float]) -> list[tuple[int, str, float]]:
    """Return (rank, term, weight) by descending absolute weight. Ranks start at 1 and ties keep their input order."""
    ranked = sorted(weights.items(), key=lambda item: -abs(item[1]))
    return [(rank, term, weight) for rank, (term, weight) in enumerate(ranked, start=1)]


def with_scores(df: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Return one row per input row and model, with `model` and `score` columns added.

    The models are embedded in the plan as one literal, which avoids a join and keeps the generated code size
    independent of the model count. If any model has a scaler, the feature columns are replaced by each model's
    scaled inputs.
    """
    return with_group_scores(df, [models], lit(0))


def with_group_scores(
    df: DataFrame, model_groups: Sequence[Sequence[LinearModel]], group_index: Column
) -> DataFrame:
    """Like `with_scores`, but score each row only with its group's models. Rows with no models are dropped."""
    models = [model for group in model_groups for model in group]
    features = list(
        dict.fromkeys(feature for model in models for feature in model.features)
    )
    model_structs = [
        [_to_model_struct(model, features) for model in group] for group in model_groups
    ]
    exploded_df = df.withColumn(
        "_model",
        explode(
            get(
                typed_literal(model_structs, f"array<array<{MODEL_TYPE}>>"), group_index
            )
        ),
    )
    if any(model.scaler for model in models):
        exploded_df = exploded_df.withColumns(
            {
                name: expr(
                    f"coalesce(({quote(name)} - _model.means[{index}]) / _model.scales[{index}], 0D)"
                )
                for index, name in enumerate(features)
            }
        )
    products = [
        f"_model.weights[{index}] * {quote(name)}"
        for index, name in enumerate(features)
    ]
    score = expr(" + ".join([*products, "_model.bias"]))
    return exploded_df.withColumns({"model": expr("_model.name"), "score": score}).drop(
        "_model"
    )


def _to_model_struct(model: LinearModel, features: Sequence[str]) -> dict:
    scaler = model.scaler or Scaler((), (), ())
    means = dict(zip(scaler.columns, scaler.means))
    scales = dict(zip(scaler.columns, scaler.scales))
    return {
        "name": model.name,
        "bias": model.bias,
        "weights": [model.weight(feature) for feature in features],
        "means": [means.get(feature, 0.0) for feature in features],
        "scales": [scales.get(feature, 1.0) for feature in features],
    }
