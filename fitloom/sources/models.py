"""Read and write models and training checkpoints as Parquet tables."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from fitloom import storage
from fitloom.functions.columns import create_local_dataframe
from fitloom.operators.descent import Descent, Progress
from fitloom.operators.kernels import Kernel, KernelModel, PolynomialKernel, RbfKernel
from fitloom.operators.least_squares import PolynomialModel, RidgeModel
from fitloom.operators.linear import LinearModel
from fitloom.operators.preprocessing import ColumnRoles, Preprocessor
from fitloom.operators.ranking import add_row_numbers
from fitloom.operators.scaling import Scaler
from fitloom.sources.catalog import KERNEL_MODELS, LINEAR_MODELS, SchemaError
from fitloom.sources.sinks import VersionedTable
from fitloom.sources.tables import read_table

# Models are serialised with every task, so a registry is processed in groups of roughly this size.
MAX_GROUP_BYTES = 2 << 20

RIDGE_SCHEMA = (
    "features array<string>, means array<double>, scales array<double>, "
    "lam double, degree int, terms array<string>, weights array<double>"
)


@dataclass(frozen=True)
class ModelRegistry[Model]:
    """An arbitrarily large table of stored models, with a parser that converts a row to a model."""

    stored: DataFrame
    parse: Callable[[Row], Model]

    def named(self, name: str) -> Model:
        """Load a single model by name without collecting the others."""
        row = self.stored.filter(col("model") == name).first()
        if row is None:
            raise LookupError(f"There is no stored model '{name}'.")
        return self.parse(row)

    def apply(self, job: Callable[[list[Model]], DataFrame]) -> DataFrame:
        """Run `job` over all models and combine the results, holding one group of models in memory at a time."""
        n_models, max_model_bytes = self.stored.selectExpr(
            "count(*)", "max(octet_length(to_json(struct(*))))"
        ).first()
        group_size = max(MAX_GROUP_BYTES // (max_model_bytes or 1), 1)
        if n_models <= group_size:
            return job(self._fetch(self.stored))

        spark = self.stored.sparkSession
        numbered_df = storage.stage(
            add_row_numbers(self.stored, "place", ["model"]), "registry"
        )
        folder = storage.generate_temp_path(spark, "by-model-group")
        for start in range(1, n_models + 1, group_size):
            result_df = job(
                self._fetch(
                    numbered_df.filter(
                        col("place").between(start, start + group_size - 1)
                    )
                )
            )
            result_df.write.parquet(f"{folder}/{start}")
        return spark.read.schema(result_df.schema).parquet(
            folder, recursiveFileLookup=True
        )

    def _fetch(self, group: DataFrame) -> list[Model]:
        return [
            self.parse(row)
            for row in sorted(group.collect(), key=lambda row: row.model)
        ]


def load_linear_registry(
    spark: SparkSession, data_dir: str, dataset: str, features: Sequence[str]
) -> ModelRegistry[LinearModel]:
    """Load the linear model registry for a dataset. Stored arrays must follow the order of `features`."""

    def parse_model(row: Row) -> LinearModel:
        weights = _parse_feature_values(row, "weights", features)
        return LinearModel(
            row.model, tuple(features), weights, row.bias, _parse_scaler(row, features)
        )

    return ModelRegistry(
        read_table(spark, data_dir, LINEAR_MODELS).filter(col("dataset") == dataset),
        parse_model,
    )


def write_linear_models(
    spark: SparkSession, folder: str, dataset: str, models: Sequence[LinearModel]
) -> None:
    """Write linear models for `load_linear_registry`. Each model must have a scaler."""
    rows = [
        (
            model.name,
            dataset,
            model.bias,
            model.weights,
            model.scaler.means,
            model.scaler.scales,
        )
        for model in models
    ]
    create_local_dataframe(spark, rows, LINEAR_MODELS.schema).write.parquet(
        f"{folder}/{LINEAR_MODELS.name}.parquet"
    )


def write_ridge_model(spark: SparkSession, folder: str, model: RidgeModel) -> None:
    """Write a ridge model to the single-row `ridge_model` table, including the term name for each weight."""
    scaler = model.scaler
    polynomial = model.polynomial
    row = (
        scaler.columns,
        scaler.means,
        scaler.scales,
        model.lam,
        polynomial.degree,
        *zip(*polynomial.terms.items()),
    )
    create_local_dataframe(spark, [row], RIDGE_SCHEMA).write.parquet(
        f"{folder}/ridge_model"
    )


def read_ridge_model(spark: SparkSession, folder: str) -> RidgeModel:
    """Read the model written by `write_ridge_model`."""
    row = spark.read.schema(RIDGE_SCHEMA).parquet(f"{folder}/ridge_model").first()
    scaler = Scaler(tuple(row.features), tuple(row.means), tuple(row.scales))
    return RidgeModel(
        scaler,
        row.lam,
        PolynomialModel(scaler.columns, row.degree, np.array(row.weights)),
    )


def write_preprocessor(
    spark: SparkSession, folder: str, preprocessor: Preprocessor
) -> None:
    """Write a fitted preprocessor as a new version of the `preparation` table."""
    VersionedTable(spark, f"{folder}/preparation").publish(preprocessor.to_frame(spark))


def read_preprocessor(
    spark: SparkSession, folder: str, roles: ColumnRoles
) -> Preprocessor | None:
    """Return the latest preprocessor written by `write_preprocessor`, if any."""
    state_df = VersionedTable(spark, f"{folder}/preparation").latest()
    return None if state_df is None else Preprocessor.from_frame(state_df, roles)


def load_kernel_registry(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> ModelRegistry[KernelModel]:
    """Load the registry of two-feature kernel models."""

    def parse_model(row: Row) -> KernelModel:
        centres = np.array([(centre.u, centre.v) for centre in row.centers]).reshape(
            -1, 2
        )
        coefficients = np.array([centre.coef for centre in row.centers])
        scaler = _parse_scaler(row, features)
        return KernelModel(
            row.model,
            tuple(features),
            _parse_kernel(row),
            centres,
            coefficients,
            row.bias,
            scaler,
        )

    return ModelRegistry(read_table(spark, data_dir, KERNEL_MODELS), parse_model)


def write_kernel_models(
    spark: SparkSession, folder: str, models: Sequence[KernelModel]
) -> None:
    """Write two-feature kernel models for `load_kernel_registry`. Each model must have a scaler."""
    rows = []
    for model in models:
        kernel, scaler = model.kernel, model.scaler
        kernel_type, degree = (
            ("rbf", None) if isinstance(kernel, RbfKernel) else ("poly", kernel.degree)
        )
        terms = np.column_stack([model.centres, model.coefficients]).tolist()
        centres = [{"u": u, "v": v, "coef": coefficient} for u, v, coefficient in terms]
        rows.append(
            (
                model.name,
                kernel_type,
                kernel.gamma,
                degree,
                model.bias,
                scaler.means,
                scaler.scales,
                centres,
            )
        )
    create_local_dataframe(spark, rows, KERNEL_MODELS.schema).write.parquet(
        f"{folder}/{KERNEL_MODELS.name}.parquet"
    )


def _parse_feature_values(
    row: Row, name: str, features: Sequence[str]
) -> tuple[float, ...]:
    if len(row[name]) != len(features):
        raise SchemaError(
            f"Model '{row.model}' has {len(row[name])} {name} for {len(features)} features."
        )
    return tuple(row[name])


def _parse_scaler(row: Row, features: Sequence[str]) -> Scaler:
    return Scaler(
        tuple(features),
        _parse_feature_values(row, "means", features),
        _parse_feature_values(row, "scales", features),
    )


def _parse_kernel(row: Row) -> Kernel:
    if row.kernel == "rbf":
        return RbfKernel(row.gamma)
    if row.kernel == "poly" and row.degree is not None and row.degree >= 0:
        return PolynomialKernel(row.gamma, row.degree)
    raise SchemaError(
        f"Model '{row.model}' has an unknown kernel: '{row.kernel}' of degree {row.degree}."
    )


class TrainingCheckpoint:
    """Checkpoint gradient descent progress so an interrupted run can resume from its last completed pass."""

    SCHEMA = "model string, settings string, n_rows bigint, visited int, weights array<double>, objectives array<double>"

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = VersionedTable(spark, folder)

    def save(self, states: Sequence[Progress]) -> None:
        """Publish the weights and training history in a single version to keep them consistent."""
        rows = [
            (
                state.descent.name,
                _serialise_settings(state.descent),
                state.n_rows,
                state.visited,
                state.weights,
                state.objectives,
            )
            for state in states
        ]
        self.versions.publish(
            create_local_dataframe(self.versions.spark, rows, self.SCHEMA)
        )

    def load(self, descents: Sequence[Descent]) -> dict[str, Progress]:
        """Return the latest checkpointed progress for the given runs, keyed by model name."""
        latest_df = self.versions.latest()
        rows_by_model = (
            {} if latest_df is None else {row.model: row for row in latest_df.collect()}
        )
        states = {}
        for descent in descents:
            if row := rows_by_model.get(descent.name):
                if row.settings != _serialise_settings(descent):
                    raise ValueError(
                        f"'{descent.name}' was saved with other settings: {row.settings}"
                    )
                states[row.model] = Progress(
                    descent,
                    row.n_rows,
                    np.array(row.weights),
                    row.visited,
                    row.objectives,
                )
        return states


def _serialise_settings(descent: Descent) -> str:
    return json.dumps(asdict(descent) | {"loss": descent.loss.name}, sort_keys=True)
