"""Incrementally fit a linear strength model on a stream of concrete tests."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.columns import create_local_dataframe
from fitloom.operators.least_squares import Factor, merge_factors, compute_qr_factors
from fitloom.plans.concrete.experiment import FEATURES, STRENGTH, filter_complete_tests
from fitloom.sources.catalog import CONCRETE_TESTS
from fitloom.sources.sinks import VersionedTable, resolve_output_folder
from fitloom.sources.tables import stream_table
from fitloom.streaming.runner import ONCE, Pace, run_stream

MODEL_SCHEMA = (
    "term string, weight double, fit_mean double, fit_scale double, n_rows bigint"
)
VERSION_SCHEMA = f"{MODEL_SCHEMA}, batch_id bigint, factor array<array<double>>"


class IncrementalRegression:
    """A versioned regression model. Each version stores the cumulative QR factor and the last merged batch ID."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.versions = VersionedTable(spark, folder)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of complete test records and publish the model. Skip batches already merged."""
        latest_df = self.versions.latest()
        state = None if latest_df is None else latest_df.first()
        if state is not None and state.batch_id >= batch_id:
            return
        factors = list(compute_qr_factors(batch_df, FEATURES, STRENGTH).values())
        if not factors:
            return
        if state is not None:
            factors.append(
                replace(factors[0], r=np.array(state.factor), n_rows=state.n_rows)
            )
        self._publish(merge_factors(factors), batch_id)

    def _publish(self, factor: Factor, batch_id: int) -> None:
        scaler, scaled_factor = factor.standardise()
        terms = zip(
            scaled_factor.fit().terms.items(),
            [None, *scaler.means],
            [None, *scaler.scales],
        )
        rows = [
            (*term, mean, scale, factor.n_rows, batch_id, factor.r.tolist())
            for term, mean, scale in terms
        ]
        self.versions.publish(create_local_dataframe(self.spark, rows, VERSION_SCHEMA))

    def model(self) -> DataFrame:
        """Return the current model, or an empty DataFrame if no complete test record has been processed."""
        latest_df = self.versions.latest()
        return (
            create_local_dataframe(self.spark, [], MODEL_SCHEMA)
            if latest_df is None
            else latest_df.drop("batch_id", "factor")
        )


def update_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, pace: Pace = ONCE
) -> DataFrame:
    """Publish the scaler and least-squares weights to the `model` table after each micro-batch.

    The result is equivalent to a batch fit on all test records, without rereading earlier data.
    """
    folder = resolve_output_folder(spark, output_dir, "strength-model")
    regression = IncrementalRegression(spark, f"{folder}/model")
    tests_df = filter_complete_tests(
        stream_table(spark, data_dir, CONCRETE_TESTS, pace.files_per_batch)
    )
    run_stream(spark, tests_df.writeStream.foreachBatch(regression.add), folder, pace)
    return regression.model()
