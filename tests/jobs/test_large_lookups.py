"""Test vocabularies and model registries that are too large to inline as a single literal in a query plan."""

import pyarrow as pa
import pytest

from fitloom import streaming
from fitloom.plans import concrete, heart, passengers, pulsar
from fitloom.plans.concrete import sql as concrete_sql
from fitloom.plans.heart import sql as heart_sql
from fitloom.plans.passengers import sql as passenger_sql
from fitloom.plans.pulsar import sql as pulsar_sql
from fitloom.sources import models
from fitloom.streaming import sql as streaming_sql
from tests import made_up
from tests.compare import assert_same_rows, run_sql

N_PLANETS = 5000
N_MODELS = 10_500
ENCODING_JOBS = {
    passengers.preprocess_fit: passenger_sql.FITTED_PREPARATION,
    passengers.one_hot: passenger_sql.ONE_HOT,
    passengers.preprocess_apply: passenger_sql.PREPARED_RECORDS,
    streaming.latest_features: streaming_sql.LATEST_FEATURES,
}
REGISTRY_JOBS = {
    concrete.stored_model_errors: concrete_sql.STORED_MODEL_ERRORS,
    pulsar.loss_and_gradient: pulsar_sql.LOSS_AND_GRADIENT,
    heart.kernel_scores: heart_sql.KERNEL_SCORES,
    heart.decision_surfaces: heart_sql.DECISION_SURFACES,
}


def replace_column(table: pa.Table, name: str, values: list) -> pa.Table:
    return table.set_column(table.column_names.index(name), name, [values])


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    planets = [f"Planet {i * 7 % N_PLANETS}" for i in range(N_PLANETS + 3)]
    feed = made_up.TABLES["passenger_feed"][:30]
    registry = made_up.TABLES["linear_models"]
    choices = [None, "Elsewhere", "Planet 0", *planets[::500]]
    template = registry.to_pylist()[registry["dataset"].to_pylist().index("pulsar")]
    variants = [
        template | {"model": f"model {i}", "bias": i / 1000 - 5}
        for i in range(N_MODELS)
    ]
    tables = {
        "passengers": replace_column(
            made_up.generate_passengers(len(planets), seed=1), "homeplanet", planets
        ),
        "passenger_feed": replace_column(
            feed, "homeplanet", [choices[n % 14] for n in feed["record_id"].to_pylist()]
        ),
        "linear_models": pa.Table.from_pylist(variants, registry.schema),
        "pulsar_test": made_up.TABLES["pulsar_test"][:20],
    }
    data_dir = tmp_path_factory.mktemp("large")
    made_up.write_tables(data_dir, tables)
    return str(data_dir)


@pytest.fixture
def group_sizes(monkeypatch):
    """Record the number of models in each group fetched from the registry."""
    sizes = []
    original_fetch = models.ModelRegistry._fetch

    def fetch_spy(registry, group):
        sizes.append(len(fetched_models := original_fetch(registry, group)))
        return fetched_models

    monkeypatch.setattr(models.ModelRegistry, "_fetch", fetch_spy)
    return sizes


@pytest.mark.parametrize("job", ENCODING_JOBS)
def test_encodes_high_cardinality_categories(spark, large_dir, job):
    assert_same_rows(job(spark, large_dir), run_sql(large_dir, ENCODING_JOBS[job]))


def test_ranks_large_model_registry_in_groups(spark, large_dir, group_sizes):
    assert_same_rows(
        pulsar.stored_model_ranking(spark, large_dir),
        run_sql(large_dir, pulsar_sql.STORED_MODEL_RANKING),
    )
    assert sum(group_sizes) == N_MODELS > max(group_sizes)


@pytest.mark.parametrize("job", REGISTRY_JOBS)
def test_applies_oversized_models_in_separate_groups(
    spark, odd_dir, monkeypatch, group_sizes, job
):
    monkeypatch.setattr(models, "MAX_GROUP_BYTES", 1)
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, REGISTRY_JOBS[job]))
    assert len(group_sizes) > 1 and set(group_sizes) == {1}
