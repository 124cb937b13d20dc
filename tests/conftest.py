"""Shared fixtures for a small local Spark session and the test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from fitloom.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        # Use four cores and retry a failed task once, to mimic a cluster.
        "spark.master": "local[4,2]",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("fitloom tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def collected_bytes(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the size in bytes of the summaries collected to the driver in each pass over the row blocks."""
    sizes, df_class = [], type(spark.range(0))
    original_to_arrow = df_class.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        if "summary" in table.column_names:
            sizes.append(table["summary"].nbytes)
        return table

    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    return sizes


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest provided sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small synthetic tables with many edge-case rows and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    made_up.write_tables(data_dir, made_up.TABLES)
    return str(data_dir)
