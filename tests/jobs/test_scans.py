"""Test that a study's reports share source table scans."""

from functools import partial

import pytest

from fitloom.operators.descent import Tuning
from fitloom.plans import concrete, heart, passengers, pulsar
from fitloom.sources import tables
from tests import made_up

SINGLE_STEP_TUNING = Tuning(steps=1)
STUDIES = {
    "concrete_tests": (concrete.strength_study, 10),
    "passengers": (partial(passengers.transport_study, tuning=SINGLE_STEP_TUNING), 11),
    "heart_exams": (heart.kernel_study, 5),
    "pulsar_train": (partial(pulsar.margin_study, tuning=SINGLE_STEP_TUNING), 9),
}


@pytest.mark.parametrize("source", STUDIES)
def test_study_stays_within_source_scan_limit(spark, odd_dir, monkeypatch, source):
    rows_read = spark.sparkContext.accumulator(0)
    conform = tables.conform

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def conform_with_row_count(df, dataset):
        return conform(
            df.mapInArrow(count_rows, df.schema) if dataset.name == source else df,
            dataset,
        )

    monkeypatch.setattr(tables, "conform", conform_with_row_count)
    study, max_scans = STUDIES[source]
    study(spark, odd_dir)
    assert 1 <= rows_read.value / made_up.TABLES[source].num_rows <= max_scans
