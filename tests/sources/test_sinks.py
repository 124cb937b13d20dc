"""Tests that sinks never overwrite files and recover from interrupted writes."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from fitloom import storage
from fitloom.functions.columns import create_local_dataframe
from fitloom.operators.descent import LOGISTIC, Descent, descend
from fitloom.sources.models import TrainingCheckpoint
from fitloom.sources.sinks import AppendTable, UpsertTable, Reports, VersionedTable
from tests.compare import rows_of

SCHEMA = "key string, version int"


def test_save_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        storage.save(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def make_fake_session(master, conf):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_requires_checkpoint_dir():
    assert (
        storage.get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_fake_session("yarn", {}))


def test_incomplete_version_is_neither_read_nor_reused(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.latest() is None
    table.publish(spark.range(1))
    (tmp_path / "0000000001-full").mkdir()
    assert table.latest().count() == 1
    table.publish(spark.range(2))
    assert table.latest().count() == 2
    assert not list((tmp_path / "0000000001-full").iterdir())


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, ["key"])
    df = create_local_dataframe(spark, [("a", 1), ("b", 1)], SCHEMA)
    table.append_new(df)
    # Simulate a writer killed between task commit and job commit.
    for part_file in list(tmp_path.rglob("part-*")):
        task_dir = (
            part_file.parent / "_temporary" / "0" / "task_202501010000_0001_m_000000"
        )
        task_dir.mkdir(parents=True, exist_ok=True)
        part_file.rename(task_dir / part_file.name)
    assert rows_of(table.read()) == []
    table.append_new(df)
    assert rows_of(table.read()) == [("a", 1), ("b", 1)]


def test_out_of_order_upserts_keep_latest_record_across_compactions(spark, tmp_path):
    table = UpsertTable(
        VersionedTable(spark, str(tmp_path)),
        SCHEMA,
        ["key"],
        ["version"],
        max_changes=2,
    )
    assert rows_of(table.read()) == []
    expected = {}
    for key, version in [("a", 2), ("b", 1), ("a", 1), ("c", 1), ("b", 3), ("a", 2)]:
        table.upsert(create_local_dataframe(spark, [(key, version), (key, 0)], SCHEMA))
        expected[key] = max(version, expected.get(key, 0))
        assert rows_of(table.read()) == sorted(expected.items())
    assert len(list(tmp_path.glob("*-full"))) == 2


def test_background_report_failure_fails_the_job(spark, tmp_path):
    with pytest.raises(AnalysisException), Reports(spark, str(tmp_path)) as reports:
        reports.start(
            good=lambda: spark.range(2), bad=lambda: spark.range(2).select("absent")
        )
        assert reports["good"].count() == 2


def test_reports_fail_fast_on_existing_output(spark, tmp_path):
    with Reports(spark, str(tmp_path)) as reports:
        reports.save("summary", spark.range(1))
    with pytest.raises(FileExistsError):
        Reports(spark, str(tmp_path))


def test_resume_rejects_changed_settings_or_row_count(spark, tmp_path):
    train_df = spark.range(10).selectExpr("id / 10 AS x", "id % 2 AS y")
    saved_config, changed_config = (
        Descent("model", ("x",), "y", LOGISTIC, steps, step_size=0.1)
        for steps in (1, 2)
    )
    checkpoint = TrainingCheckpoint(spark, str(tmp_path))
    descend(train_df, [saved_config], after_pass=checkpoint.save)
    with pytest.raises(ValueError, match="other settings"):
        checkpoint.load([changed_config])
    with pytest.raises(ValueError, match="10 training rows"):
        descend(
            train_df.filter("x > 0"),
            [saved_config],
            resume=checkpoint.load([saved_config]),
        )
