"""Tests for the command-line interface."""

import pandas as pd
import pytest

from fitloom import cli


@pytest.fixture
def run(spark, monkeypatch, sample_dir, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)
    return lambda *args: cli.main(
        [*args, "--input", sample_dir, "--output", str(tmp_path)]
    )


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(job_name in help_text for job_name in cli.jobs())


@pytest.mark.parametrize(
    ("arguments", "table"),
    [
        (["passengers.preview"], "result"),
        (["passengers.three_way_split"], "split_balance"),
        (["streaming.score_candidates", "--files-per-batch", "1"], "scores"),
    ],
)
def test_jobs_write_to_the_output_folder(run, tmp_path, arguments, table):
    run(*arguments)
    assert len(pd.read_parquet(tmp_path / table))


def test_hyperparameters_are_passed_to_gradient_descent(run, sample_dir, tmp_path):
    run("pulsar.hinge_fit", "--steps", "1", "--step-size", "0.5", "--penalty", "0")
    labels = pd.read_parquet(f"{sample_dir}/pulsar_train.parquet").target_class
    weights = pd.read_parquet(tmp_path / "result").set_index("term").weight
    assert weights["bias"] == 0.5 * (2 * (labels == 1) - 1).sum()


def test_each_run_uses_its_own_hyperparameters(run, tmp_path):
    run(
        "pulsar.train_and_publish",
        "--run",
        "long,hinge,0,0.5,1",
        "--run",
        "short, smooth,logistic,0,0.25,1",
    )
    biases = pd.read_parquet(tmp_path / "linear_models.parquet").set_index("model").bias
    assert biases["long"] == pytest.approx(4 * biases["short, smooth"]) != 0


def test_batch_job_rejects_trigger_interval(run):
    with pytest.raises(SystemExit):
        run("passengers.preview", "--every", "1 minute")
