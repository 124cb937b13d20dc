"""Test that streaming jobs match batch results regardless of batching, input order, restarts and replays."""

import numpy as np
import pandas as pd
import pytest

from fitloom import streaming
from fitloom.sources.catalog import CONCRETE_FEATURES
from fitloom.streaming import sql
from fitloom.streaming.runner import STATE_STORE_PROVIDER_KEY, Pace
from tests import brute_force, made_up
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(params=["flat", "partitioned"])
def run_in_instalments(request, spark, tmp_path):
    """Stream a table as three files or partitions over two runs, simulating a crash just before the first commit."""
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def write_batch(name, rows, batch_id):
        made_up.add_file(
            data_dir,
            name,
            rows,
            batch_id,
            f"day={batch_id}" if request.param == "partitioned" else "",
        )

    def run(job, name, table):
        batch_size = table.num_rows // 3
        write_batch(name, table[:batch_size], 0)
        job(spark, str(data_dir), str(output_dir))
        for commit_file in (output_dir / "checkpoint" / "commits").glob("*0*"):
            commit_file.unlink()
        write_batch(name, table[batch_size : 2 * batch_size], 1)
        write_batch(name, table[2 * batch_size :], 2)
        return job(spark, str(data_dir), str(output_dir), Pace(files_per_batch=1))

    return run


def test_exam_lines_are_buffered_until_late_headers_arrive(
    run_in_instalments, odd_dir, tmp_path
):
    lines = made_up.TABLES["csv_lines"].sort_by([("line_no", "descending")])
    result = run_in_instalments(streaming.ingest_exams, "csv_lines", lines)
    expected = run_sql(odd_dir, sql.LOADED_EXAMS)
    assert_same_rows(result, expected)
    accepted = expected.to_pandas().query("status == 'ok'").drop(columns="status")
    assert_same_rows(
        pd.read_parquet(tmp_path / "out" / "accepted").drop(columns="load"), accepted
    )


def test_candidates_are_scored_exactly_once(run_in_instalments, odd_dir, tmp_path):
    made_up.add_file(
        tmp_path / "in", "linear_models", made_up.TABLES["linear_models"], 0
    )
    candidates = made_up.TABLES["pulsar_test"]
    result = run_in_instalments(streaming.score_candidates, "pulsar_test", candidates)
    assert_same_rows(result, run_sql(odd_dir, sql.CANDIDATE_SCORES))


def test_latest_features_reuses_initial_preprocessor(
    run_in_instalments, odd_dir, tmp_path
):
    def run_then_append_training_rows(*args):
        result = streaming.latest_features(*args)
        made_up.add_file(
            tmp_path / "in", "passengers", made_up.generate_passengers(50, seed=99), 1
        )
        return result

    made_up.add_file(tmp_path / "in", "passengers", made_up.TABLES["passengers"], 0)
    feed = made_up.TABLES["passenger_feed"]
    result = run_in_instalments(run_then_append_training_rows, "passenger_feed", feed)
    assert_same_rows(result, run_sql(odd_dir, sql.LATEST_FEATURES))


def test_daily_profile_counts_late_and_duplicate_records_once(
    spark, run_in_instalments, odd_dir
):
    feed = made_up.TABLES["passenger_feed"]
    result = run_in_instalments(streaming.daily_profile, "passenger_feed", feed)
    assert_same_rows(result, run_sql(odd_dir, sql.DAILY_PROFILE))
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


@pytest.mark.parametrize("constant_water", [False, True])
def test_incremental_regression_matches_batch_fit(
    run_in_instalments, tmp_path, constant_water
):
    table = made_up.TABLES["concrete_tests"]
    if constant_water:
        table = table.set_column(
            table.column_names.index("water"), "water", [[180.1] * table.num_rows]
        )
    result = run_in_instalments(streaming.update_regression, "concrete_tests", table)

    samples = brute_force.load(tmp_path / "in", "concrete_tests").dropna()
    raw = samples[list(CONCRETE_FEATURES)]
    means = raw.mean()
    scales = raw.std(ddof=0).where(raw.nunique() > 1, 1.0)
    weights, *_ = np.linalg.lstsq(
        brute_force.add_intercept(((raw - means) / scales).to_numpy()), samples.csmpa
    )
    expected = pd.DataFrame({"term": ["bias", *raw], "weight": weights}).assign(
        fit_mean=[None, *means], fit_scale=[None, *scales], n_rows=len(samples)
    )
    assert_same_rows(result, expected)
    assert len(list(tmp_path.glob("out/model/*/_SUCCESS"))) == 3
