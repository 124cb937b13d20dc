"""Batch inference of concrete strength for incoming CSV files, using a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.operators import sampling
from fitloom.operators.blocks import repartition_across_cores
from fitloom.operators.evaluation import select_by_lowest_error
from fitloom.operators.least_squares import (
    RidgeModel,
    merge_factors,
    cross_validate_ridge,
    compute_qr_factors,
)
from fitloom.operators.scaling import Scaler
from fitloom.plans.concrete.experiment import (
    FEATURES,
    FOLDS,
    MAX_DEGREE,
    PENALTIES,
    STRENGTH,
    filter_complete_tests,
)
from fitloom.sources.catalog import CONCRETE_TESTS, CSV_LINES, MIX_CSV_DATASET
from fitloom.sources.csv_lines import (
    LINE_KEY,
    clean_lines,
    extract_file_headers,
    parse_lines,
)
from fitloom.sources.models import read_ridge_model, write_ridge_model
from fitloom.sources.sinks import Reports, resolve_output_folder
from fitloom.sources.tables import read_table


def fit_tuned_model(samples_df: DataFrame) -> RidgeModel:
    """Fit a cubic ridge model on all complete samples with a cross-validated penalty. All fits share one pass."""
    complete_df = filter_complete_tests(samples_df)
    scaler = Scaler.fit(complete_df, FEATURES)
    folds_df = sampling.build_kfold_split(complete_df, "sample_id", FOLDS).assign(
        repartition_across_cores(complete_df), "fold"
    )
    fold_factors = compute_qr_factors(
        scaler.apply(folds_df), FEATURES, STRENGTH, MAX_DEGREE, col("fold")
    )
    lam = select_by_lowest_error(cross_validate_ridge(fold_factors, FOLDS, PENALTIES))
    return RidgeModel(
        scaler, lam, merge_factors(fold_factors.values()).fit_ridge([lam])[lam]
    )


def delivery_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the strength of every incoming mix, labelled or not, with a tuned model that is saved and reloaded.

    Writes `ridge_model`, `predictions`, and a `quarantine` of rejected data lines with their text and rejection reason.
    If `model_dir` points to a previous run's output, that model is reused and the training table is not read.
    """
    with Reports(
        spark, resolve_output_folder(spark, output_dir, "delivery-predictions")
    ) as reports:
        if not model_dir:
            write_ridge_model(
                spark,
                reports.folder,
                fit_tuned_model(read_table(spark, data_dir, CONCRETE_TESTS)),
            )
        model = read_ridge_model(spark, model_dir or reports.folder)

        lines_df = clean_lines(
            read_table(spark, data_dir, CSV_LINES).filter(
                col("dataset") == MIX_CSV_DATASET.name
            )
        )
        parsed_df = reports.share(
            parse_lines(
                lines_df,
                extract_file_headers(lines_df.filter("line_no = 1")),
                MIX_CSV_DATASET,
            )
        )
        rejected_df = parsed_df.filter("status <> 'ok'").select(
            *LINE_KEY, "status", "reason", "line_text"
        )
        predictions_df = model.predict(parsed_df.filter("status = 'ok'")).select(
            *LINE_KEY, "lam", "predicted"
        )
        reports.start(quarantine=rejected_df.distinct)
        return reports.save("predictions", predictions_df.dropDuplicates(LINE_KEY))
