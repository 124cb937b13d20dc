"""End-to-end job for the concrete strength regression study."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.columns import all_not_null, create_local_dataframe
from fitloom.operators import profiling
from fitloom.operators.correlation import Correlations
from fitloom.operators.distributions import compute_histograms
from fitloom.plans.concrete.experiment import MEASUREMENTS, STRENGTH, StrengthExperiment
from fitloom.plans.concrete.models import ranked_weights
from fitloom.plans.concrete.profile import (
    BINS,
    compute_feature_zero_rates,
    compute_measurement_histograms,
)
from fitloom.sources.catalog import CONCRETE_TESTS
from fitloom.sources.sinks import Reports, resolve_output_folder
from fitloom.sources.tables import read_table


def strength_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the concrete tests, fit linear, polynomial, ridge and age-weighted models, and compare their errors.

    Writes one table per report and returns the final one, `model_summary`.
    """
    tests_df = read_table(spark, data_dir, CONCRETE_TESTS)
    with Reports(
        spark, resolve_output_folder(spark, output_dir, "strength-study")
    ) as reports:
        table_stats = profiling.compute_summary(tests_df, all_not_null(MEASUREMENTS))
        reports.start(
            completeness=lambda: profiling.build_completeness_report(table_stats),
            overview=lambda: profiling.build_column_overview(tests_df, table_stats),
            summary_statistics=lambda: profiling.describe(
                tests_df, MEASUREMENTS, summary=table_stats
            ),
            histograms=lambda: compute_measurement_histograms(tests_df, table_stats),
            zero_shares=lambda: compute_feature_zero_rates(tests_df, table_stats),
        )
        correlations = Correlations.of(tests_df, MEASUREMENTS)
        experiment = StrengthExperiment(tests_df, with_folds=True, share=reports.share)
        best_penalty = experiment.best_penalty
        linear_model = experiment.train.fit(1)
        reports.start(
            correlations=lambda: correlations.to_frame(spark),
            strength_correlations=lambda: correlations.ranking(spark, STRENGTH),
            scaling_audit=experiment.scaling_audit,
            train_age_counts=lambda: profiling.value_counts(
                experiment.raw_train, "age"
            ),
            train_age_histogram=lambda: compute_histograms(
                experiment.raw_train, ["age"], BINS
            ),
            ridge_path=experiment.ridge_path,
            ridge_cv=experiment.ridge_cv,
            largest_linear_weight=lambda: ranked_weights(spark, linear_model).filter(
                "place = 1"
            ),
        )
        models = [
            ("linear", None, linear_model),
            ("poly2", None, experiment.train.fit(2)),
            ("poly3", None, experiment.train.fit(3)),
            ("ridge_cv", best_penalty, experiment.ridge_models[best_penalty]),
            ("weighted", None, experiment.fit_age_weighted()),
        ]
        rows = [
            (name, penalty, *experiment.errors(model))
            for name, penalty, model in models
        ]
        summary_df = create_local_dataframe(
            spark, rows, "model string, lam double, train_mse double, test_mse double"
        )
        return reports.save("model_summary", summary_df)
