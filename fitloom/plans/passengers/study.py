"""End-to-end passenger classification study, run as a single job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull

from fitloom.functions.columns import lookup
from fitloom.operators import profiling, surfaces
from fitloom.operators.descent import SQUARED_ERROR, UNTUNED, Tuning, loss_curves
from fitloom.operators.evaluation import select_by_highest_accuracy
from fitloom.plans.passengers import profile, selection
from fitloom.plans.passengers.design import (
    LABEL,
    PassengerDesignMatrix,
    compute_class_balance_by_split,
    build_sigmoid_descent,
)
from fitloom.sources.catalog import PASSENGERS
from fitloom.sources.sinks import Reports, resolve_output_folder
from fitloom.sources.tables import read_table


def transport_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tuning: Tuning = UNTUNED,
) -> DataFrame:
    """Profile and preprocess the passenger data, train five classifiers, and compare their accuracy on each split.

    The classifiers differ in loss function, feature set and L2 penalty. Writes one table per report and returns
    the final report, `model_summary`.
    """
    passengers = read_table(spark, data_dir, PASSENGERS)
    with Reports(
        spark, resolve_output_folder(spark, output_dir, "transport-study")
    ) as reports:
        summary_df = profiling.compute_summary(passengers, isnotnull(LABEL))
        reports.start(
            completeness=lambda: profiling.build_completeness_report(summary_df),
            overview=lambda: profiling.build_column_overview(passengers, summary_df),
            preview=lambda: profile.preview_passengers(passengers),
            missing_report=lambda: profiling.missing_report(passengers, summary_df),
            histograms=lambda: profile.compute_numeric_histograms(
                passengers, summary_df
            ),
            category_rates=lambda: profile.compute_transport_rates(passengers),
        )
        design = PassengerDesignMatrix(passengers, tuning, reports.share)
        reports.start(
            spend_boxes=lambda: profile.compute_spend_boxplot_statistics(design.raw),
            prepared_features=lambda: profiling.build_column_overview(
                design.rows.select(*design.full)
            ),
            split_balance=lambda: compute_class_balance_by_split(design.rows),
            boundary_points=lambda: selection.build_boundary_point_table(design),
        )
        profiling.require_no_missing_values(reports["prepared_features"])
        return _compare_models(design, reports)


def _compare_models(design: PassengerDesignMatrix, reports: Reports) -> DataFrame:
    baseline_descents = [
        build_sigmoid_descent(
            "ce_base", design.base, design.tuning, record_losses=True
        ),
        build_sigmoid_descent(
            "mse_base", design.base, design.tuning, SQUARED_ERROR, record_losses=True
        ),
        build_sigmoid_descent("ce_engineered", design.engineered, design.tuning),
    ]
    sweep_descents = {
        lam: selection.build_all_features_descent(design, lam)
        for lam in selection.PENALTIES
    }
    descents = [*baseline_descents, *sweep_descents.values()]
    accuracy_by_penalty, fits = selection.compute_cv_accuracies_and_fits(
        design, descents
    )
    models = {fit.descent.name: fit.model for fit in fits}
    accuracies_df = reports.save(
        "accuracies", selection.accuracies(design, descents, list(models.values()))
    )

    # The sweep already fitted a model per penalty on the training split, so the selected one needs no refit.
    cv_penalty = select_by_highest_accuracy(accuracy_by_penalty)
    tuned_model = models[sweep_descents[cv_penalty].name]
    sweep_df = accuracies_df.filter(
        col("model").isin([descent.name for descent in sweep_descents.values()])
    )
    reports.start(
        cross_validation=lambda: selection.build_cv_table(
            design.spark, accuracy_by_penalty
        ),
        loss_curves=lambda: loss_curves(design.spark, fits, after_update=True),
        penalty_sweep=lambda: selection.sweep_table(sweep_df),
        selection_comparison=lambda: selection.build_comparison_table(
            sweep_df, cv_penalty
        ),
        top_weights=lambda: selection.build_top_weight_table(design, tuned_model),
        boundary_line=lambda: surfaces.boundary_line(
            design.split("test"), tuned_model, *selection.BOUNDARY_AXES
        ),
    )

    model_aliases = {descent.name: [descent.name] for descent in baseline_descents} | {
        sweep_descents[0.0].name: ["ce_full"]
    }
    model_aliases.setdefault(tuned_model.name, []).append("ce_full_cv")
    summary_df = accuracies_df.withColumn(
        "model", explode(lookup("model", model_aliases, "array<string>"))
    )
    return reports.save("model_summary", summary_df)
