"""End-to-end job for the margin study."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators import diagnostics
from fitloom.operators.descent import UNTUNED, Tuning, descend, loss_curves
from fitloom.operators.imputation import fill_nulls
from fitloom.plans.pulsar import profile
from fitloom.plans.pulsar.experiment import (
    MarginExperiment,
    activity_by_class,
    union_train_and_test,
    build_gradient_norm_table,
    compute_margins,
    build_label_noise_table,
    read_train_and_test,
    results,
)
from fitloom.sources.sinks import Reports, resolve_output_folder


def margin_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tuning: Tuning = UNTUNED,
) -> DataFrame:
    """Train hinge and logistic models on clean and noisy labels, tune the penalty, refit, and compare all five models.

    Writes one table per report and returns `model_summary`.
    """
    train_df, test_df = read_train_and_test(spark, data_dir)
    with Reports(
        spark, resolve_output_folder(spark, output_dir, "margin-study")
    ) as reports:
        experiment = MarginExperiment(train_df, tuning, reports.share)
        train_df, test_df = experiment.train_file, reports.share(test_df)
        imputed_df = fill_nulls(
            union_train_and_test(train_df, test_df), experiment.medians
        )
        reports.start(
            summary_statistics=lambda: profile.summary_statistics(imputed_df),
            class_balance=lambda: profile.compute_class_balance_by_file(
                train_df, test_df
            ),
            class_densities=lambda: profile.compute_feature_densities(imputed_df),
        )
        descents = [
            *experiment.clean_descents(record_losses=True),
            *experiment.noisy_descents(),
        ]
        hinge, logistic, hinge_noisy, logistic_noisy, *sweep_fits = descend(
            experiment.train, [*descents, *experiment.sweep_descents()]
        )

        clean_models = [hinge.model, logistic.model]
        margins_df = compute_margins(experiment.train, clean_models)
        reports.start(
            loss_curves=lambda: loss_curves(
                spark, [hinge, logistic], after_update=False
            ).drop("converged"),
            margin_activity=lambda: activity_by_class(margins_df, clean_models),
            vanishing_gradients=lambda: diagnostics.vanishing_gradients(
                build_gradient_norm_table(margins_df), clean_models
            ),
            gradient_sample=lambda: experiment.gradient_sample(clean_models),
        )
        best_fit = experiment.refit(
            reports.save("penalty_sweep", experiment.sweep_table(sweep_fits))
        )

        fits = [hinge, logistic, hinge_noisy, logistic_noisy, best_fit]
        all_splits_df = experiment.with_test(test_df)
        summary_df = reports.save(
            "model_summary",
            results(all_splits_df, fits, ["train", "validation", "test"]),
        )
        reports.save("noise_comparison", build_label_noise_table(summary_df))
        return summary_df
