"""End-to-end job for the kernel comparison study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from fitloom.functions.columns import create_local_dataframe
from fitloom.operators import diagnostics, profiling, surfaces
from fitloom.operators.evaluation import accuracy
from fitloom.plans.heart.experiment import (
    FAR_POINT,
    FEATURES,
    LABEL,
    LINEAR_SVM,
    RBF_SVMS,
    HeartExperiment,
    score_far_point,
    is_correct,
    is_usable,
)
from fitloom.plans.heart.profile import (
    count_points_by_class,
    count_train_points_by_class,
)
from fitloom.sources.catalog import HEART_EXAMS
from fitloom.sources.sinks import Reports, resolve_output_folder
from fitloom.sources.tables import read_table


def kernel_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and compare logistic regression and linear, polynomial and RBF SVM classifiers.

    Writes one table per report and returns the final one, `model_summary`.
    """
    exams_df = read_table(spark, data_dir, HEART_EXAMS)
    with Reports(
        spark, resolve_output_folder(spark, output_dir, "kernel-study")
    ) as reports:
        table_stats = profiling.compute_summary(exams_df, is_usable())
        experiment = HeartExperiment(exams_df, holdout=True, share=reports.share)
        reports.start(
            completeness=lambda: profiling.build_completeness_report(table_stats),
            summary_statistics=lambda: profiling.describe(
                exams_df, [*FEATURES, LABEL], summary=table_stats
            ),
            class_points=lambda: count_points_by_class(experiment.raw),
            surface_points=lambda: count_train_points_by_class(experiment),
        )
        models = experiment.fit_all()
        models_by_name = {model.name: model for model in models}
        flagged_df = experiment.support_flags(models_by_name[LINEAR_SVM.name])
        rbf_model = models_by_name[RBF_SVMS[1.0].name]
        reports.start(
            decision_surfaces=lambda: surfaces.decision_surfaces(
                spark, models, experiment.train_ranges()
            ),
            support_vectors=lambda: flagged_df.filter("is_support").select(
                "exam_id", *FEATURES, LABEL, "margin"
            ),
            support_vector_count=lambda: diagnostics.count_support_vectors(flagged_df),
            far_point=lambda: create_local_dataframe(
                spark,
                [
                    (
                        rbf_model.name,
                        *FAR_POINT,
                        rbf_model.bias,
                        *score_far_point(rbf_model),
                    )
                ],
                "model string, u double, v double, bias double, far_score double, far_gap double",
            ),
        )
        split_filters = {split: col("split") == split for split in ("train", "test")}
        summary_df = (
            experiment.score(models)
            .groupBy("model")
            .agg(
                *(
                    count_if(in_split).alias(f"n_{split}")
                    for split, in_split in split_filters.items()
                ),
                *(
                    accuracy(is_correct(), in_split).alias(f"{split}_accuracy")
                    for split, in_split in split_filters.items()
                ),
            )
        )
        return reports.save("model_summary", summary_df)
