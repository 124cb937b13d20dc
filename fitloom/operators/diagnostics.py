"""Margin and gradient diagnostics for linear classifiers. Inputs come from `linear.with_scores`."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, posexplode, struct

from fitloom.functions.columns import column, typed_literal, quote
from fitloom.functions.losses import RowLoss
from fitloom.functions.scores import euclidean_norm
from fitloom.operators.evaluation import fill_missing_models
from fitloom.operators.linear import LinearModel

# Above this margin, exp(-margin) underflows to 0 in double precision.
UNDERFLOW_MARGIN = 745
NEGLIGIBLE_NORM = 1e-300
TINY_NORM = 1e-6
# Solvers only approximate the optimum, so the support vector threshold allows a small tolerance above 1.
SUPPORT_MARGIN = 1.001


@dataclass(frozen=True)
class Objective:
    """A mean or summed per-row loss plus the L2 penalty lam / 2 * |weights|^2, which excludes the bias."""

    loss: RowLoss
    average: bool
    lam: float = 0.0


def with_margins(scored: DataFrame, label: str) -> DataFrame:
    """Add `margin`: the score if the label is positive, the negated score if not, or null if the label is null."""
    is_positive = f"double({quote(label)}) > 0"
    margin_sql = (
        f"CASE WHEN {is_positive} THEN score WHEN NOT {is_positive} THEN 0 - score END"
    )
    return scored.withColumn("margin", expr(margin_sql))


def with_support_vector_flags(margins_df: DataFrame) -> DataFrame:
    """Add `is_support`, true for rows on or inside the margin."""
    return margins_df.withColumn("is_support", col("margin") <= SUPPORT_MARGIN)


def count_support_vectors(flagged_df: DataFrame) -> DataFrame:
    """Return one row with the total row count and the number flagged by `with_support_vector_flags`."""
    return flagged_df.selectExpr(
        "count(*) AS n_rows", "count_if(is_support) AS n_support_vectors"
    )


def with_gradient_norms(margins_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the L2 norms of each row's feature vector, hinge loss gradient and logistic loss gradient."""
    logistic_sql = "x_norm / (1 + exp(margin))"
    return margins_df.withColumn("x_norm", euclidean_norm(features)).selectExpr(
        "*",
        "IF(margin < 1, x_norm, 0D) AS hinge_norm",
        f"IF({logistic_sql} < {NEGLIGIBLE_NORM}, 0D, nanvl({logistic_sql}, 0D)) AS logistic_norm",
    )


def margin_activity(
    margins_df: DataFrame,
    models: Sequence[LinearModel],
    label: str,
    positive_name: str,
    negative_name: str,
) -> DataFrame:
    """Count each model's total and inactive rows (margin >= 1, so zero hinge loss), per class and for 'all'."""
    is_positive = f"double({quote(label)}) > 0"
    group_filters = {
        positive_name: is_positive,
        negative_name: f"NOT {is_positive}",
        "all": "true",
    }
    counts_sql = ", ".join(
        f"struct(count_if({condition}) AS n_rows, count_if({condition} AND margin >= 1) AS n_inactive)"
        for condition in group_filters.values()
    )
    summary_df = fill_missing_models(
        margins_df.groupBy("model").agg(expr(f"array({counts_sql}) AS counts")), models
    )
    exploded_groups = posexplode(
        typed_literal(list(group_filters), "array<string>")
    ).alias("group_no", "label_group")
    return summary_df.select("*", exploded_groups).selectExpr(
        "model",
        "label_group",
        "coalesce(counts[group_no].n_rows, 0) AS n_rows",
        "coalesce(counts[group_no].n_inactive, 0) AS n_inactive",
    )


def vanishing_gradients(
    norms_df: DataFrame, models: Sequence[LinearModel]
) -> DataFrame:
    """For each model, count the rows whose logistic gradient is zero or near zero in double precision."""
    is_zero = f"margin > {UNDERFLOW_MARGIN} OR x_norm = 0"
    summary_df = norms_df.groupBy("model").agg(
        expr("count(*) AS n_rows"),
        expr(f"count_if({is_zero}) AS n_zero"),
        expr(f"count_if({is_zero} OR logistic_norm < {TINY_NORM}) AS n_tiny"),
        expr("avg(x_norm) AS mean_x_norm"),
    )
    return fill_missing_models(summary_df, models, ["n_rows", "n_zero", "n_tiny"])


def loss_and_gradient(
    scored: DataFrame,
    models: Sequence[LinearModel],
    features: Sequence[str],
    label: str,
    objectives: dict[str, Objective],
) -> DataFrame:
    """Compute each objective's value and gradient at each model's weights in one scan. Labels must be 0 or 1."""
    loss_structs = []
    for name, objective in objectives.items():
        loss, residual = objective.loss(column("score"), column(label))
        loss_structs.append(
            struct(
                lit(name).alias("loss_name"),
                loss.alias("_loss"),
                residual.alias("_residual"),
            )
        )
    gradient_sql = ", ".join(
        f"sum(_residual * {term})" for term in ["1", *map(quote, features)]
    )
    sums_df = (
        scored.select("*", inline(array(*loss_structs)))
        .groupBy("model", "loss_name")
        .agg(
            expr("count(*) AS n"),
            expr("sum(_loss) AS loss"),
            expr(f"array({gradient_sql}) AS gradient"),
        )
    )

    settings = {
        name: {"average": objective.average, "lam": objective.lam}
        for name, objective in objectives.items()
    }
    weights = {model.name: [0.0, *map(model.weight, features)] for model in models}
    terms_df = sums_df.select(
        "*",
        typed_literal(settings, "map<string, struct<average boolean, lam double>>")[
            col("loss_name")
        ].alias("setting"),
        typed_literal(weights, "map<string, array<double>>")[col("model")].alias(
            "weights"
        ),
        posexplode(typed_literal(["bias", *features], "array<string>")).alias(
            "term_no", "term"
        ),
    )
    divisor = "IF(setting.average, n, 1)"
    return terms_df.selectExpr(
        "model",
        "loss_name",
        "term",
        f"loss / {divisor} + setting.lam / 2 * aggregate(weights, 0D, (total, w) -> total + w * w) AS loss",
        f"gradient[term_no] / {divisor} + setting.lam * weights[term_no] AS gradient",
    )
