"""Decision regions and boundaries for classifiers with two features."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, when

from fitloom.functions.columns import (
    typed_literal,
    create_local_dataframe,
    quote,
    sql_double,
)
from fitloom.functions.scores import margin_band
from fitloom.operators.kernels import KernelModel, kernel_score, model_name
from fitloom.operators.linear import LinearModel

Range = tuple[float, float] | None

# Grid spacing and padding around the data (both in scaled units), and the number of points per boundary line.
GRID_STEP = 0.02
GRID_PADDING = 0.5
BOUNDARY_POINTS = 200
# With a weight this small on the vertical axis, the boundary is too steep to plot as a function of x.
MIN_VERTICAL_WEIGHT = 1e-6

POINTS_PER_TASK = 65_536
MAX_GRID_TASKS = 10_000


def compute_feature_ranges(df: DataFrame, features: Sequence[str]) -> list[Range]:
    """Return (min, max) for each feature, or None if it has no non-null values."""
    bounds = df.selectExpr(
        *(f"array(min({quote(name)}), max({quote(name)}))" for name in features)
    ).first()
    return [None if low is None else (low, high) for low, high in bounds]


def build_grid(
    spark: SparkSession, ranges: Sequence[Range], step: float = GRID_STEP
) -> DataFrame:
    """Build a grid of (i, j, u, v) points covering two ranges plus padding."""
    return build_grids(spark, [ranges], step).drop("grid_no")


def build_grids(
    spark: SparkSession, ranges: Sequence[Sequence[Range]], step: float = GRID_STEP
) -> DataFrame:
    """Like `build_grid` for each pair of ranges, deriving `grid_no`, `i` and `j` from a single `spark.range`."""
    layouts, n_points = [], 0
    for range_pair in ranges:
        (u_start, n_u), (v_start, n_v) = (
            _compute_axis_start_and_size(bounds, step) for bounds in range_pair
        )
        layouts.append({"first": n_points, "n_v": n_v, "u": u_start, "v": v_start})
        n_points += n_u * n_v
    layout_array = typed_literal(
        layouts, "array<struct<first long, n_v long, u double, v double>>"
    )
    points_df = spark.range(
        0, n_points, 1, min(1 + n_points // POINTS_PER_TASK, MAX_GRID_TASKS)
    )
    points_df = points_df.withColumn("grid_no", lit(0))
    for power in reversed(range((len(layouts) - 1).bit_length())):
        candidate_grid_no = col("grid_no") + 2**power
        should_advance = get(layout_array, candidate_grid_no)["first"] <= col("id")
        points_df = points_df.withColumn(
            "grid_no", when(should_advance, candidate_grid_no).otherwise(col("grid_no"))
        )
    cells_df = points_df.withColumn("layout", get(layout_array, "grid_no")).selectExpr(
        "*",
        "int((id - layout.first) div layout.n_v) AS i",
        "int((id - layout.first) % layout.n_v) AS j",
    )
    return cells_df.selectExpr(
        "grid_no",
        "i",
        "j",
        f"layout.u + {sql_double(step)} * i AS u",
        f"layout.v + {sql_double(step)} * j AS v",
    )


def _compute_axis_start_and_size(bounds: Range, step: float) -> tuple[float, int]:
    """Return the start value and point count of a padded axis, excluding the endpoint."""
    if bounds is None:
        return 0.0, 0
    start = bounds[0] - GRID_PADDING
    end = bounds[1] + GRID_PADDING
    count = math.ceil((end - start) / step) + 1
    while start + step * (count - 1) >= end:
        count -= 1
    return start, count


def decision_surfaces(
    spark: SparkSession, models: Sequence[KernelModel], ranges: Sequence[Range]
) -> DataFrame:
    """Compute each model's score and margin band on a grid over the ranges, in that model's scaled units."""
    scored_df = build_grids(
        spark, [_scale_ranges(model, ranges) for model in models]
    ).select(
        model_name(models, "grid_no").alias("model"),
        *("i", "j", "u", "v"),
        kernel_score(models, "grid_no", ["u", "v"]).alias("score"),
    )
    return scored_df.withColumn("band", margin_band(col("score")))


def _scale_ranges(model: KernelModel, ranges: Sequence[Range]) -> Sequence[Range]:
    if model.scaler is None or None in ranges:
        return ranges
    return [
        ((low - mean) / scale, (high - mean) / scale)
        for (low, high), mean, scale in zip(
            ranges, model.scaler.means, model.scaler.scales
        )
    ]


def compare_boundaries(
    spark: SparkSession, models: dict[str, LinearModel], ranges: Sequence[Range]
) -> DataFrame:
    """Score two linear models on one grid, with a column per `models` key and an `agree` flag for equal predictions."""
    scores = {
        name: expr(
            "{} * u + {} * v + {}".format(
                *map(sql_double, (*model.weights, model.bias))
            )
        )
        for name, model in models.items()
    }
    first_prediction, second_prediction = (col(name) > 0 for name in models)
    return (
        build_grid(spark, ranges)
        .withColumns(scores)
        .withColumn("agree", first_prediction == second_prediction)
    )


def boundary_line(
    df: DataFrame, model: LinearModel, x_feature: str, y_feature: str
) -> DataFrame:
    """Return decision boundary points (score 0) across the range of `x_feature`, with unplotted features fixed at 0."""
    (bounds,) = compute_feature_ranges(df, [x_feature])
    points = []
    if bounds and abs(model.weight(y_feature)) > MIN_VERTICAL_WEIGHT:
        for point_no, x in enumerate(np.linspace(*bounds, BOUNDARY_POINTS).tolist()):
            points.append(
                (
                    point_no,
                    x,
                    -(model.bias + model.weight(x_feature) * x)
                    / model.weight(y_feature),
                )
            )
    return create_local_dataframe(
        df.sparkSession, points, "point_no int, x double, y double"
    )
