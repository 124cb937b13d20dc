"""DuckDB SQL reference queries for the heart jobs."""

from fitloom.plans.sql_parts import (
    finite_table_sql,
    hash_rank_sql,
    standardise_sql,
    summary_statistics,
)
from fitloom.sources.catalog import HEART_FEATURES

_EXAMS = finite_table_sql("heart_exams", HEART_FEATURES)
_USABLE_EXAMS = f"(SELECT * FROM {_EXAMS} WHERE thalach IS NOT NULL AND oldpeak IS NOT NULL AND target IN (0, 1))"
_UNNEST_MODELS = "unnest((SELECT list(model) FROM kernel_models)) AS model"
_SCORE = """bias + coalesce(list_sum([
    c.coef * IF(kernel = 'rbf', exp(-gamma * ((u - c.u) ** 2 + (v - c.v) ** 2)),
                (gamma * (u * c.u + v * c.v)) ** degree)
    FOR c IN centers]), 0 * (u + v))"""

SUMMARY_STATISTICS = summary_statistics(_EXAMS, [*HEART_FEATURES, "target"])

CLASS_POINTS = f"""
    SELECT thalach, oldpeak, count(*) FILTER (target = 0) AS n_healthy, count(*) FILTER (target = 1) AS n_diseased
    FROM {_USABLE_EXAMS} GROUP BY ALL"""

SCALED_TRAIN_POINTS = f"""
    WITH train AS (SELECT * FROM {hash_rank_sql(_USABLE_EXAMS, "split", "exam_id")} WHERE draw_rank < n_drawn * 4 // 5)
    SELECT exam_id, thalach AS u, oldpeak AS v, target FROM {standardise_sql("train", HEART_FEATURES)}"""

KERNEL_SCORES = f"""
    WITH points AS (
        SELECT *, (thalach - means[1]) / scales[1] AS u, (oldpeak - means[2]) / scales[2] AS v
        FROM (SELECT *, {_UNNEST_MODELS} FROM {_EXAMS}) JOIN kernel_models USING (model))
    SELECT model, exam_id, score, (score > 0)::INT AS predicted, abs(score - bias) AS bias_gap
    FROM (SELECT *, {_SCORE} AS score FROM points)"""

DECISION_SURFACES = f"""
    WITH extremes AS (
        SELECT [min(thalach), min(oldpeak)] AS lowest, [max(thalach), max(oldpeak)] AS highest
        FROM {_EXAMS} WHERE thalach IS NOT NULL AND oldpeak IS NOT NULL),
    ranges AS (
        SELECT model, [(lowest[k] - means[k]) / scales[k] - 0.5 FOR k IN [1, 2]] AS lo,
                      [(highest[k] - means[k]) / scales[k] + 0.5 FOR k IN [1, 2]] AS hi
        FROM (SELECT *, {_UNNEST_MODELS} FROM extremes) JOIN kernel_models USING (model)),
    across AS (SELECT *, unnest(range(2 + ((hi[1] - lo[1]) / 0.02)::INT))::INT AS i FROM ranges),
    cells AS (SELECT *, unnest(range(2 + ((hi[2] - lo[2]) / 0.02)::INT))::INT AS j FROM across),
    points AS (
        SELECT model, i, j, lo[1] + 0.02::DOUBLE * i AS u, lo[2] + 0.02::DOUBLE * j AS v
        FROM cells WHERE u < hi[1] AND v < hi[2]),
    scored AS (SELECT model, i, j, u, v, {_SCORE} AS score FROM points JOIN kernel_models USING (model))
    SELECT *, CASE WHEN score <= -1 THEN 0 WHEN score <= 0 THEN 1 WHEN score <= 1 THEN 2 ELSE 3 END AS band
    FROM scored"""
