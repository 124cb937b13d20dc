"""DuckDB SQL reference queries for the concrete jobs."""

from fitloom.plans.concrete.experiment import FEATURES, MEASUREMENTS
from fitloom.plans.sql_parts import (
    render_for_each,
    finite_table_sql,
    histogram_sql,
    hash_rank_sql,
    unpivot_sql,
    standardise_sql,
    summary_statistics,
    stored_model_scores_sql,
)

FINITE_TESTS = finite_table_sql("concrete_tests", MEASUREMENTS)

_CONCRETE_CTES = f"""
    tests AS {FINITE_TESTS},
    complete AS (SELECT * FROM tests WHERE {render_for_each("{0} IS NOT NULL", MEASUREMENTS, " AND ")}),
    split AS (
        SELECT *, IF(draw_rank < n_drawn * 4 // 5, 'train', 'test') AS split
        FROM {hash_rank_sql("complete", "split", "sample_id")})"""

_STRENGTH_CORRELATION_CTES = f"""
    points AS (SELECT * FROM {unpivot_sql("tests", FEATURES)}),
    correlations AS (
        SELECT column_name, nullif(corr(value, csmpa), 'NaN') AS r,
               row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, ordinal)::INT AS place
        FROM points GROUP BY column_name, ordinal)"""

SUMMARY_STATISTICS = (
    f"WITH {_CONCRETE_CTES} {summary_statistics('tests', MEASUREMENTS)}"
)

ZERO_SHARES = f"""
    WITH {_CONCRETE_CTES}
    SELECT column_name AS feature, count(*) FILTER (value = 0) AS n_zero, n_zero / count(*) AS zero_share,
           10 * n_zero > count(*) AS many_zeros
    FROM {unpivot_sql("tests", FEATURES)} GROUP BY column_name"""

AGE_COUNTS = """
    SELECT age, count(*) AS n_rows, count(*) / (SELECT count(*) FROM concrete_tests) AS share,
           row_number() OVER (ORDER BY count(*) DESC, age)::INT AS place, count(*) OVER () AS n_distinct
    FROM concrete_tests WHERE age IS NOT NULL GROUP BY age"""

CORRELATION_MATRIX = f"""
    WITH {_CONCRETE_CTES}, cells AS {unpivot_sql("tests", MEASUREMENTS)}
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n_pairs,
           nullif(corr(a.value, b.value), 'NaN') AS r
    FROM cells a JOIN cells b USING (sample_id) GROUP BY ALL"""

TARGET_CORRELATION_RANK = f"""
    WITH {_CONCRETE_CTES}, {_STRENGTH_CORRELATION_CTES}
    SELECT column_name AS feature, r, place,
           r IS NOT NULL AND row_number() OVER (ORDER BY r DESC NULLS LAST, place) = 1 AS is_highest,
           r IS NOT NULL AND row_number() OVER (ORDER BY r NULLS LAST, place) = 1 AS is_lowest
    FROM correlations"""

TOP_FEATURE_POINTS = f"""
    WITH {_CONCRETE_CTES}, {_STRENGTH_CORRELATION_CTES}
    SELECT column_name AS feature, sample_id, value AS x, csmpa, r
    FROM points JOIN correlations USING (column_name)
    WHERE place <= 3 AND r IS NOT NULL AND value IS NOT NULL AND csmpa IS NOT NULL"""

HOLDOUT_SPLIT = f"""
    SELECT sample_id, IF(draw_rank < n_drawn * 4 // 5, 'train', 'test') AS split
    FROM {hash_rank_sql("concrete_tests", "split", "sample_id")}"""

FOLD_ASSIGNMENT = f"""
    SELECT sample_id, IF(draw_rank < n_drawn // 5 * 5, draw_rank // (n_drawn // 5), -1)::INT AS fold
    FROM {hash_rank_sql("concrete_tests", "fold", "sample_id")}"""

SCALING_AUDIT = f"""
    WITH {_CONCRETE_CTES}, cells AS {unpivot_sql("split", FEATURES)},
    fitted AS (
        SELECT column_name, avg(value) AS fit_mean, coalesce(nullif(stddev_pop(value), 0), 1) AS fit_scale
        FROM cells WHERE split = 'train' GROUP BY column_name)
    SELECT split, column_name AS feature, count(*) AS n_rows, fit_mean, fit_scale,
           round(avg((value - fit_mean) / fit_scale), 6) + 0.0 AS scaled_mean,
           round(stddev_pop((value - fit_mean) / fit_scale), 4) AS scaled_std
    FROM cells JOIN fitted USING (column_name) GROUP BY ALL"""

TRAIN_AGE_HISTOGRAM = f"""
    WITH {_CONCRETE_CTES}, train AS (SELECT * FROM split WHERE split = 'train')
    SELECT * FROM {histogram_sql(unpivot_sql("train", ["age"]), "column_name", 30)}"""

POLYNOMIAL_FEATURES = f"""
    WITH {_CONCRETE_CTES},
    scaled AS (SELECT sample_id, [{render_for_each("{0}", FEATURES)}] AS x FROM {standardise_sql("complete", FEATURES)})
    SELECT sample_id,
           x || flatten([[x[i] * x[j] FOR j IN range(i, 9)] FOR i IN range(1, 9)])
             || flatten([flatten([[x[i] * x[j] * x[k] FOR k IN range(j, 9)] FOR j IN range(i, 9)])
                         FOR i IN range(1, 9)]) AS features
    FROM scaled"""

AGE_WEIGHTS = """
    SELECT sample_id, age, count(*) OVER (PARTITION BY age) AS n_same_age, count(*) OVER () / n_same_age AS weight
    FROM concrete_tests WHERE age IS NOT NULL"""

STORED_MODEL_ERRORS = f"""
    WITH {_CONCRETE_CTES}
    SELECT model, count(*) AS n_rows, avg((z - csmpa) ** 2) AS mse,
           row_number() OVER (ORDER BY mse, model) = 1 AS is_best
    FROM {stored_model_scores_sql("complete", "concrete", FEATURES)} GROUP BY model"""
