"""DuckDB reference queries for the pulsar jobs."""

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
from fitloom.sources.catalog import PULSAR_FEATURES as FEATURES

PROBABILITY = "1 / (1 + exp(-least(greatest(z, -500), 500)))"

PULSAR_CTES = f"""
    train AS {finite_table_sql("pulsar_train", [*FEATURES, "target_class"])},
    test AS {finite_table_sql("pulsar_test", [*FEATURES, "target_class"])},
    filled AS (
        SELECT origin, candidate_id, {render_for_each("coalesce({0}, (SELECT median({0}) FROM train)) AS {0}", FEATURES)},
               target_class AS label
        FROM (SELECT 'train' AS origin, * FROM train UNION ALL SELECT 'test', * FROM test)),
    scored_test AS {stored_model_scores_sql("test", "pulsar", FEATURES)},
    margins AS (
        SELECT *, target_class AS t, (2 * t - 1) * z AS m, {PROBABILITY} AS p, sqrt(list_dot_product(x, x)) AS x_norm,
               IF(m > 0, exp(-abs(m)), 1) / (1 + exp(-abs(m))) AS miss
        FROM {stored_model_scores_sql("train", "pulsar", FEATURES)} WHERE target_class IN (0, 1))"""

CLASS_BALANCE = f"""
    WITH {PULSAR_CTES}
    SELECT coalesce(origin, 'all') AS origin, count(*) AS n_rows, count(*) FILTER (label IN (0, 1)) AS n_labelled,
           count(*) FILTER (label = 1) AS n_positive, n_positive / nullif(n_labelled, 0) AS positive_rate,
           1 - positive_rate AS baseline_accuracy
    FROM filled GROUP BY ROLLUP (filled.origin)"""

COMBINED_PROFILE = (
    f"WITH {PULSAR_CTES} {summary_statistics('filled', [*FEATURES, 'label'])}"
)

CLASS_DENSITIES = f"""
    WITH {PULSAR_CTES},
    cells AS (
        SELECT column_name AS feature, label::INT AS label, value
        FROM {unpivot_sql("filled", FEATURES)} AS candidates WHERE candidates.label IN (0, 1))
    SELECT *, n_values / (sum(n_values) OVER (PARTITION BY feature, label) * (upper_edge - lower_edge)) AS density
    FROM {histogram_sql("cells", "feature, label", 40)}"""

MEDIAN_IMPUTATION = f"WITH {PULSAR_CTES} SELECT * FROM filled"

ROW_SAMPLE = f"WITH {PULSAR_CTES} SELECT * FROM train ORDER BY md5('sample:42:' || candidate_id) LIMIT 3000"

LABEL_FLIPS = """
    SELECT candidate_id, IF(target_class = 1, 1, -1) AS y, md5('noise:0:' || candidate_id) < '0ccccccd' AS flipped,
           IF(flipped, -y, y) AS y_noisy
    FROM pulsar_train"""

DESIGN_MATRIX = f"""
    WITH {PULSAR_CTES}, train_file AS (SELECT * FROM filled WHERE origin = 'train'),
    split AS (
        SELECT *, IF(draw_rank < n_drawn * 3 // 4, 'train', 'validation') AS split
        FROM {hash_rank_sql("train_file", "split", "candidate_id")}
        UNION ALL BY NAME SELECT *, 'test' AS split FROM filled WHERE origin = 'test')
    SELECT split, candidate_id, {render_for_each("{0}", FEATURES)}, IF(label = 1, 1, -1) AS y
    FROM {standardise_sql("split", FEATURES, "split = 'train'", offset=1e-8)}"""

BATCH_SCORES = f"""
    WITH {PULSAR_CTES}
    SELECT model, candidate_id, z AS score, {PROBABILITY} AS probability, (probability >= 0.5)::INT AS threshold_class,
           sign(z)::INT AS sign_class, CASE target_class WHEN 1 THEN z WHEN 0 THEN 0 - z END AS margin
    FROM scored_test"""

STORED_MODEL_RANKING = f"""
    WITH {PULSAR_CTES},
    marked AS (SELECT *, (IF(target_class = 1, z, -z) > 0)::DOUBLE AS correct FROM scored_test)
    SELECT model, avg(correct) AS accuracy, avg(correct) FILTER (target_class IN (0, 1)) AS labelled_accuracy,
           sqrt(list_dot_product(weights, weights)) AS weight_norm,
           row_number() OVER (ORDER BY accuracy DESC, model)::INT AS place
    FROM marked GROUP BY model, weights"""

LOSS_AND_GRADIENT = f"""
    WITH {PULSAR_CTES},
    row_losses AS (
        SELECT model, weights, x, unnest(['cross_entropy', 'squared_error', 'hinge', 'logistic']) AS loss_name,
               unnest([-t * ln(p + 1e-12) - (1 - t) * ln(1 - p + 1e-12), (p - t) ** 2,
                       greatest(0, 1 - m), greatest(0, -m) + ln(1 + exp(-abs(m)))]) AS row_loss,
               unnest([p - t, 2 * (p - t) * p * (1 - p), IF(m < 1, 1 - 2 * t, 0), (1 - 2 * t) * miss]) AS residual
        FROM margins),
    terms AS (
        SELECT model, loss_name, row_loss, residual, list_dot_product(weights, weights) AS squared_norm,
               unnest({["bias", *FEATURES]}) AS term, unnest([1] || x) AS value, unnest([0] || weights) AS weight
        FROM row_losses)
    SELECT model, loss_name, term,
           IF(loss_name IN ('hinge', 'logistic'), sum(row_loss) + 0.0005 * squared_norm, avg(row_loss)) AS loss,
           IF(loss_name IN ('hinge', 'logistic'), sum(residual * value) + 0.001 * weight, avg(residual * value))
               AS gradient
    FROM terms GROUP BY model, loss_name, term, squared_norm, weight"""

MARGIN_ACTIVITY = f"""
    WITH {PULSAR_CTES}
    SELECT model, unnest(['pulsar', 'other', 'all']) AS label_group,
           unnest([count(*) FILTER (t = 1), count(*) FILTER (t = 0), count(*)]) AS n_rows,
           unnest([count(*) FILTER (m >= 1 AND t = 1), count(*) FILTER (m >= 1 AND t = 0), count(*) FILTER (m >= 1)])
               AS n_inactive
    FROM margins GROUP BY model"""

GRADIENT_NORMS = f"""
    WITH {PULSAR_CTES}
    SELECT model, candidate_id, m + 0.0 AS margin, x_norm, IF(m < 1, x_norm, 0) AS hinge_norm,
           IF(x_norm * miss < 1e-300, 0, x_norm * miss) AS logistic_norm
    FROM margins"""

VANISHING_GRADIENTS = f"""
    WITH {PULSAR_CTES}
    SELECT model, count(*) AS n_rows, count(*) FILTER (m > 745 OR x_norm = 0) AS n_zero,
           count(*) FILTER (x_norm * miss < 1e-6) AS n_tiny, avg(x_norm) AS mean_x_norm
    FROM margins GROUP BY model"""
