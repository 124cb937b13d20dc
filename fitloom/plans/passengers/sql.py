"""DuckDB reference queries for the expected output of the passenger jobs."""

from itertools import combinations_with_replacement

from fitloom.plans.passengers.design import ROLES
from fitloom.plans.sql_parts import (
    render_for_each,
    finite_table_sql,
    hash_rank_sql,
    unpivot_sql,
    standardise_sql,
)
from fitloom.sources.catalog import PASSENGERS, SPENDS

FINITE_PASSENGERS = finite_table_sql("passengers", ROLES.numbers)

_CATEGORICAL = (*ROLES.flags, *ROLES.categories)
_PARSED_FLAGS = render_for_each(
    "CASE {0} WHEN 'True' THEN true WHEN 'False' THEN false END AS {0}", ROLES.flags
)
_IMPUTATION_EXPRS = ", ".join(
    [
        render_for_each(
            "coalesce({0}, (SELECT avg({0}) FROM people)) AS {0}", ROLES.numbers
        ),
        render_for_each(
            "coalesce({0}, (SELECT mode = 'True' FROM modes WHERE feature = '{0}')) AS {0}",
            ROLES.flags,
        ),
        render_for_each(
            "coalesce({0}, (SELECT mode FROM modes WHERE feature = '{0}')) AS {0}",
            ROLES.categories,
        ),
    ]
)
_FEATURE_VECTOR_EXPR = f"""[{render_for_each("{0}::DOUBLE", [*ROLES.numbers, *ROLES.flags])}]
    || [(homeplanet = category)::DOUBLE FOR category IN planets[2:]]
    || [(destination = category)::DOUBLE FOR category IN destinations[2:]]"""
_CATEGORY_LISTS = """
    (SELECT list(category ORDER BY category) FROM categories WHERE feature = 'homeplanet') AS planets,
    (SELECT list(category ORDER BY category) FROM categories WHERE feature = 'destination') AS destinations"""
_SPLIT_EXPR = """CASE WHEN draw_rank >= n_drawn - n_drawn // 5 THEN 'test'
                 WHEN draw_rank >= n_drawn - n_drawn // 5 * 2 THEN 'validation' ELSE 'train' END AS split"""
_INTERACTION_EXPRS = [f"{a} * {b}" for a, b in combinations_with_replacement(SPENDS, 2)]

PASSENGER_CTES = f"""
    people AS {FINITE_PASSENGERS},
    records AS (SELECT DISTINCT * REPLACE ({_PARSED_FLAGS}) FROM {finite_table_sql("passenger_feed", ROLES.numbers)}),
    categories AS (
        SELECT feature, category, count(*) AS n_rows, avg(transported::DOUBLE) AS transported_rate
        FROM (UNPIVOT (SELECT transported, homeplanet, destination,
                              {render_for_each("CASE {0} WHEN true THEN 'True' WHEN false THEN 'False' END AS {0}", ROLES.flags)}
                       FROM people)
              ON {render_for_each("{0}", _CATEGORICAL)} INTO NAME feature VALUE category)
        GROUP BY ALL),
    modes AS (SELECT feature, first(category ORDER BY n_rows DESC, category) AS mode FROM categories GROUP BY ALL),
    indicators AS (
        SELECT feature, category, IF(feature = 'homeplanet', 'HP_', 'Dst_') || category AS indicator,
               row_number() OVER (ORDER BY feature DESC, category)::INT AS ordinal
        FROM (SELECT * FROM categories WHERE feature IN ('homeplanet', 'destination')
              QUALIFY category > min(category) OVER (PARTITION BY feature))),
    filled AS (SELECT * REPLACE ({_IMPUTATION_EXPRS}) FROM people),
    encoded AS (
        SELECT *, {_FEATURE_VECTOR_EXPR} AS features, {render_for_each("{0}", SPENDS, " + ")} AS total_spend,
               (total_spend = 0)::DOUBLE AS zero_spend, ln(1 + IF(total_spend < 0, 0, total_spend)) AS log_spend
        FROM (SELECT *, {_CATEGORY_LISTS} FROM filled)),
    encoded_records AS (
        SELECT *, {_FEATURE_VECTOR_EXPR} AS features FROM (SELECT * REPLACE ({_IMPUTATION_EXPRS}), {_CATEGORY_LISTS} FROM records)),
    labelled AS (SELECT * FROM encoded WHERE transported IS NOT NULL),
    split AS (SELECT *, {_SPLIT_EXPR} FROM {hash_rank_sql("labelled", "split", "passengerid")})"""

IS_LATEST_RECORD = "row_number() OVER (PARTITION BY passengerid ORDER BY recorded_at DESC NULLS LAST, record_id DESC) = 1"

PREVIEW = f"""
    SELECT row_number() OVER (ORDER BY passengerid)::INT AS place, * FROM {FINITE_PASSENGERS} QUALIFY place <= 5"""

_NULL_COUNT_TEMPLATE = "SELECT '{0}' AS column_name, {1} AS ordinal, count(*) AS n, n - count({0}) AS n_missing FROM people"

MISSING_REPORT = f"""
    WITH {PASSENGER_CTES}, gaps AS ({render_for_each(_NULL_COUNT_TEMPLATE, PASSENGERS.columns, " UNION ALL ")})
    SELECT column_name, n_missing, round_even(10000 * n_missing / n, 0) / 100 AS percent,
           row_number() OVER (ORDER BY n_missing DESC, ordinal)::INT AS place,
           (sum(n_missing) OVER ())::BIGINT AS total_missing
    FROM gaps WHERE n_missing > 0"""

CATEGORY_RATES = f"""
    WITH {PASSENGER_CTES}
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n_rows DESC, category)::INT AS place FROM categories"""

SPEND_BOXES = f"""
    WITH {PASSENGER_CTES},
    amounts AS (
        SELECT column_name AS feature, transported, value FROM {unpivot_sql("people", SPENDS)} WHERE value NOT NULL),
    boxes AS (
        SELECT feature, transported, count(*) AS n_values, quantile_cont(value, 0.25) AS q1,
               quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
        FROM amounts GROUP BY ALL)
    SELECT boxes.*, least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS low_whisker,
           greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS high_whisker
    FROM boxes JOIN amounts USING (feature, transported) GROUP BY 1, 2, 3, 4, 5, 6"""

THREE_WAY_SPLIT = f"SELECT passengerid, {_SPLIT_EXPR}, transported FROM {hash_rank_sql('passengers', 'split', 'passengerid')}"

SPLIT_BALANCE = f"""
    WITH {PASSENGER_CTES}
    SELECT split, count(*) AS n_rows, count(transported) AS n_labelled, avg(transported::DOUBLE) AS transported_rate
    FROM split GROUP BY split"""

IMPUTATION = f"WITH {PASSENGER_CTES} SELECT * EXCLUDE (name, cabin) FROM filled"

FITTED_PREPARATION = f"""
    WITH {PASSENGER_CTES}
    SELECT 'mean' AS kind, column_name, 0 AS ordinal, avg(value) AS number_value, NULL::VARCHAR AS text_value
    FROM {unpivot_sql("people", ROLES.numbers)} GROUP BY column_name
    UNION ALL SELECT 'mode', feature, 0, NULL, mode FROM modes
    UNION ALL SELECT 'category', feature, row_number() OVER (PARTITION BY feature ORDER BY category)::INT - 1,
                     NULL, category
              FROM categories WHERE feature IN ('homeplanet', 'destination')"""

PREPARED_PREVIEW = f"""
    WITH {PASSENGER_CTES},
    first_five AS (
        SELECT row_number() OVER (ORDER BY passengerid)::INT AS place, passengerid, features,
               {[*ROLES.numbers, *ROLES.flags]} || (SELECT list(indicator ORDER BY ordinal) FROM indicators) AS names
        FROM encoded QUALIFY place <= 5)
    SELECT place, passengerid, unnest(names) AS feature, unnest(features) AS value FROM first_five"""

SPEND_TOTALS = f"""
    WITH {PASSENGER_CTES}, totals AS (SELECT *, log_spend AS log_spend_scaled FROM encoded)
    SELECT passengerid, total_spend, zero_spend, log_spend, log_spend_scaled
    FROM {standardise_sql("totals", ["log_spend_scaled"])}"""

SPEND_INTERACTIONS = f"""
    WITH {PASSENGER_CTES}
    SELECT passengerid, {", ".join(f"{product} AS inter_{index}" for index, product in enumerate(_INTERACTION_EXPRS))}
    FROM {standardise_sql("filled", SPENDS)}"""

DESIGN_MATRIX = f"""
    WITH {PASSENGER_CTES},
    cells AS (SELECT passengerid, split, generate_subscripts(features, 1) AS place, unnest(features) AS x FROM split),
    fitted AS (
        SELECT place, avg(x) AS mean, coalesce(nullif(stddev_pop(x), 0), 1) AS scale
        FROM cells WHERE split = 'train' GROUP BY place),
    scaled AS (
        SELECT passengerid, list((x - mean) / scale ORDER BY place) AS base
        FROM cells JOIN fitted USING (place) GROUP BY passengerid)
    SELECT passengerid, split, [1::DOUBLE] || base || [zero_spend, log_spend, {", ".join(_INTERACTION_EXPRS)}] AS features,
           transported::DOUBLE AS label
    FROM {standardise_sql("split", [*SPENDS, "log_spend"], "split = 'train'")} JOIN scaled USING (passengerid)"""

BOUNDARY_POINTS = f"""
    WITH {PASSENGER_CTES}, points AS (SELECT *, cryosleep::DOUBLE AS x FROM split)
    SELECT avg(x) AS x, zero_spend AS y, count(*) FILTER (NOT transported) AS n_other,
           count(*) FILTER (transported) AS n_transported
    FROM {standardise_sql("points", ["x"], "split = 'train'")} WHERE split = 'test' GROUP BY cryosleep, zero_spend"""

FLAG_ENCODING = f"""
    WITH {PASSENGER_CTES}
    SELECT record_id, cryosleep::DOUBLE AS cryosleep, vip::DOUBLE AS vip, transported::DOUBLE AS label FROM records"""

ONE_HOT = f"""
    WITH {PASSENGER_CTES},
    held AS (
        SELECT record_id, unnest(['homeplanet', 'destination']) AS feature, unnest([homeplanet, destination]) AS value
        FROM records)
    SELECT record_id, ordinal, indicator, (value IS NOT DISTINCT FROM category)::DOUBLE AS encoded
    FROM held JOIN indicators USING (feature)"""

PREPARED_RECORDS = f"""
    WITH {PASSENGER_CTES} SELECT record_id, features, transported::DOUBLE AS label FROM encoded_records"""

MERGED_PASSENGERS = f"""
    WITH {PASSENGER_CTES}
    SELECT {render_for_each("{0}", PASSENGERS.columns)}, record_id FROM records WHERE passengerid IS NOT NULL
    QUALIFY {IS_LATEST_RECORD}
    UNION ALL SELECT *, NULL FROM people ANTI JOIN records USING (passengerid)"""
