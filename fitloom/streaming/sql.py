"""DuckDB reference queries for the expected output of each streaming job after all input is processed."""

from fitloom.plans.passengers.design import ROLES
from fitloom.plans.passengers.sql import IS_LATEST_RECORD, PASSENGER_CTES
from fitloom.plans.pulsar.sql import PROBABILITY, PULSAR_CTES
from fitloom.plans.sql_parts import render_for_each, parsed_lines_sql
from fitloom.sources.catalog import HEART_CSV_DATASET, PULSAR_FEATURES

LOADED_EXAMS = parsed_lines_sql(HEART_CSV_DATASET)

CANDIDATE_SCORES = f"""
    WITH {PULSAR_CTES}
    SELECT candidate_id, z AS score, {PROBABILITY} AS probability, z > 0 AS is_pulsar,
           {render_for_each("({0} IS NULL)::INT", PULSAR_FEATURES, " + ")} AS n_gaps
    FROM scored_test WHERE model = 'pulsar_current'"""

LATEST_FEATURES = f"""
    WITH {PASSENGER_CTES}
    SELECT passengerid, record_id, features FROM encoded_records WHERE passengerid IS NOT NULL
    QUALIFY {IS_LATEST_RECORD}"""

DAILY_PROFILE = f"""
    WITH {PASSENGER_CTES}
    SELECT make_timestamp(epoch_us(recorded_at))::DATE AS recorded_on, count(*) AS n_records,
           count(*) FILTER ({render_for_each("{0} IS NULL", ROLES.columns, " OR ")}) AS n_incomplete,
           count(transported) AS n_labelled, avg(transported::DOUBLE) AS transported_rate
    FROM records WHERE recorded_at IS NOT NULL GROUP BY recorded_on"""
