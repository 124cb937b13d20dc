"""Streaming jobs for the passenger feed. Records may be duplicated and arbitrarily late, so no watermark is used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitloom.functions.columns import all_not_null, to_utc_date
from fitloom.operators.encoding import parse_flags
from fitloom.operators.preprocessing import Preprocessor
from fitloom.plans.passengers.design import LABEL, ROLES
from fitloom.plans.passengers.feed import RECORD_PRECEDENCE
from fitloom.sources.catalog import PASSENGER_FEED, PASSENGERS
from fitloom.sources.models import read_preprocessor, write_preprocessor
from fitloom.sources.sinks import UpsertTable, VersionedTable, resolve_output_folder
from fitloom.sources.tables import read_table, stream_table
from fitloom.streaming.runner import ONCE, Pace, run_stream

FEATURES_SCHEMA = "passengerid string, recorded_at timestamp, record_id bigint, features array<double>"
DAILY_STATS_SCHEMA = "recorded_on date, n_records bigint, n_incomplete bigint, n_labelled bigint, transported_rate double"


def latest_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, pace: Pace = ONCE
) -> DataFrame:
    """Upsert each passenger's latest feature vector into the `features` table.

    The first run fits the preprocessor on the passenger table and saves it. Later runs reload it, so feature
    vectors stay comparable across restarts.
    """
    folder = resolve_output_folder(spark, output_dir, "passenger-features")
    preprocessor = read_preprocessor(spark, folder, ROLES)
    if preprocessor is None:
        preprocessor = Preprocessor.fit(read_table(spark, data_dir, PASSENGERS), ROLES)
        write_preprocessor(spark, folder, preprocessor)

    records_df = stream_table(
        spark, data_dir, PASSENGER_FEED, pace.files_per_batch
    ).filter("passengerid IS NOT NULL")
    features_df = preprocessor.apply_as_vector(records_df).select(
        "passengerid", *RECORD_PRECEDENCE, "features"
    )
    table = UpsertTable(
        VersionedTable(spark, f"{folder}/features"),
        FEATURES_SCHEMA,
        ["passengerid"],
        RECORD_PRECEDENCE,
    )
    run_stream(
        spark,
        features_df.writeStream.foreachBatch(
            lambda batch_df, _: table.upsert(batch_df)
        ),
        folder,
        pace,
    )
    return table.read().drop("recorded_at")


def daily_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, pace: Pace = ONCE
) -> DataFrame:
    """Upsert record counts, completeness and class balance per UTC day into the `days` table to monitor drift."""
    folder = resolve_output_folder(spark, output_dir, "passenger-days")
    records_df = stream_table(
        spark, data_dir, PASSENGER_FEED, pace.files_per_batch
    ).filter("recorded_at IS NOT NULL")
    parsed_df = parse_flags(records_df, ROLES.flags).select(
        "record_id",
        to_utc_date("recorded_at").alias("recorded_on"),
        all_not_null(ROLES.columns).alias("complete"),
        LABEL,
    )
    daily_stats_df = (
        parsed_df.dropDuplicates(["record_id"])
        .groupBy("recorded_on")
        .agg(
            expr("count(*) AS n_records"),
            expr("count_if(NOT complete) AS n_incomplete"),
            expr(f"count({LABEL}) AS n_labelled"),
            expr(f"avg(double({LABEL})) AS transported_rate"),
        )
    )
    # A day's record count increases monotonically, so the highest count identifies its latest version.
    table = UpsertTable(
        VersionedTable(spark, f"{folder}/days"),
        DAILY_STATS_SCHEMA,
        ["recorded_on"],
        ["n_records"],
    )
    writer = daily_stats_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    run_stream(spark, writer, folder, pace)
    return table.read()
