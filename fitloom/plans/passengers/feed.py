"""Jobs that process the feed of new and updated passenger records, which may contain duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitloom.operators.encoding import OneHotEncoder, encode_flags, parse_flags
from fitloom.operators.preprocessing import Preprocessor
from fitloom.plans.passengers.design import LABEL, ROLES
from fitloom.sources.catalog import PASSENGER_FEED, PASSENGERS
from fitloom.sources.sinks import (
    AppendTable,
    UpsertTable,
    VersionedTable,
    resolve_output_folder,
)
from fitloom.sources.tables import read_table

# Ordering columns for selecting each passenger's latest record. A null timestamp sorts as the oldest.
RECORD_PRECEDENCE = ("recorded_at", "record_id")
MERGED_SCHEMA = f"{PASSENGERS.schema}, recorded_at timestamp, record_id bigint"


def read_deduplicated_records(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read `record_id` and the given columns from the feed, dropping duplicates.

    Redelivered records are identical, so only the selected columns need to be shuffled.
    """
    return (
        read_table(spark, data_dir, PASSENGER_FEED)
        .select("record_id", *columns)
        .distinct()
    )


def flag_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record's flags and label as 1.0 or 0.0. Strings other than 'True' and 'False' become null."""
    records_df = read_deduplicated_records(spark, data_dir, *ROLES.flags, LABEL)
    return encode_flags(records_df, [*ROLES.flags, LABEL]).withColumnRenamed(
        LABEL, "label"
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode planet and destination using the passenger table's categories, one row per record and indicator."""
    encoder = OneHotEncoder.fit(
        read_table(spark, data_dir, PASSENGERS), ROLES.categories
    )
    encoded_df = encoder.apply_as_rows(
        read_deduplicated_records(spark, data_dir, *ROLES.categories)
    )
    return encoded_df.select("record_id", "ordinal", "indicator", "encoded")


def preprocess_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record to an imputed feature vector, using a preprocessor fitted only on the passenger table."""
    preprocessor = Preprocessor.fit(read_table(spark, data_dir, PASSENGERS), ROLES)
    features_df = preprocessor.apply_as_vector(
        read_deduplicated_records(spark, data_dir, *ROLES.columns, LABEL)
    )
    return features_df.select(
        "record_id", "features", expr(f"double({LABEL}) AS label")
    )


def feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a copy of the passenger table, keeping the latest record for each passenger.

    The first run initialises the target table, `passengers`; later runs into the same folder merge only their feed.
    Records with a null passenger ID go to `quarantine`. Replaying a feed or loading it in batches gives the same table.
    """
    output_path = resolve_output_folder(spark, output_dir, "passenger-upsert")
    feed_df = read_table(spark, data_dir, PASSENGER_FEED)
    quarantine = AppendTable(
        spark, f"{output_path}/quarantine", PASSENGER_FEED.schema, ["record_id"]
    )
    quarantine.append_new(feed_df.filter("passengerid IS NULL").distinct())

    target_table = UpsertTable(
        VersionedTable(spark, f"{output_path}/passengers"),
        MERGED_SCHEMA,
        ["passengerid"],
        RECORD_PRECEDENCE,
    )
    updates_df = parse_flags(feed_df.filter("passengerid IS NOT NULL"), ROLES.flags)
    null_metadata_exprs = (
        "CAST(NULL AS timestamp) AS recorded_at",
        "CAST(NULL AS bigint) AS record_id",
    )
    passengers_df = read_table(spark, data_dir, PASSENGERS).selectExpr(
        "*", *null_metadata_exprs
    )
    target_table.upsert(
        updates_df.select(*passengers_df.columns), initial=passengers_df
    )
    return target_table.read().drop("recorded_at")
