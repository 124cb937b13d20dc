"""Splitting, imputation and feature engineering for the passenger table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    raise_error,
    when,
)

from fitloom import storage
from fitloom.functions.columns import (
    all_not_null,
    create_local_dataframe,
    assemble_vector,
)
from fitloom.operators import sampling
from fitloom.operators.features import pairwise_products, total_features
from fitloom.operators.imputation import compute_means, compute_modes, fill_nulls
from fitloom.operators.preprocessing import Preprocessor
from fitloom.operators.scaling import Scaler
from fitloom.plans.passengers.design import (
    LABEL,
    ROLES,
    PassengerDesignMatrix,
    compute_class_balance_by_split,
)
from fitloom.plans.passengers.profile import preview_passengers
from fitloom.sources.catalog import PASSENGERS, SPENDS
from fitloom.sources.models import write_preprocessor
from fitloom.sources.sinks import resolve_output_folder
from fitloom.sources.tables import read_table


def _get_labels_by_split(passengers: DataFrame) -> DataFrame:
    split_df = sampling.three_way_split(passengers, "passengerid").assign(
        passengers, "split"
    )
    return split_df.select("passengerid", "split", LABEL)


def three_way_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split all passengers exactly 60:20:20 and write each split's size and class balance to `split_balance`."""
    split_df = _get_labels_by_split(read_table(spark, data_dir, PASSENGERS))
    compute_class_balance_by_split(split_df).write.parquet(
        f"{resolve_output_folder(spark, output_dir, 'passenger-split')}/split_balance"
    )
    return split_df


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and class balance of each split used by the models, to check for class imbalance."""
    return compute_class_balance_by_split(
        _get_labels_by_split(
            read_table(spark, data_dir, PASSENGERS).filter(isnotnull(LABEL))
        )
    )


def imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop `name` and `cabin`, then impute numeric features with the mean and other features with the mode."""
    passengers = read_table(spark, data_dir, PASSENGERS).drop("name", "cabin")
    fill_values = compute_means(passengers, ROLES.numbers) | compute_modes(
        passengers, [*ROLES.flags, *ROLES.categories]
    )
    return fill_nulls(passengers, fill_values)


def preprocess_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the means, modes and categories used to preprocess new records."""
    preprocessor = Preprocessor.fit(read_table(spark, data_dir, PASSENGERS), ROLES)
    write_preprocessor(
        spark,
        resolve_output_folder(spark, output_dir, "passenger-preparation"),
        preprocessor,
    )
    return preprocessor.to_frame(spark)


def prepared_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five passengers after imputation and encoding, with one row per passenger and feature."""
    passengers = read_table(spark, data_dir, PASSENGERS)
    preprocessor = Preprocessor.fit(passengers, ROLES)
    feature_names = lit(
        [
            preprocessor.indicator_names.get(feature, feature)
            for feature in preprocessor.features
        ]
    )
    feature_values = explode(
        map_from_arrays(feature_names, assemble_vector(preprocessor.features))
    ).alias("feature", "value")
    return preprocessor.apply(preview_passengers(passengers)).select(
        "place", "passengerid", feature_values
    )


def _load_imputed_spends(spark: SparkSession, data_dir: str) -> DataFrame:
    passengers = read_table(spark, data_dir, PASSENGERS)
    return fill_nulls(passengers, compute_means(passengers, SPENDS))


def spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passenger's total spend, a zero-spend flag, and a log transform to reduce skewness."""
    total, zero_spend, log_spend = total_features(SPENDS)
    derived_columns = {
        "total_spend": total,
        "zero_spend": zero_spend,
        "log_spend": log_spend,
        "log_spend_scaled": log_spend,
    }
    totals_df = (
        _load_imputed_spends(spark, data_dir)
        .withColumns(derived_columns)
        .select("passengerid", *derived_columns)
    )
    return Scaler.fit(totals_df, ["log_spend_scaled"]).apply(totals_df)


def spend_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 15 pairwise products of the standardised spend columns as interaction terms for a linear model."""
    imputed_df = _load_imputed_spends(spark, data_dir)
    interactions = pairwise_products(SPENDS, "inter_")
    return (
        Scaler.fit(imputed_df, SPENDS)
        .apply(imputed_df)
        .withColumns(interactions)
        .select("passengerid", *interactions)
    )


def design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full design matrix to `design`, partitioned by split, plus `feature_names`. Fail on null features."""
    design = PassengerDesignMatrix(read_table(spark, data_dir, PASSENGERS))
    folder = resolve_output_folder(spark, output_dir, "passenger-design")
    missing_feature_error = raise_error(
        concat(lit("A feature is missing for passenger "), "passengerid")
    )
    features = when(
        all_not_null(design.full), assemble_vector(design.full, bias=True)
    ).otherwise(missing_feature_error)
    design_df = design.rows.select(
        "passengerid",
        "split",
        features.alias("features"),
        expr(f"double({LABEL}) AS label"),
    )
    saved_df = storage.save(design_df, f"{folder}/design", partition_by="split")
    feature_names_df = create_local_dataframe(
        spark,
        enumerate(["bias", *design.names.values()]),
        "position int, feature string",
    )
    storage.save(feature_names_df, f"{folder}/feature_names")
    return saved_df
