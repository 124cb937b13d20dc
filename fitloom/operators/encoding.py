"""Numeric encoding of boolean and categorical columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    concat,
    expr,
    get,
    lit,
    when,
)

from fitloom import storage
from fitloom.functions.columns import (
    column,
    typed_literal,
    format_boolean_sql,
    create_local_dataframe,
    lookup,
    quote,
    parse_boolean,
)
from fitloom.operators.joins import join_lookup
from fitloom.operators.ranking import add_row_numbers

# Maximum number of categories to inline as a literal in the query plan. Larger sets are joined as a lookup table.
MAX_LISTED_CATEGORIES = 100


def parse_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the columns to boolean. Only the exact strings 'True' and 'False' are recognized."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: parse_boolean(column(name))
            for name in columns
            if dtypes[name] != "boolean"
        }
    )


def encode_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode boolean or string flags as 1.0, 0.0 or null."""
    return parse_flags(df, columns).withColumns(
        {name: expr(f"double({quote(name)})") for name in columns}
    )


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot non-null values into (column_name, category) rows. Booleans are formatted as 'True' or 'False'."""
    dtypes = dict(df.dtypes)
    values_sql = ", ".join(
        (
            format_boolean_sql(quote(name))
            if dtypes[name] == "boolean"
            else f"string({quote(name)})"
        )
        for name in columns
    )
    unpivoted_df = df.selectExpr(
        *map(quote, keep), f"posexplode(array({values_sql})) AS (_position, category)"
    )
    name = get(typed_literal(columns, "array<string>"), "_position")
    return unpivoted_df.filter("category IS NOT NULL").select(
        name.alias("column_name"), "category", *map(column, keep)
    )


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row `count` for each `column_name` and `category`."""
    return unpivot_categories(df, columns).groupBy("column_name", "category").count()


def get_most_frequent_categories(counts_df: DataFrame) -> dict[str, str]:
    """Return the mode of each column in the output of `count_categories`, choosing the smallest on ties."""
    return dict(
        counts_df.groupBy("column_name")
        .agg(expr("min_by(category, struct(-count, category))"))
        .collect()
    )


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize `count_categories` with a zero-based `ordinal` per column, in code point order."""
    counts_df = count_categories(df, columns)
    head_rows = counts_df.limit(MAX_LISTED_CATEGORIES + 1).collect()
    if len(head_rows) > MAX_LISTED_CATEGORIES:
        numbered_df = add_row_numbers(
            counts_df, "ordinal", ["category"], within=["column_name"]
        )
        return storage.stage(
            numbered_df.withColumn("ordinal", expr("int(ordinal - 1)")), "categories"
        )
    by_column = groupby(sorted(head_rows), lambda row: row.column_name)
    rows = [
        (*row, ordinal) for _, group in by_column for ordinal, row in enumerate(group)
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "column_name string, category string, count long, ordinal int",
    )


@dataclass(frozen=True)
class OneHotIndicator:
    """A 1.0/0.0 indicator column for one category.

    `name` is the display name and contains the category. `column` uses the ordinal instead, because Spark column
    names are case-insensitive and categories that differ only in case would collide.
    """

    source: str
    ordinal: int
    name: str

    @property
    def column(self) -> str:
        return f"{self.source}_{self.ordinal}"


@dataclass(frozen=True)
class OneHotEncoder:
    """A one-hot encoder that drops the first category. Null and unseen values are encoded as all zeros.

    `prefixes` maps each input column to its indicator name prefix. `categories` is an arbitrarily large
    DataFrame of `column_name`, `ordinal` and `category`.
    """

    prefixes: Mapping[str, str]
    categories: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, prefixes: Mapping[str, str]) -> "OneHotEncoder":
        """Learn the categories of the columns in `prefixes`."""
        return cls(prefixes, index_categories(df, list(prefixes)))

    @cached_property
    def widths(self) -> dict[str, int]:
        """The number of indicators per input column."""
        if self._listed is None:
            max_ordinals = dict(
                self.categories.groupBy("column_name").agg(F.max("ordinal")).collect()
            )
        else:
            max_ordinals = {name: ordinal for name, ordinal, _ in self._listed}
        return {name: max_ordinals.get(name, 0) for name in self.prefixes}

    @cached_property
    def indicators(self) -> list[OneHotIndicator]:
        """All indicators, collected to the driver. Intended for models that already store a weight for each."""
        entries = (
            sorted(self._entries.collect()) if self._listed is None else self._listed
        )
        return [
            OneHotIndicator(source, ordinal, prefix + category)
            for source, prefix in self.prefixes.items()
            for name, ordinal, category in entries
            if name == source and ordinal
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the categorical columns with one column per indicator."""
        encoded = {
            ind.column: expr(f"double({quote(ind.source)} <=> {ind.ordinal})")
            for ind in self.indicators
        }
        return self._as_ordinals(df).withColumns(encoded).drop(*self.prefixes)

    def apply_as_array(self, df: DataFrame, name: str) -> DataFrame:
        """Replace the categorical columns with one indicator array. The query plan does not grow with its length."""

        def encode_column(source: str, width: int) -> Column:
            ordinal, zero = column(source), lit(0.0)
            one_hot = concat(
                array_repeat(zero, ordinal - 1),
                lit([1.0]),
                array_repeat(zero, width - ordinal),
            )
            return when(ordinal > 0, one_hot).otherwise(array_repeat(zero, width))

        arrays = [encode_column(*entry) for entry in self.widths.items()] or [
            array().cast("array<double>")
        ]
        return (
            self._as_ordinals(df).withColumn(name, concat(*arrays)).drop(*self.prefixes)
        )

    def apply_as_rows(self, df: DataFrame) -> DataFrame:
        """Explode each row into one per indicator, with its one-based `ordinal`, `indicator` name and `encoded` value."""
        widths = list(self.widths.values())
        offsets = {
            source: sum(widths[:index]) for index, source in enumerate(self.widths)
        }
        names_df = self.categories.filter("ordinal > 0").select(
            (lookup("column_name", offsets, "int") + col("ordinal")).alias("ordinal"),
            concat(lookup("column_name", self.prefixes, "string"), "category").alias(
                "indicator"
            ),
        )
        exploded_df = self.apply_as_array(df, "_values").selectExpr(
            "*", "posexplode(_values) AS (ordinal, encoded)"
        )
        return join_lookup(
            exploded_df.drop("_values").withColumn("ordinal", col("ordinal") + 1),
            names_df,
            "ordinal",
        )

    @property
    def _entries(self) -> DataFrame:
        return self.categories.select("column_name", "ordinal", "category")

    @cached_property
    def _listed(self) -> list[tuple[str, int, str]] | None:
        head_rows = self._entries.take(MAX_LISTED_CATEGORIES + 1)
        return sorted(head_rows) if len(head_rows) <= MAX_LISTED_CATEGORIES else None

    def _as_ordinals(self, df: DataFrame) -> DataFrame:
        """Replace each category with its ordinal. Null and unseen values become null or negative."""
        for source in self.prefixes:
            value = column(source).cast("string")
            if self._listed is None:
                lookup_df = self._entries.toDF("_source", "_ordinal", "_value").filter(
                    col("_source") == source
                )
                df = join_lookup(
                    df.withColumn("_value", value),
                    lookup_df.drop("_source"),
                    "_value",
                    "left",
                )
                df = df.withColumn(source, col("_ordinal")).drop("_value", "_ordinal")
            else:
                categories = typed_literal(
                    [category for name, _, category in self._listed if name == source],
                    "array<string>",
                )
                df = df.withColumn(
                    source, array_position(categories, value).cast("int") - 1
                )
        return df
