"""Schema definitions for all input datasets."""

from collections.abc import Mapping
from dataclasses import dataclass, field


class SchemaError(ValueError):
    """Raised when the input does not match the dataset's declared schema."""


@dataclass(frozen=True)
class Dataset:
    """A table definition: its name, columns and SQL types.

    `headers` maps column names to CSV headers where they differ. `optional` columns may be absent and default to
    null. CSV files may also omit the integer `row_id`, in which case rows are numbered sequentially.
    An ingested line is rejected if any `never_missing` column has a missing value.
    """

    name: str
    columns: Mapping[str, str]
    row_id: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    never_missing: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def header(self, column: str) -> str:
        """Return the CSV header name for a column."""
        return self.headers.get(column, column)


def _build_double_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


INGREDIENTS = (
    "cement",
    "slag",
    "flyash",
    "water",
    "superplasticizer",
    "coarseaggregate",
    "fineaggregate",
)
CONCRETE_FEATURES = (*INGREDIENTS, "age")
CONCRETE_TESTS = Dataset(
    "concrete_tests",
    {
        "sample_id": "bigint",
        **_build_double_columns(*INGREDIENTS),
        "age": "int",
        "csmpa": "double",
    },
    row_id="sample_id",
    headers={"csmpa": "csMPa"},
)

SPENDS = ("roomservice", "foodcourt", "shoppingmall", "spa", "vrdeck")
PASSENGERS = Dataset(
    "passengers",
    {
        "passengerid": "string",
        "homeplanet": "string",
        "cryosleep": "boolean",
        "cabin": "string",
        "destination": "string",
        "age": "double",
        "vip": "boolean",
        **_build_double_columns(*SPENDS),
        "name": "string",
        "transported": "boolean",
    },
    headers={
        "passengerid": "PassengerId",
        "homeplanet": "HomePlanet",
        "cryosleep": "CryoSleep",
        "cabin": "Cabin",
        "destination": "Destination",
        "age": "Age",
        "vip": "VIP",
        "roomservice": "RoomService",
        "foodcourt": "FoodCourt",
        "shoppingmall": "ShoppingMall",
        "spa": "Spa",
        "vrdeck": "VRDeck",
        "name": "Name",
        "transported": "Transported",
    },
    optional=("cabin", "name"),
)
PASSENGER_FEED = Dataset(
    "passenger_feed",
    {
        "record_id": "bigint",
        "recorded_at": "timestamp",
        "received_at": "timestamp",
        **PASSENGERS.columns,
        "cryosleep": "string",
        "vip": "string",
    },
    headers=PASSENGERS.headers,
    optional=("cabin", "name", "transported"),
)

HEART_FEATURES = ("thalach", "oldpeak")
HEART_EXAMS = Dataset(
    "heart_exams",
    {"exam_id": "bigint", **_build_double_columns(*HEART_FEATURES), "target": "int"},
    row_id="exam_id",
)

# Pulsar CSV header names. Each has a leading space.
PULSAR_HEADERS = {
    "mean_ip": " Mean of the integrated profile",
    "sd_ip": " Standard deviation of the integrated profile",
    "ek_ip": " Excess kurtosis of the integrated profile",
    "skew_ip": " Skewness of the integrated profile",
    "mean_dm": " Mean of the DM-SNR curve",
    "sd_dm": " Standard deviation of the DM-SNR curve",
    "ek_dm": " Excess kurtosis of the DM-SNR curve",
    "skew_dm": " Skewness of the DM-SNR curve",
}
PULSAR_FEATURES = tuple(PULSAR_HEADERS)
_PULSAR_COLUMNS = {
    "candidate_id": "bigint",
    **_build_double_columns(*PULSAR_FEATURES, "target_class"),
}
PULSAR_TRAIN = Dataset(
    "pulsar_train", _PULSAR_COLUMNS, row_id="candidate_id", headers=PULSAR_HEADERS
)
PULSAR_TEST = Dataset(
    "pulsar_test", _PULSAR_COLUMNS, row_id="candidate_id", headers=PULSAR_HEADERS
)

LINEAR_MODELS = Dataset(
    "linear_models",
    {
        "model": "string",
        "dataset": "string",
        "bias": "double",
        **dict.fromkeys(("weights", "means", "scales"), "array<double>"),
    },
)
KERNEL_MODELS = Dataset(
    "kernel_models",
    {
        "model": "string",
        "kernel": "string",
        "gamma": "double",
        "degree": "int",
        "bias": "double",
        **dict.fromkeys(("means", "scales"), "array<double>"),
        "centers": "array<struct<u:double,v:double,coef:double>>",
    },
)

# Incoming CSV files arrive as raw lines. The `dataset` column identifies which dataset each line belongs to.
CSV_LINES = Dataset(
    "csv_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "dataset": "string",
        "line_text": "string",
    },
)
CONCRETE_CSV_DATASET = Dataset(
    "concrete",
    _build_double_columns(*CONCRETE_FEATURES, "csmpa"),
    headers=CONCRETE_TESTS.headers,
)
MIX_CSV_DATASET = Dataset(
    "concrete",
    _build_double_columns(*CONCRETE_FEATURES),
    never_missing=CONCRETE_FEATURES,
)
PASSENGER_CSV_DATASET = Dataset(
    "passengers",
    PASSENGERS.columns,
    headers=PASSENGERS.headers,
    optional=("transported",),
)
HEART_CSV_DATASET = Dataset("heart", _build_double_columns(*HEART_FEATURES, "target"))
PULSAR_CSV_DATASET = Dataset(
    "pulsar",
    _build_double_columns(*PULSAR_FEATURES, "label"),
    headers={**PULSAR_HEADERS, "label": "target_class"},
)
