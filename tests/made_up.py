"""Small test tables for all datasets. All names, measurements and corrupted lines here are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fitloom.sources import catalog
from fitloom.sources.catalog import INGREDIENTS, PULSAR_FEATURES, SPENDS

MISSING_VALUES = [None, float("nan"), float("inf"), float("-inf")]
PLANETS = ["Arvo", "arvo", "Brel ", "it's `x`.y", "Žemė", "😀", "～"]
DESTINATIONS = ["", "K-7.2 b", 'back\\slash "c"']
BOOLEAN_STRINGS = [
    "True",
    "False",
    "True",
    "False",
    "true",
    " True",
    "yes",
    "0",
    "",
    None,
]


def write_tables(
    output_dir: Path, tables: dict[str, pa.Table], n_files: int = 2
) -> None:
    """Write each table as a directory of Parquet part files."""
    for name, table in tables.items():
        for part_number, row_indices in enumerate(
            np.array_split(np.arange(table.num_rows), n_files)
        ):
            add_file(output_dir, name, table.take(row_indices), part_number)


def add_file(
    output_dir: Path, name: str, table: pa.Table, part_number: int, partition: str = ""
) -> None:
    """Add one Parquet file to a table, or to one of its partitions."""
    (output_dir / f"{name}.parquet" / partition).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table,
        output_dir / f"{name}.parquet" / partition / f"part-{part_number}.parquet",
    )


def _inject_missing_values(
    rng: np.random.Generator,
    values,
    replacements: list = MISSING_VALUES,
    share: float = 0.03,
) -> list:
    values = np.array(values).tolist()
    return [
        replacements[rng.integers(len(replacements))] if rng.random() < share else value
        for value in values
    ]


def _sample_with_replacement(
    rng: np.random.Generator, options: list, size: int
) -> list:
    return [options[index] for index in rng.integers(len(options), size=size)]


def concrete_tests(n_rows: int = 903) -> pa.Table:
    rng = np.random.default_rng(1)
    mix = np.round(rng.uniform(50, 400, (len(INGREDIENTS), n_rows)), 1)
    mix[1] *= rng.choice([1.0, 0.0, -0.0], n_rows)
    mix[6] = np.round(2000 - mix[:6].sum(axis=0) + rng.normal(0, 15, n_rows), 1)
    age = np.where(rng.random(n_rows) < 1 / 3, 28, rng.integers(1, 90, n_rows))
    strength = np.round(
        mix[0] / mix[3] * 9 + 6 * np.log(age) - mix[2] / 40 + rng.normal(0, 4, n_rows),
        2,
    )
    mix[:, :20], age[:20], strength[:20] = mix[:, 20:40], age[20:40], strength[20:40]
    return pa.table(
        {
            "sample_id": rng.permutation(n_rows) * 3 - 10,
            **{
                name: _inject_missing_values(rng, amounts, share=0.01)
                for name, amounts in zip(INGREDIENTS, mix)
            },
            "age": pa.array(_inject_missing_values(rng, age, [None], 0.01), pa.int32()),
            "csmpa": _inject_missing_values(rng, strength, share=0.01),
        }
    )


def generate_passengers(n_rows: int = 400, seed: int = 2) -> pa.Table:
    rng = np.random.default_rng(seed)
    in_cryosleep = rng.random(n_rows) < 0.35
    shape = len(SPENDS), n_rows
    spends = (
        np.round(rng.exponential(400, shape))
        * (rng.random(shape) < 0.5)
        * ~in_cryosleep
    )
    spends[0, :3] = -900
    odds = np.exp(1.5 * in_cryosleep + (spends[1] - spends[3] - spends[4]) / 500)
    return pa.table(
        {
            "passengerid": [
                f"{i // 2:04d}_{i % 2:02d}" for i in rng.permutation(n_rows)
            ],
            "homeplanet": _inject_missing_values(
                rng, _sample_with_replacement(rng, PLANETS, n_rows), [None]
            ),
            "cryosleep": _inject_missing_values(rng, in_cryosleep, [None]),
            "cabin": _sample_with_replacement(
                rng, ["A/0/L", "A/0/L", "B/1/R", "", None], n_rows
            ),
            "destination": _inject_missing_values(
                rng, _sample_with_replacement(rng, DESTINATIONS, n_rows), [None]
            ),
            "age": _inject_missing_values(rng, rng.integers(0, 80, n_rows) * 1.0),
            "vip": _inject_missing_values(rng, [False] * n_rows, [None]),
            **{
                name: _inject_missing_values(rng, amounts)
                for name, amounts in zip(SPENDS, spends)
            },
            "name": [
                f'Test, "Person" {i}' * (300 if i == 7 else 1) for i in range(n_rows)
            ],
            "transported": _inject_missing_values(
                rng, rng.random(n_rows) < odds / (1 + odds), [None]
            ),
        }
    )


def passenger_feed(n_records: int = 240) -> pa.Table:
    rng = np.random.default_rng(3)
    columns = generate_passengers(n_records, seed=4).to_pydict()
    passenger_ids = (
        ["0001_01"] * 40 + [None] * 5 + [f"{i:04d}_00" for i in range(160, 240)]
    )
    epoch_hours = 483_552 + rng.integers(0, 72, n_records)
    timestamp_type = pa.timestamp("us", "UTC")
    records = pa.table(
        {
            "record_id": rng.permutation(n_records),
            "recorded_at": pa.array(
                _inject_missing_values(rng, epoch_hours * 3_600_000_000, [None], 0.1),
                timestamp_type,
            ),
            "received_at": pa.array(
                (epoch_hours + rng.integers(0, 200, n_records)) * 3_600_000_000,
                timestamp_type,
            ),
            **columns,
            "passengerid": _sample_with_replacement(rng, passenger_ids, n_records),
            "homeplanet": _sample_with_replacement(
                rng, [*PLANETS, "Unseen", None], n_records
            ),
            "cryosleep": _sample_with_replacement(rng, BOOLEAN_STRINGS, n_records),
            "vip": _sample_with_replacement(rng, BOOLEAN_STRINGS, n_records),
        }
    )
    return records.take(
        rng.permutation(np.r_[np.arange(n_records), np.arange(30), [5] * 60])
    )


def heart_exams(n_rows: int = 500) -> pa.Table:
    rng = np.random.default_rng(5)
    has_disease = rng.random(n_rows) < 0.45
    heart_rate = np.round(rng.normal(158 - 20 * has_disease, 20) / 2) * 2
    st_depression = np.round(rng.exponential(0.7 + has_disease), 1) * rng.choice(
        [1.0, 1.0, 1.0, 0.0, -0.0], n_rows
    )
    heart_rate[:60], st_depression[:60] = 150, 1.0
    return pa.table(
        {
            "exam_id": rng.permutation(n_rows) * 2,
            "thalach": _inject_missing_values(rng, heart_rate, share=0.02),
            "oldpeak": _inject_missing_values(
                rng, np.minimum(st_depression, 4), share=0.02
            ),
            "target": pa.array(
                _inject_missing_values(rng, has_disease * 1, [None, 2, -1], 0.02),
                pa.int32(),
            ),
        }
    )


def generate_pulsars(n_rows: int, seed: int, unlabelled: float) -> pa.Table:
    rng = np.random.default_rng(seed)
    is_pulsar = rng.random(n_rows) < 0.2
    shifts = np.linspace(-0.9, 1.1, len(PULSAR_FEATURES))[:, None]
    features = np.round(np.exp(rng.normal(shifts * is_pulsar, 0.6)) * 10 - 5, 3)
    features[:, :10] = features[:, 10:20]
    columns = {
        name: [*_inject_missing_values(rng, values[:-1], share=0.06), None]
        for name, values in zip(PULSAR_FEATURES, features)
    }
    labels = _inject_missing_values(
        rng, is_pulsar[:-1] * 1.0, [*MISSING_VALUES, 2.0, 0.5], unlabelled
    )
    return pa.table(
        {
            "candidate_id": rng.permutation(n_rows) + 1,
            **columns,
            "target_class": [*labels, 0.0],
        }
    )


def linear_models() -> pa.Table:
    rng = np.random.default_rng(6)
    models = [
        ("pulsar_current", -2.0, 1.0, 8),
        ("pulsar_steep", -400.0, 300.0, 8),
        ("pulsar_zero", 0.0, 0.0, 8),
        ("pulsar_never", -1.0, 0.0, 8),
        ("pulsar_'never' \\ \"again\"", -1.0, 0.0, 8),
        ("concrete_rough", 25.0, 3.0, 200),
        ("concrete_flat", 25.0, 0.0, 200),
    ]
    return pa.Table.from_pylist(
        [
            {
                "model": name,
                "dataset": name.partition("_")[0],
                "bias": bias,
                "weights": weight_scale * np.linspace(-1, 1.2, 8),
                "means": feature_scale * rng.uniform(0.8, 1.2, 8),
                "scales": feature_scale * rng.uniform(0.8, 1.2, 8),
            }
            for name, bias, weight_scale, feature_scale in models
        ]
    )


def kernel_models() -> pa.Table:
    rng = np.random.default_rng(7)
    centers = [
        dict(zip(("u", "v", "coef"), center)) for center in rng.normal(size=(6, 3))
    ]
    models = [
        ("line", "poly", 1.0, 1, 1),
        ("cubic", "poly", 0.5, 3, 2),
        ("narrow", "rbf", 100.0, None, 2),
    ]
    return pa.Table.from_pylist(
        [
            {
                **{
                    "model": name,
                    "kernel": kernel,
                    "gamma": gamma,
                    "degree": degree,
                    "bias": -0.2,
                },
                "means": [140 + gamma / 10, 1.0],
                "scales": [60.0, 2.0 + repeats],
                "centers": centers * repeats,
            }
            for name, kernel, gamma, degree, repeats in [
                *models,
                ("bare", "rbf", 1.0, None, 0),
            ]
        ]
    )


def csv_lines() -> pa.Table:
    rng = np.random.default_rng(8)
    values_by_type = {
        "double": [
            "1",
            "-2.5",
            " 3.25 ",
            "+1e2",
            "7.",
            ".5E-1",
            '"4"',
            "",
            "NA",
            "N/A",
            "NaN",
            "null",
            '""',
        ],
        "boolean": ["True", "False", "true", " True", '"False"', ""],
        "string": [
            "plain",
            '"a, b"',
            '"say ""hi"""',
            " padded ",
            "NA",
            '"' + 'long ""text"", ' * 900 + '"',
            "Žemė",
        ],
    }
    malformed_values = [
        "12..5",
        '"3,75"',
        "1e999",
        "inf",
        "1d",
        "0x10",
        " ",
        " NA",
        "\t1",
        '"open',
        'in"side',
        '"a"b',
        "1,2",
        "٣",
    ]
    datasets = (
        catalog.CONCRETE_CSV_DATASET,
        catalog.PASSENGER_CSV_DATASET,
        catalog.HEART_CSV_DATASET,
        catalog.PULSAR_CSV_DATASET,
    )
    files = {
        "heart/only_header.csv": ["thalach,oldpeak,target"],
        "heart/broken_header.csv": ['thalach,"oldpeak,target', "1,2,3"],
        "heart/twice_named.csv": ['"thalach",oldpeak,target,target,NA,', "1,2,3,4,5,6"],
        "heart/types.csv": [
            "small,big,flag,mixed",
            " +1 ,9223372036854775808,True,True",
            "-9223372036854775808,1,,1",
        ],
    }
    for dataset in datasets:
        fields = [
            (dataset.header(name), dtype) for name, dtype in dataset.columns.items()
        ]
        schemas = {
            "plain": fields,
            "windows": [("remarks", "string"), *fields[::-1]],
            "short": fields[:-1],
        }
        for variant, schema in {**schemas, "headless": fields}.items():
            header = ",".join(name for name, _ in schema)
            records = [
                [
                    _sample_with_replacement(rng, values_by_type[dtype], 1)[0]
                    for _, dtype in schema
                ]
                for _ in range(len(malformed_values) + 12)
            ]
            for record, malformed_value in zip(records, malformed_values):
                record[rng.integers(len(record))] = malformed_value
            lines = [
                header,
                *map(",".join, records),
                "",
                header,
                ",".join(records[-1][:-1]),
            ]
            lines = [line + "\r" * (variant == "windows") for line in lines]
            files[f"{dataset.name}/{variant}.csv"] = [
                None if variant == "headless" else lines[0],
                *lines[1:],
                None,
            ]
    rows = [
        {
            "file_name": name,
            "line_no": line_no,
            "dataset": name.partition("/")[0],
            "line_text": line,
        }
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return pa.Table.from_pylist(rows).take(
        rng.permutation(np.r_[np.arange(len(rows)), np.arange(0, len(rows), 5)])
    )


TABLES = {
    "concrete_tests": concrete_tests(),
    "passengers": generate_passengers(),
    "passenger_feed": passenger_feed(),
    "heart_exams": heart_exams(),
    "pulsar_train": generate_pulsars(1203, seed=9, unlabelled=0.02),
    "pulsar_test": generate_pulsars(200, seed=10, unlabelled=0.3),
    "linear_models": linear_models(),
    "kernel_models": kernel_models(),
    "csv_lines": csv_lines(),
}
