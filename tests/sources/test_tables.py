"""Tests for reading datasets with a declared schema. All file contents are synthetic."""

import pyarrow as pa
import pytest

from fitloom import storage
from fitloom.plans import pulsar
from fitloom.sources.catalog import HEART_EXAMS, Dataset, SchemaError
from fitloom.sources.tables import read_table
from tests import made_up
from tests.compare import rows_of


def test_columns_match_declared_order_and_types(spark, tmp_path):
    source_table = pa.table(
        {
            "target": [1],
            "extra": ["x"],
            "oldpeak": [float("-inf")],
            "thalach": [150],
            "exam_id": [7],
        }
    )
    made_up.add_file(tmp_path, "heart_exams", source_table, 0)
    exams_df = read_table(spark, str(tmp_path), HEART_EXAMS)
    assert dict(exams_df.dtypes) == HEART_EXAMS.columns
    assert rows_of(exams_df) == [(7, 150.0, None, 1)]


def test_schema_error_names_missing_column(spark, tmp_path):
    made_up.add_file(
        tmp_path,
        "heart_exams",
        made_up.TABLES["heart_exams"].drop_columns("oldpeak"),
        0,
    )
    with pytest.raises(SchemaError, match=r"\['oldpeak'\]"):
        read_table(spark, str(tmp_path), HEART_EXAMS)


def test_csv_rows_without_ids_get_sequential_ids(spark, tmp_path):
    (tmp_path / "heart_exams.csv").mkdir()
    (tmp_path / "heart_exams.csv" / "b.csv").write_text(
        "target,thalach,oldpeak\r\n1.0,120,NA\r\n"
    )
    (tmp_path / "heart_exams.csv" / "a.csv").write_text(
        "\ufeffthalach,oldpeak,target\n150,2.5,0\n\n150,2.5,0"
    )
    exams_df = read_table(spark, str(tmp_path), HEART_EXAMS)
    assert dict(exams_df.dtypes) == HEART_EXAMS.columns
    assert rows_of(exams_df) == [(1, 150, 2.5, 0), (2, 150, 2.5, 0), (3, 120, None, 1)]


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("thalach,target\n150,1", "lacks the column 'oldpeak'"),
        ("thalach,oldpeak,target\n150,0,1\n150,0", "wrong number of fields in 150,0$"),
        ("thalach,oldpeak,target,remarks\n150,0,1,a,b", "wrong number of fields"),
        ('thalach,oldpeak,target\n150,0,"1\n150,0,1', "broken quoting"),
        ("thalach,oldpeak,target\n150,0,0.5", "unreadable value in 150,0,0.5"),
        ("exam_id,thalach,oldpeak,target\n1,150,0,1\n,150,0,1", "Only 1 of the 2 rows"),
    ],
)
def test_invalid_csv_raises_schema_error(spark, tmp_path, text, message):
    (tmp_path / "heart_exams.csv").write_text(text)
    with pytest.raises(SchemaError, match=message):
        read_table(spark, str(tmp_path), HEART_EXAMS)


def test_multi_partition_files_get_sequential_row_ids_and_are_staged_once(
    spark, setting, monkeypatch, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "heart_exams.csv").mkdir()
    for file_name, start_id in (("a 1.csv", 1), ("b%41.csv", 1001)):
        records = (f"{row_id},0,1" for row_id in range(start_id, start_id + 1000))
        (tmp_path / "heart_exams.csv" / file_name).write_text(
            "\n".join(["thalach,oldpeak,target", *records])
        )
    staged_dfs, original_stage = [], storage.stage
    monkeypatch.setattr(
        storage,
        "stage",
        lambda *args: staged_dfs.append(original_stage(*args)) or staged_dfs[-1],
    )
    assert rows_of(read_table(spark, str(tmp_path), HEART_EXAMS)) == [
        (n, n, 0, 1) for n in range(1, 2001)
    ]
    assert sum(df.count() for df in staged_dfs) < 2050


def test_parses_quoted_newlines_commas_and_quotes(spark, tmp_path):
    (tmp_path / "notes.csv").mkdir()
    (tmp_path / "notes.csv" / "a.csv").write_text(
        'note,flag\r\n"two\nlines, ""quoted""",True\r\n \\ ,yes\r\n'
    )
    (tmp_path / "notes.csv" / "b.csv").write_text('flag,note\nFalse,"a,b"\n')
    dataset = Dataset(
        "notes", {"id": "bigint", "note": "string", "flag": "boolean"}, row_id="id"
    )
    expected = [(1, 'two\nlines, "quoted"', True), (2, " \\ ", None), (3, "a,b", False)]
    assert rows_of(read_table(spark, str(tmp_path), dataset)) == expected


def test_label_filter_is_pushed_down(spark, sample_dir, capsys):
    pulsar.gradient_norms(spark, sample_dir).explain("formatted")
    assert "PushedFilters: [In(target_class" in capsys.readouterr().out
