"""Tests for loading tables split across multiple CSV files. All malformed records are synthetic."""

import random

import pytest

from tests.brute_force import random_text
from tests.sources.test_large_csv import export, notes, parse_sequentially, write_file
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    load,
    get_physical_plan,
    read_parquet_rows,
)
from zvirka.operators import lookup
from zvirka.plans.from_raw import mobility_from_csv_files
from zvirka.plans.mobility_sql import REGIONAL_MOBILITY
from zvirka.sources import csv_records
from zvirka.sources.csv import CsvLayout
from zvirka.sources.csv_records import read_records
from zvirka.sources.large_csv import load_large_csv
from zvirka.sources.tables import SchemaError


def write_texts(folder, file_contents):
    for name, text in file_contents.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_parses_each_file_independently(spark, tmp_path):
    rng = random.Random(11)
    # Each file ends with an unclosed quote, which the next file would close if they were concatenated.
    random_contents = (
        f'a",b\n{random_text(rng, '"""",,,\n\n\n\rя', 2_000, 3_000)}\n1,"open'
        for _ in range(3)
    )
    file_contents = dict(
        zip(("2016/part.csv", "2017/part.csv", "2017/rest.csv"), random_contents)
    )
    records = read_records(
        spark, f"{write_texts(tmp_path, file_contents)}/*/*.csv", 600
    )
    expected = [
        (name, *record)
        for name, text in file_contents.items()
        for record in parse_sequentially(text)
    ]
    assert_rows_equal(records.select("file", "line_no", "fields", "record"), expected)


def test_part_files_with_identical_headers_load_without_join(spark, tmp_path):
    for part in range(3):
        write_file(tmp_path / f"{part}.csv", ["abc", *notes(300)[part::3]])
    loaded = load_large_csv(spark, str(tmp_path), range_bytes=900)
    assert_rows_equal(loaded.rows, notes(300))
    assert "Exchange" not in get_physical_plan(loaded.rows)


@pytest.mark.parametrize(
    "broadcast_bytes", [lookup.BROADCAST_BYTES, 0], ids=["few headers", "many headers"]
)
def test_resolves_columns_by_name_and_infers_types_across_files(
    without_broadcasts, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    file_contents = {
        "a.csv": "code,share,n\n007,1,5\n",
        "b.csv": '\ufeff\nN,Code,SHARE\nmany,"0\n8",2.5\n1,2\n',
        "c.csv": "share,n,code",
        "d.csv": "\n",
    }
    layout = CsvLayout({"code": "string", "n": "bigint"})
    loaded = load_large_csv(
        without_broadcasts, write_texts(tmp_path, file_contents), layout
    )
    assert loaded.rows.dtypes == [
        ("code", "string"),
        ("share", "double"),
        ("n", "bigint"),
    ]
    assert_rows_equal(loaded.rows, [("007", 1.0, 5), ("0\n8", 2.5, None)])
    assert_rows_equal(
        loaded.quarantine, [("b.csv", 5, "2 fields, expected 3", ["1", "2"], None)]
    )
    assert_rows_equal(loaded.misfits, [("b.csv", 3, "n", "bigint", "many")])


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        ("id,title", "lacks name"),
        ("id,name,age", "has columns that"),
        ('id,"name', "has no header: unclosed quote"),
    ],
)
def test_schema_error_names_file_with_mismatched_header(
    spark, tmp_path, header, complaint
):
    folder = write_texts(tmp_path, {"a.csv": "id,name\n1,x", "b.csv": f"{header}\n2,y"})
    with pytest.raises(SchemaError, match=f"b.csv of .* {complaint}"):
        load_large_csv(spark, folder)


def test_computes_mobility_directly_from_csv_part_files(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MIN_RANGE_BYTES", 8_000)
    exam_rows = load(small_data, "exams").to_pylist()
    headers = list(exam_rows[0]), [
        name.upper() for name in reversed(exam_rows[0]) if name != "schooltype"
    ]
    for part, header in enumerate(headers):
        rows = ([row[name.lower()] for name in header] for row in exam_rows[part::2])
        write_file(
            tmp_path / f"exams-{part}.csv",
            [header, *(["NA" if v is None else v for v in row] for row in rows)],
        )
    export(small_data, "admissions", tmp_path)
    with open(tmp_path / "admissions.csv", "a", encoding="utf-8") as admissions_file:
        admissions_file.write('0,"Вигадана Особа')

    mobility = mobility_from_csv_files(
        spark, str(tmp_path), str(tmp_path / "out"), exams=f"{tmp_path}/exams-*.csv"
    )
    assert_matches_sql(mobility, REGIONAL_MOBILITY, small_data)
    [quarantined_row] = read_parquet_rows(tmp_path / "out/quarantine")
    assert quarantined_row.keys() == {"table_name", "file", "line_no", "reason"}
    assert (quarantined_row["file"], quarantined_row["reason"]) == (
        "admissions.csv",
        "unclosed quote",
    )
