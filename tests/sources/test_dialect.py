"""Tests for CSV dialects. All corrupt bytes here are synthetic."""

import csv
import json
import random
from decimal import Decimal

import pytest

from tests.brute_force import random_text
from tests.support import assert_rows_equal
from zvirka.cli import main
from zvirka.sources.dialect import Dialect
from zvirka.sources.large_csv import load_large_csv
from zvirka.sources.tables import SchemaError

SPREADSHEET_DIALECT = {
    "separator": ";",
    "decimal_mark": ",",
    "encoding": "windows-1251",
}


@pytest.mark.parametrize(
    ("separator", "encoding"), [(";", "windows-1251"), ("\t", "koi8-u"), ("|", "utf8")]
)
def test_random_text_round_trips_across_byte_ranges(
    spark, tmp_path, separator, encoding
):
    rng = random.Random(11)
    records = [
        (n, *(random_text(rng, 'їґЄ ,;|\t""\n\r\\', 0, 12) for _ in range(2)))
        for n in range(300)
    ]
    with open(tmp_path / "notes.csv", "w", encoding=encoding, newline="") as file:
        csv.writer(file, delimiter=separator).writerows(
            [("номер", "a,b", "c;d"), *records]
        )
    dialect = Dialect(separator, encoding=encoding)
    loaded = load_large_csv(
        spark, str(tmp_path / "notes.csv"), range_bytes=800, dialect=dialect
    )
    assert loaded.rows.columns == ["номер", "a,b", "c;d"]
    assert_rows_equal(loaded.rows, records)


@pytest.mark.parametrize("encoding", ["UTF-8", "windows-1251"])
def test_undecodable_byte_quarantines_only_its_record(spark, tmp_path, encoding):
    long_note = "рядок\n" * 200
    text = (
        f'id,name\n1,Анна\n2,Бог?дан\n3,"{long_note}?{long_note}"\n4,"Віра\nГалина"\n'
    )
    (tmp_path / "names.csv").write_bytes(text.encode(encoding).replace(b"?", b"\x98"))
    loaded = load_large_csv(
        spark,
        str(tmp_path / "names.csv"),
        range_bytes=700,
        dialect=Dialect(encoding=encoding),
    )
    assert_rows_equal(loaded.rows, [(1, "Анна"), (4, "Віра\nГалина")])
    rejected = {3: "2,Бог�дан", 4: f'3,"{long_note}�{long_note}"'}
    expected = [
        ("names.csv", line_no, f"not {encoding}", None, record)
        for line_no, record in rejected.items()
    ]
    assert_rows_equal(loaded.quarantine, expected)


def test_preserves_literal_replacement_character(spark, tmp_path):
    (tmp_path / "names.csv").write_bytes("name\nБог�дан".encode())
    assert_rows_equal(
        load_large_csv(spark, str(tmp_path / "names.csv")).rows, [("Бог�дан",)]
    )


def test_rejects_header_with_wrong_encoding(spark, tmp_path):
    (tmp_path / "names.csv").write_bytes("назва\nліцей".encode("windows-1251"))
    with pytest.raises(SchemaError, match="no header: not UTF-8"):
        load_large_csv(spark, str(tmp_path / "names.csv"))


def test_parses_decimal_commas_in_numeric_columns_only(spark, tmp_path):
    content = (
        "код;частка;сума;примітка\n007;12,5;1500,25;1,5 га.\n08;-1e3;1.500;2,5\n9;1,5\n"
    )
    (tmp_path / "sums.csv").write_bytes(content.encode("windows-1251"))
    options = (
        "--types",
        '{"код": "string", "сума": "decimal(18,2)"}',
        "--dialect",
        json.dumps(SPREADSHEET_DIALECT),
    )
    main(["load_csv_file", str(tmp_path / "sums.csv"), str(tmp_path), *options])
    rows = [("007", 12.5, Decimal("1500.25"), "1,5 га."), ("08", -1000.0, None, "2,5")]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "records")), rows)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "misfits")),
        [("sums.csv", 3, "сума", "decimal(18,2)", "1.500")],
    )
    rejected = [("sums.csv", 4, "2 fields, expected 4", ["9", "1,5"], None)]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "quarantine")), rejected)


@pytest.mark.parametrize(
    "fault",
    [
        {"separator": '"'},
        {"separator": ""},
        {"decimal_mark": ""},
        {"encoding": "utf-16"},
    ],
)
def test_rejects_unsupported_dialect(fault):
    with pytest.raises(ValueError):
        Dialect(**fault)
