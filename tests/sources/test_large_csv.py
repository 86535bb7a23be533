"""Tests for loading large CSV files. All malformed records here are synthetic."""

import csv
import gzip
import random
import re
from datetime import date

import pytest

from tests.brute_force import random_text
from tests.support import assert_matches_sql, assert_rows_equal, load, read_parquet_rows
from zvirka.cli import main
from zvirka.plans.construction import construction_ranking
from zvirka.plans.construction_sql import CONSTRUCTION_RANKING
from zvirka.plans.from_raw import ranking_from_csv_files
from zvirka.plans.ingest import load_csv_files
from zvirka.session import with_settings
from zvirka.sources import csv_records
from zvirka.sources.csv_records import read_records
from zvirka.sources.large_csv import load_large_csv
from zvirka.sources.tables import SchemaError

RANKING_INPUTS = ("institutions", "tenders", "permits")


def notes(n_records):
    rng = random.Random(7)
    return [
        (n, *(random_text(rng, 'я ,""\n\n\r\\📌', 0, 12) for _ in range(2)))
        for n in range(n_records)
    ]


def write_file(path, rows, **dialect):
    with open(path, "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, **dialect).writerows(rows)
    return str(path)


def export(data_dir, table, folder):
    rows = load(data_dir, table).to_pylist()
    records = (
        ["NA" if value is None else value for value in row.values()] for row in rows
    )
    return write_file(folder / f"{table}.csv", [list(rows[0]), *records])


def parse_sequentially(text):
    """Parse CSV field by field, yielding each record's line number and its fields, or its raw text if malformed."""
    pos = 0
    while pos < len(text):
        start, fields = pos, []
        while field := re.compile(
            r'(?:"((?:[^"]|"")*+)"|(?!")([^,\n]*?))(,|\r?\n|\r?\Z)'
        ).match(text, pos):
            fields.append(field[2] if field[1] is None else field[1].replace('""', '"'))
            pos = field.end()
            if field[3] != ",":
                if text[start:pos] not in ("\n", "\r\n", "\r"):
                    yield text.count("\n", 0, start) + 1, fields, None
                break
        else:
            pos = (text + "\n").index("\n", pos) + 1
            yield text.count("\n", 0, start) + 1, None, text[start : pos - 1]


@pytest.mark.parametrize(
    ("line_end", "quoting"), [("\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_MINIMAL)]
)
def test_splits_file_across_tasks_at_arbitrary_range_boundaries(
    spark, tmp_path, line_end, quoting
):
    records = [
        *notes(400),
        (400, "a line that looks like a record,1,2\n" * 150, "\n" * 1_500),
    ]
    header = "id", "a\nb", "c.d"
    path = write_file(
        tmp_path / "notes.csv",
        [header, *records],
        quoting=quoting,
        lineterminator=line_end,
    )
    small_batch_session = with_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}
    )
    loaded = load_large_csv(small_batch_session, path, range_bytes=700)
    assert loaded.rows.dtypes == [
        ("id", "bigint"),
        ("a\nb", "string"),
        ("c.d", "string"),
    ]
    assert len(loaded.rows.inputFiles()) > 20
    assert_rows_equal(loaded.rows, records)
    assert loaded.quarantine.isEmpty()


@pytest.fixture
def between_passes(monkeypatch):
    """Register a callback that runs after the first pass and receives the session scanning the file."""
    original_scan = csv_records._lines_in_ranges
    original_chain = csv_records._chain
    scans = []
    callbacks = []

    def spy_scan(*args):
        scans.append(original_scan(*args))
        return scans[-1]

    def chain_with_callback(endings):
        callbacks.pop()(scans[-1].sparkSession)
        return original_chain(endings)

    monkeypatch.setattr(csv_records, "MIN_RANGE_BYTES", 1)
    monkeypatch.setattr(csv_records, "_lines_in_ranges", spy_scan)
    monkeypatch.setattr(csv_records, "_chain", chain_with_callback)
    return callbacks.append


@pytest.mark.parametrize("cores", [3, 37])
def test_preserves_rows_when_parallelism_changes_between_passes(
    spark, tmp_path, between_passes, cores
):
    path = write_file(tmp_path / "notes.csv", ["abc", *notes(3_000)])
    between_passes(
        lambda session: session.conf.set("spark.sql.leafNodeDefaultParallelism", cores)
    )
    low_open_cost_session = with_settings(
        spark, {"spark.sql.files.openCostInBytes": "1"}
    )
    assert_rows_equal(load_large_csv(low_open_cost_session, path).rows, notes(3_000))


def test_rejects_file_modified_between_passes(spark, tmp_path, between_passes):
    path = write_file(tmp_path / "notes.csv", ["abc", *notes(100)])
    between_passes(lambda _: write_file(path, ["abc", *reversed(notes(100))]))
    with pytest.raises(Exception, match="changed between two readings"):
        load_large_csv(spark, path)


@pytest.mark.parametrize("quote", ["", '"'], ids=["no later quote", "later quotes"])
def test_unclosed_quote_quarantines_only_its_record(spark, tmp_path, quote):
    lines = [f"{n},{quote}name {n}{quote}" for n in range(20_001)]
    (tmp_path / "names.csv").write_text(
        "\n".join(["id,name", lines[0], '-1,"cut short', *lines[1:]])
    )
    loaded = load_large_csv(spark, str(tmp_path / "names.csv"), range_bytes=50_000)
    assert_rows_equal(loaded.rows, [(n, f"name {n}") for n in range(20_001)])
    assert_rows_equal(
        loaded.quarantine, [("names.csv", 3, "unclosed quote", None, '-1,"cut short')]
    )


@pytest.mark.parametrize("range_bytes", [800, 100_000])
def test_matches_sequential_parser_on_random_text(spark, tmp_path, range_bytes):
    rng = random.Random(range_bytes)
    escaped_quote_lines = 'a,""\n' * 400
    parts = (random_text(rng, '"""",,,\n\n\n\rя', 2_000, 3_000) for _ in range(6))
    text = (
        "".join(
            f'{part}\n"{escaped_quote_lines}"{suffix}'
            for part, suffix in zip(parts, "я,\nя,\n")
        )
        + '\n1,"open\n2,3'
    )
    (tmp_path / "noise.csv").write_bytes(text.encode())
    records_df = read_records(spark, str(tmp_path / "noise.csv"), range_bytes)
    assert_rows_equal(
        records_df.select("line_no", "fields", "record"), list(parse_sequentially(text))
    )


def test_quarantines_oversized_record_in_chunks(spark, tmp_path):
    long_record = '2,"' + "line\n" * 500 + '"'
    (tmp_path / "long.csv").write_text(f"1,a\n{long_record}\n3,b\n")
    first, *chunks, last = sorted(
        read_records(spark, str(tmp_path / "long.csv"), 500, 1_000).collect()
    )
    assert (first.fields, last.fields) == (["1", "a"], ["3", "b"])
    assert {chunk.reason for chunk in chunks} == {"record of over 1000 bytes"}
    assert (
        len(chunks) > 4 and "\n".join(chunk.record for chunk in chunks) == long_record
    )


def test_rejects_non_splittable_file(spark, tmp_path):
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(map(str, range(2_000))).encode())
    )
    with pytest.raises(Exception, match="unpack it first"):
        read_records(spark, str(tmp_path / "packed.csv.gz"), 500)


def test_type_inference_null_handling_and_quarantine(spark, tmp_path):
    content = (
        '\nn,x,text,N,\n 007,1e3,"NA",NA,5" wide\n\n,2, , ,\n1,2\n-1,-0.0,,NA,5" wide'
    )
    (tmp_path / "odd.csv").write_text(content, encoding="utf-8")
    (tmp_path / "bare.csv").write_text("only\n", encoding="utf-8")
    assert_rows_equal(
        load_csv_files(spark, str(tmp_path), str(tmp_path / "out")),
        [
            ("odd", "n", 1, "bigint", 3, 1, 2, None, -1.0, 7.0),
            ("odd", "x", 2, "double", 3, 0, 3, None, 0.0, 1000.0),
            ("odd", "text", 3, "string", 3, 1, 2, 1, None, None),
            ("odd", "N_2", 4, "string", 3, 2, 1, 1, None, None),
            ("odd", "column_5", 5, "string", 3, 0, 2, 14, None, None),
            ("bare", "only", 1, "string", 0, 0, 0, 0, None, None),
        ],
    )
    source_location = {"table_name": "odd", "file": "odd.csv", "line_no": 6}
    assert read_parquet_rows(tmp_path / "out/quarantine") == [
        {
            **source_location,
            "reason": "2 fields, expected 5",
            "fields": ["1", "2"],
            "record": None,
        }
    ]
    assert len(read_parquet_rows(tmp_path / "out/odd.parquet")) == 3


def test_type_overrides_preserve_leading_zeros_and_report_cast_failures(
    spark, tmp_path
):
    content = (
        "Code,day,n\n00123456,2018-02-03,\t007\n123456,2018,NA\n 01 ,2018-02-30,\n,NA,8"
    )
    (tmp_path / "codes.csv").write_text(content)
    main(
        [
            "load_csv_file",
            str(tmp_path / "codes.csv"),
            str(tmp_path),
            "--types",
            '{"code": "string", "day": "date"}',
        ]
    )
    rows = [
        ("00123456", date(2018, 2, 3), 7),
        ("123456", None, None),
        ("01", None, None),
        (None, None, 8),
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "records")), rows)
    cast_failures = [
        ("codes.csv", 3, "day", "date", "2018"),
        ("codes.csv", 4, "day", "date", "2018-02-30"),
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "misfits")), cast_failures)


def test_ranking_from_split_files_matches_reference_sql(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MIN_RANGE_BYTES", 8_000)
    for table in RANKING_INPUTS:
        export(small_data, table, tmp_path)
    load_csv_files(spark, str(tmp_path), str(tmp_path / "tables"), declared=True)
    assert_matches_sql(
        construction_ranking(spark, str(tmp_path / "tables")),
        CONSTRUCTION_RANKING,
        small_data,
    )


def test_writes_no_ranking_when_input_columns_are_missing(spark, small_data, tmp_path):
    *_, tenders_path = (
        export(small_data, table, tmp_path) for table in RANKING_INPUTS[:2]
    )
    with pytest.raises(
        SchemaError, match="lacks document, edrpou, type_of_construction"
    ):
        ranking_from_csv_files(
            spark, str(tmp_path), str(tmp_path / "out"), permits=tenders_path
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("content", ["\r\n\n", 'id,"name\n1,a\n'])
def test_rejects_file_without_header(spark, tmp_path, content):
    (tmp_path / "blank.csv").write_text(content)
    with pytest.raises(SchemaError, match="no header"):
        load_large_csv(spark, str(tmp_path / "blank.csv"))


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_task_buffers_one_slice_of_its_range_at_a_time(
    spark, tmp_path, monkeypatch, batch_rows
):
    original_chain = csv_records._chain
    slice_sizes = []

    def spy_chain(endings):
        slice_sizes.extend(ending.n_bytes for ending in endings)
        return original_chain(endings)

    monkeypatch.setattr(csv_records, "SLICE_BYTES", 100)
    monkeypatch.setattr(csv_records, "_chain", spy_chain)
    text = random_text(random.Random(3), 'aa,,""\n', 9_000, 9_000)
    (tmp_path / "noise.csv").write_bytes(text.encode())
    session = with_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    )
    records_df = read_records(session, str(tmp_path / "noise.csv"), 4_000)
    assert_rows_equal(
        records_df.select("line_no", "fields", "record"), list(parse_sequentially(text))
    )
    assert max(slice_sizes) < 200
