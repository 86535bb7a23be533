import csv
import io
import random

import pytest

from tests.brute_force import random_text
from tests.support import assert_rows_equal, create_df
from zvirka.sources.csv import CsvLayout, parse_exports, read_csv, trimmed

LAYOUTS = {"notes": CsvLayout({"code": "string", "note": "string"})}


def parse(spark, contents, layouts=LAYOUTS, dataset="notes"):
    files = [(file_id, dataset, content) for file_id, content in enumerate(contents)]
    return parse_exports(
        create_df(spark, "file_id int, dataset string, content string", files), layouts
    )


def test_round_trips_csv_writer_output(spark):
    rng = random.Random(19)
    contents, expected = [], []
    for file_id in range(60):
        records = [
            [random_text(rng, 'я ,"\n\r\\\t📌', 0, 5) for _ in range(2)]
            for _ in range(20)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_terminator = rng.choice(["\n", "\r\n"])
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_terminator)
        writer.writerows([["code", "note"], *records])
        contents.append(buffer.getvalue())
        expected += [(file_id, *record) for record in records]
    assert_rows_equal(parse(spark, contents).records("notes"), expected)


def test_resolves_columns_by_name_in_each_file(spark):
    contents = [
        '\ufeff"NOTE",extra,Code\r\n\r\n a ,x,007\r\n',
        '\n\ncode,note\nNA,\n\n,5" wide',
    ]
    assert_rows_equal(
        parse(spark, contents).records("notes"),
        [(0, "007", " a "), (1, None, ""), (1, "", '5" wide')],
    )


def test_reads_long_field_without_truncation(spark):
    note = 'рядок, "у лапках"\n' * 50_000
    content = 'code,note\n1,"' + note.replace('"', '""') + '"'
    assert parse(spark, [content]).records("notes").first().note == note


def test_audit_and_quarantine_account_for_every_file_and_record(spark):
    exports = parse(
        spark,
        [
            None,
            "\ufeff\r\n",
            "<html>",
            "code,note",
            'code,note\n1\n1,2\n1,2,3\n""\n \n"1\n",2',
        ],
    )
    expected_audit = [
        (0, "empty", 0, 0),
        (1, "empty", 0, 0),
        (2, "bad_header", 0, 0),
        (3, "ok", 0, 0),
        (4, "ok", 2, 4),
    ]
    assert_rows_equal(exports.audit().drop("dataset"), expected_audit)
    assert_rows_equal(
        exports.quarantine().select("file_id", "record_no", "reason"),
        [
            (0, None, "empty file"),
            (1, None, "empty file"),
            (2, None, "header lacks code, note"),
            (4, 3, "3 fields, expected 2"),
            *((4, record_no, "1 fields, expected 2") for record_no in (1, 4, 5)),
        ],
    )


def test_rejects_unknown_dataset(spark):
    assert_rows_equal(
        parse(spark, ["code,note\n1,2"], dataset="other").audit(),
        [(0, "other", "bad_header", 0, 0)],
    )


def test_supports_explicit_and_inferred_column_types(spark):
    content = "code,note\n 007\t, \nx,NA"
    typed_layouts = {
        "notes": CsvLayout(LAYOUTS["notes"].columns, trimmed).pinned({"code": "bigint"})
    }
    assert_rows_equal(
        parse(spark, [content], typed_layouts).records("notes"),
        [(0, 7, None), (0, None, None)],
    )
    inferred_df = parse(
        spark, ["code,note\n007,1", "CODE,NOTE\n8,1e3"]
    ).inferred_records("notes")
    assert inferred_df.dtypes[1:] == [("code", "bigint"), ("note", "double")]
    with pytest.raises(ValueError, match="unknown columns: cod"):
        LAYOUTS["notes"].pinned({"cod": "bigint"})


def test_type_inference_reports_loss_of_leading_zeros(spark):
    exports = parse(
        spark,
        ['code,note,big,none\n007,"1,5",9223372036854775808,NA\n -0 ,2,1,\n0,, 1 , '],
    )
    assert_rows_equal(
        exports.infer_types().drop("dataset"),
        [
            ("code", "bigint", 3, 0, 1),
            ("note", "string", 2, 1, 0),
            ("big", "double", 3, 0, 0),
            ("none", "string", 0, 3, 0),
        ],
    )


def test_reads_csv_files_from_disk(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        'code,note,n\n007,"a ""b"",\nc",1\n008,NA,2\n', encoding="utf-8"
    )
    expected = [("007", 'a "b",\nc', 1), ("008", None, 2)]
    assert_rows_equal(read_csv(spark, str(tmp_path), {"code": "string"}), expected)
    assert [row.code for row in read_csv(spark, str(tmp_path)).collect()] == [7, 8]
