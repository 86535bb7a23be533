"""Tests for ingesting data that has no declared schema. All names are synthetic."""

import json

from tests.support import (
    assert_rows_equal,
    append_input_file,
    get_physical_plan,
    to_tuples,
    read_parquet_rows,
)
from tests.workbooks import row, build_workbook
from zvirka.operators.wide import MAX_COLUMNS
from zvirka.plans import ingest
from zvirka.sources import xlsx


def test_extra_columns_and_unknown_datasets_are_loaded(spark, tmp_path):
    files = [
        (
            "tenders",
            "university_name,doporog_money_perc,all_money,year\nЛіцей,1.5,20,2018",
        ),
        ("tenders", "university_name,doporog_money_perc,all_money\nМузей,2,30"),
        ("tenders", "<html>"),
        ("grants", "file_id,Sum,sum,a.b\n007,1,x,\n8,2.5,y,"),
        ("grants", "note"),
    ]
    data_dir = append_input_file(
        tmp_path,
        "csv_files",
        [{"dataset": dataset, "content": content} for dataset, content in files],
    )
    tenders_df = ingest.csv_scan_inferred(spark, data_dir, dataset="tenders")
    assert tenders_df.dtypes[2:] == [
        ("doporog_money_perc", "double"),
        ("all_money", "bigint"),
        ("year", "bigint"),
    ]
    assert_rows_equal(
        tenders_df, [(1, "Ліцей", 1.5, 20, 2018), (2, "Музей", 2.0, 30, None)]
    )
    grants_df = ingest.csv_scan_inferred(spark, data_dir, dataset="grants")
    assert grants_df.columns == ["file_id", "file_id_2", "note", "Sum", "sum_2", "a.b"]
    assert_rows_equal(
        grants_df, [(4, 7, None, 1.0, "x", ""), (4, 8, None, 2.5, "y", "")]
    )


def test_xlsx_load_preserves_all_non_empty_cells(spark, tmp_path):
    sheet = (
        row(1, " ")
        + row(2, " Ім'я", "Сума", "Сума", 5)
        + row(3, "Іва\t", 1.25, "два", None, 9)
        + row(5, None, 3, 4, "х")
    )
    workbooks = [
        (
            "expenses",
            build_workbook({"other": row(1, "no") + row(2, 1), "salary": sheet}),
        ),
        ("donations", build_workbook({"first": row(1, "Сума") + row(2, 7)})),
        ("expenses", build_workbook({"other": sheet})),
        ("donations", None),
    ]
    data_dir = append_input_file(
        tmp_path,
        "workbooks",
        [{"ledger": ledger, "content": content} for ledger, content in workbooks],
    )
    assert_rows_equal(
        ingest.xlsx_load_undeclared(spark, data_dir, str(tmp_path / "out")),
        [
            (1, "salary", 3, 1, "Ім'я", "string", "Іва", None),
            (1, "salary", 3, 2, "Сума", "double", None, 1.25),
            (1, "salary", 3, 3, "Сума", "string", "два", None),
            (1, "salary", 3, 5, None, "double", None, 9.0),
            (1, "salary", 5, 2, "Сума", "double", None, 3.0),
            (1, "salary", 5, 3, "Сума", "string", None, 4.0),
            (1, "salary", 5, 4, None, "string", "х", None),
            (2, "first", 2, 1, "Сума", "double", None, 7.0),
        ],
    )
    expected_last_row = {
        "workbook_id": 1,
        "sheet_row": 5,
        "Ім'я": None,
        "Сума": 3.0,
        "Сума_2": "4",
        "column_4": "х",
        "column_5": None,
    }
    assert expected_last_row in read_parquet_rows(tmp_path / "out/expenses")
    assert sorted(
        entry["reason"] for entry in read_parquet_rows(tmp_path / "out/quarantine")
    ) == ["no content", "no sheet salary"]
    assert {
        cell.workbook_id
        for cell in ingest.xlsx_load_undeclared(
            spark, data_dir, sheet="other"
        ).collect()
    } == {1, 3}


def test_json_flatten_preserves_all_leaf_values(spark, tmp_path):
    long_number = "123456789012345678901234567890123456789012"
    bodies = [
        '[7, {"a": {"B": " 007\\u0456"}, "n": 1, "tags": [null, [true], {"x": 1.50}], "none": null, "e": {}}, {}]',
        f'[{{"n": 1, "n": -2, "big": {long_number}}}]',
        '[{"a": 1}] junk',
        '[{"a": NaN}]',
        '{"a": 1}',
        None,
    ]
    data_dir = append_input_file(
        tmp_path, "registry_responses", [{"body": body} for body in bodies]
    )
    assert_rows_equal(
        ingest.json_flatten_undeclared(spark, data_dir, str(tmp_path / "out")),
        [
            (1, 2, "a.B", "string", " 007і"),
            (1, 2, "n", "number", "1"),
            (1, 2, "tags[2][1]", "boolean", "true"),
            (1, 2, "tags[3].x", "number", "1.50"),
            (2, 1, "n", "number", "-2"),
            (2, 1, "big", "number", long_number),
        ],
    )
    flat_rows = sorted(
        read_parquet_rows(tmp_path / "out/flat_items"),
        key=lambda item: (item["response_id"], item["item_no"]),
    )
    assert list(flat_rows[0]) == [
        "response_id",
        "item_no",
        "a_B",
        "big",
        "n",
        "tags",
        "tags_x",
    ]
    assert [tuple(item.values())[2:] for item in flat_rows] == [
        (" 007і", None, 1, [True], [1.5]),
        (None, None, None, [], []),
        (None, long_number, -2, [], []),
    ]
    reasons = {
        entry["response_id"]: entry["reason"]
        for entry in read_parquet_rows(tmp_path / "out/quarantine")
    }
    assert reasons == {
        3: "not valid JSON",
        4: "not valid JSON",
        5: "not an array",
        6: "no body",
    }


def test_json_flatten_preserves_twenty_thousand_distinct_fields(spark, tmp_path):
    items = [
        {"id": n, "extra": {f"m{100 * n + k}": k for k in range(100)}}
        for n in range(200)
    ]
    data_dir = append_input_file(
        tmp_path, "registry_responses", [{"body": json.dumps(items)}]
    )
    assert (
        ingest.json_flatten_undeclared(spark, data_dir, str(tmp_path / "out")).count()
        == 20_200
    )
    flat_rows = sorted(
        read_parquet_rows(tmp_path / "out/flat_items"), key=lambda row: row["id"]
    )
    assert len(flat_rows[0]) == 2 + MAX_COLUMNS + 1
    for item, flat_row in zip(items, flat_rows, strict=True):
        column_fields = {
            name[6:]: value
            for name, value in flat_row.items()
            if name[:6] == "extra_" and value is not None
        }
        map_fields = {
            path.removeprefix("extra."): int(value)
            for path, (value,) in flat_row["other_fields"]
        }
        assert (
            not column_fields.keys() & map_fields.keys()
            and column_fields | map_fields == item["extra"]
        )


def test_least_frequent_csv_and_xlsx_columns_overflow_into_map(spark, tmp_path):
    append_input_file(
        tmp_path,
        "csv_files",
        [{"dataset": "grants", "content": text} for text in ("A,b\n01,2", "b\n3")],
    )
    grants_df = ingest.csv_scan_inferred(
        spark, str(tmp_path), dataset="grants", max_columns=1
    )
    assert_rows_equal(grants_df, [(1, 2, [("a", "01")]), (2, 3, [])])
    sheet = row(1, "a", "b") + row(2, 1.5, 2) + row(3, None, 3)
    data_dir = append_input_file(
        tmp_path,
        "workbooks",
        [{"ledger": "loans", "content": build_workbook({"first": sheet})}],
    )
    ingest.xlsx_load_undeclared(spark, data_dir, str(tmp_path / "out"), max_columns=1)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/loans")),
        [(1, 2, 2.0, [("a", "1.5")]), (1, 3, 3.0, [])],
    )


def test_xlsx_headers_without_values_still_create_columns(spark, tmp_path):
    header_row = row(1, "name", "remark", "amount")
    sheets = {"filled": header_row + row(2, "Іва", None, 5)} | {
        f"bare {n}": header_row for n in range(100)
    }
    workbooks = [
        {"ledger": ledger, "content": build_workbook({"first": sheet})}
        for ledger, sheet in sheets.items()
    ]
    assert (
        ingest.xlsx_load_undeclared(
            spark, append_input_file(tmp_path, "workbooks", workbooks), str(tmp_path)
        ).count()
        == 2
    )
    assert read_parquet_rows(tmp_path / "filled") == [
        dict(workbook_id=1, sheet_row=2, name="Іва", remark=None, amount=5.0)
    ]
    header_only_df = spark.read.parquet(str(tmp_path / "bare_99"))
    assert header_only_df.isEmpty() and header_only_df.dtypes[2:] == [
        ("name", "string"),
        ("remark", "string"),
        ("amount", "string"),
    ]
    assert len(read_parquet_rows(tmp_path / "headings")) == 3 * len(sheets)


def test_oversized_shared_strings_fall_back_to_join_with_same_results(
    spark, small_data, monkeypatch
):
    ingest_jobs = ingest.xlsx_scan, ingest.xlsx_load_undeclared
    in_memory_results = [to_tuples(job(spark, small_data)) for job in ingest_jobs]
    monkeypatch.setattr(xlsx, "HELD_STRING_BYTES", 400)
    for job, expected in zip(ingest_jobs, in_memory_results):
        joined_df = job(spark, small_data)
        assert_rows_equal(joined_df, expected)
    assert "shared_text" in get_physical_plan(joined_df)
