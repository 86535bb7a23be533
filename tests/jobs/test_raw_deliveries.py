"""Tests that jobs on raw deliveries match reference parsers followed by each analysis's reference SQL."""

import os
import re
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.brute_force import parse_csv_records
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_input_file,
    load,
    to_tuples,
    read_parquet_rows,
)
from tests.workbooks import row, build_workbook
from zvirka.plans import (
    construction_sql,
    from_raw,
    ingest,
    mobility_sql,
    payroll_sql,
    procurement_sql,
)
from zvirka.sources.deliveries import (
    AMOUNT_HEADING,
    CSV_LAYOUTS,
    NAME_HEADING,
    PURPOSE_HEADING,
)
from zvirka.sources.tables import read_table
from zvirka.streaming.exports import stream_csv_ingest


def parse_field(text: str, data_type: str, dataset: str) -> object:
    if dataset == "permits":
        text = text.strip(" \t") or "NA"
    try:
        return (
            None
            if text == "NA"
            else {"string": str, "double": float}.get(data_type, int)(text)
        )
    except ValueError:
        return None


@pytest.fixture(scope="module")
def exports(medium_data):
    """Return the expected accepted records per dataset and one expected audit row per file."""
    accepted = {dataset: [] for dataset in CSV_LAYOUTS}
    audit_rows = []
    for file_id, dataset, content in to_tuples(
        load(medium_data, "csv_files").select(["file_id", "dataset", "content"])
    ):
        header, *records = parse_csv_records(content) or [[]]
        header_names, column_types = [name.lower() for name in header], CSV_LAYOUTS[
            dataset
        ].columns
        if not set(column_types) <= set(header_names):
            audit_rows.append(
                (file_id, dataset, "bad_header" if header else "empty", 0, 0)
            )
            continue
        valid_records = [
            dict(zip(header_names, record, strict=True))
            for record in records
            if len(record) == len(header)
        ]
        typed_records = (
            {
                name: parse_field(record[name], data_type, dataset)
                for name, data_type in column_types.items()
            }
            for record in valid_records
        )
        accepted[dataset] += [
            {"file_id": file_id, **record} for record in typed_records
        ]
        audit_rows.append(
            (
                file_id,
                dataset,
                "ok",
                len(valid_records),
                len(records) - len(valid_records),
            )
        )
    return accepted, audit_rows


@pytest.fixture(scope="module")
def exported_tables(exports, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("exported")
    for dataset, records in exports[0].items():
        append_input_file(data_dir, dataset, records)
    return data_dir


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (ingest.csv_scan_tenders, "tenders"),
        (ingest.csv_scan_typed, "permits"),
        (ingest.csv_scan_inferred, "institutions"),
    ],
)
def test_csv_scan_matches_reference_parser(spark, medium_data, exports, job, dataset):
    assert_rows_equal(
        job(spark, medium_data), [record.values() for record in exports[0][dataset]]
    )


def test_load_audit_is_consistent_with_quarantine(
    spark, medium_data, exports, tmp_path
):
    assert_rows_equal(
        ingest.csv_load_audit(spark, medium_data, str(tmp_path)), exports[1]
    )
    expected_quarantine_counts = +Counter(
        {
            file_id: n_rejected + (status != "ok")
            for file_id, _, status, _, n_rejected in exports[1]
        }
    )
    assert (
        Counter(
            entry["file_id"] for entry in read_parquet_rows(tmp_path / "quarantine")
        )
        == expected_quarantine_counts
    )


def test_schema_inference_reports_types_and_leading_zeros(spark, medium_data, exports):
    inferred_df = ingest.csv_schema_inference(spark, medium_data)
    column_stats = {
        (entry.dataset, entry.column_name): entry for entry in inferred_df.collect()
    }
    assert all(
        entry.n_values + entry.n_missing == len(exports[0][entry.dataset])
        for entry in column_stats.values()
    )
    codes = [record["edrpou"] or "" for record in exports[0]["permits"]]
    assert (
        column_stats["permits", "edrpou"].n_leading_zeros
        == sum(bool(re.fullmatch("0[0-9]+", code)) for code in codes)
        > 0
    )
    columns = ("exams", "Birth"), ("tenders", "all_money"), ("exams", "UkrBall100")
    assert [column_stats[column].inferred_type for column in columns] == [
        "bigint",
        "double",
        "string",
    ]


def test_stream_csv_ingest_loads_each_file_exactly_once(
    spark, medium_data, exports, tmp_path
):
    files = load(medium_data, "csv_files")
    for batch in (files.slice(25), files.slice(0, 25)):
        pq.write_to_dataset(
            batch, tmp_path / "csv_files.parquet", partition_cols=["dataset"]
        )
        summary_df = stream_csv_ingest(spark, str(tmp_path), str(tmp_path / "out"))
    expected = []
    for dataset, records in exports[0].items():
        statuses, _, rejected_counts = zip(
            *(entry[2:] for entry in exports[1] if entry[1] == dataset), strict=True
        )
        expected.append(
            (
                dataset,
                len(statuses),
                len(statuses) - statuses.count("ok"),
                len(records),
                sum(rejected_counts),
            )
        )
        assert len(read_parquet_rows(tmp_path / "out" / dataset)) == len(records)
    assert_rows_equal(summary_df, expected)


ANALYSES = {
    "procurement_linkage_from_csv": (
        f"SELECT * EXCLUDE (tender_row, match_kind) FROM ({procurement_sql.PROCUREMENT_LINKAGE})"
    ),
    "construction_ranking_from_csv": f"SELECT * EXCLUDE (tender_row) FROM ({construction_sql.CONSTRUCTION_RANKING})",
    "regional_mobility_from_csv": mobility_sql.REGIONAL_MOBILITY,
}


@pytest.mark.parametrize("job", ANALYSES)
def test_analysis_from_csv_matches_reference_sql(
    spark, medium_data, exported_tables, in_parallel, job
):
    def check_job(job_name):
        assert_matches_sql(
            getattr(from_raw, job_name)(spark, medium_data),
            ANALYSES[job_name],
            exported_tables,
        )

    in_parallel(check_job, job)


def test_ledgers_round_trip_through_workbooks(spark, small_data, tmp_path):
    workbooks = [{"ledger": "expenses", "content": b"not a workbook"}]
    expected = []
    for ledger, sheet_name in (("expenses", "salary"), ("donations", "Внески")):
        entries = [
            entry
            for entry in load(small_data, ledger).to_pylist()
            if (entry["name"] or "").strip(" \t")
        ]
        data_dir = append_input_file(tmp_path, ledger, entries)
        values = [
            (entry["name"], entry.get("purpose"), entry["amount"]) for entry in entries
        ]
        for name, purpose, amount in values:
            expected.append(
                (ledger, name.strip(" \t"), purpose and purpose.strip(), amount)
            )
        for chunk in (values[::2], values[1::2]):
            numbered_rows = enumerate(
                [(NAME_HEADING, PURPOSE_HEADING, AMOUNT_HEADING), *chunk], start=1
            )
            rows_xml = "".join(
                row(row_number, *cells) for row_number, cells in numbered_rows
            )
            workbooks.append(
                {"ledger": ledger, "content": build_workbook({sheet_name: rows_xml})}
            )
    append_input_file(tmp_path, "workbooks", workbooks)
    assert_rows_equal(
        ingest.xlsx_scan(spark, data_dir, str(tmp_path / "out")).drop(
            "workbook_id", "sheet_row"
        ),
        expected,
    )
    assert [
        entry["workbook_id"] for entry in read_parquet_rows(tmp_path / "out/quarantine")
    ] == [1]
    trimmed_purpose_sql = payroll_sql.PAYROLL_DONOR_OVERLAP.replace(
        "WHERE purpose =", "WHERE trim(purpose) ="
    )
    assert_matches_sql(
        from_raw.payroll_donor_overlap_from_workbooks(spark, data_dir),
        trimmed_purpose_sql,
        data_dir,
    )


def test_collect_deliveries_loads_raw_files_into_tables(spark, small_data, tmp_path):
    extensions_by_table = {
        "csv_files": "csv",
        "workbooks": "xlsx",
        "registry_responses": "json",
    }
    expected = {table: [] for table in extensions_by_table}
    for table, extension in extensions_by_table.items():
        for file_id, *subdirs, _, content in to_tuples(load(small_data, table)):
            if content:
                path = tmp_path.joinpath("raw", *subdirs, f"{file_id}.{extension}")
                path.parent.mkdir(parents=True, exist_ok=True)
                path.write_bytes(
                    content if isinstance(content, bytes) else content.encode()
                )
                os.utime(path, (86_400, 86_400))
                expected[table].append((*subdirs, datetime(1970, 1, 2), content))
    counts_df = ingest.collect_deliveries(
        spark, str(tmp_path / "raw"), str(tmp_path / "tables")
    )
    assert_rows_equal(
        counts_df, [(table, len(rows)) for table, rows in expected.items()]
    )
    for table, rows in expected.items():
        stored_df = read_table(spark, str(tmp_path / "tables"), table)
        assert_rows_equal(stored_df.drop(stored_df.columns[0]), rows)
