"""Tests for the side outputs that each analysis writes with its result. All names in the test data are fictional."""

from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pytest

from tests.brute_force import assign_in_order
from tests.support import (
    assert_rows_equal,
    append_input_file,
    load,
    run_sql,
    to_tuples,
    read_parquet_rows,
)
from zvirka import cli
from zvirka.plans import (
    construction,
    link_quality,
    mobility,
    payroll,
    procurement,
    procurement_sql,
    scores,
)
from zvirka.plans.explore import rows_sql
from zvirka.plans.explore.rows import donations_to_audit, largest_buyers_first
from zvirka.sources.csv import read_csv
from zvirka.sources.tables import SchemaError


@pytest.fixture
def linked_data(tmp_path):
    names = ["Ліцей Гамма", "ліцей гамма.", "Музей флоту"]
    append_input_file(
        tmp_path,
        "institutions",
        [{"university_name": name, "university_edrpou": 123456} for name in names],
    )
    return append_input_file(tmp_path, "tenders", [{"university_name": "Ліцей Гамам"}])


def test_linkage_writes_input_reports_and_rerun_overwrites_links(
    spark, linked_data, tmp_path
):
    out_dir = tmp_path / "out"
    procurement.procurement_linkage(spark, linked_data, str(out_dir))
    assert [
        row["university_id"]
        for row in read_parquet_rows(out_dir / "unlinked_institutions")
    ] == [3]
    assert [
        tuple(row.values()) for row in read_parquet_rows(out_dir / "name_counts")
    ] == [("institutions", 3, 2), ("tenders", 1, 1)]
    append_input_file(
        tmp_path, "tenders", [{"tender_row": 2, "university_name": "ЛІЦЕЙ ГАММА"}]
    )
    procurement.procurement_linkage(spark, linked_data, str(out_dir))
    assert [
        row["tender_row"] for row in read_parquet_rows(out_dir / "procurement_links")
    ] == [2, 2]


def test_ranking_reports_shared_codes_and_counts_each_permit_once(
    spark, linked_data, tmp_path
):
    append_input_file(
        tmp_path,
        "permits",
        3 * [{"edrpou": "00123456", "type_of_construction": "житловий будинок"}],
    )
    ranking_df = construction.construction_ranking(
        spark, linked_data, str(tmp_path / "out")
    )
    assert [row.dabi_n for row in ranking_df.collect()] == [3, 3]
    expected_shared_code = {
        "code": "00123456",
        "n_institutions": 2,
        "n_links": 2,
        "dabi_n": 3,
    }
    assert read_parquet_rows(tmp_path / "out/shared_codes") == [expected_shared_code]
    assert read_parquet_rows(tmp_path / "out/housing_total") == [
        {"n_codes": 1, "n_permits": 3}
    ]


def test_ranking_is_written_in_descending_order(spark, small_data, tmp_path):
    construction.construction_ranking(spark, small_data, str(tmp_path))
    counts = [
        row["dabi_n"] for row in read_parquet_rows(tmp_path / "construction_ranking")
    ]
    assert counts == sorted(counts, reverse=True) != sorted(counts)


def test_numeric_permit_codes_raise_schema_error_before_any_write(
    spark, linked_data, small_data, tmp_path
):
    permits = load(small_data, "permits")
    append_input_file(
        tmp_path,
        "permits",
        permits.set_column(1, "edrpou", pa.array(range(permits.num_rows))),
    )
    with pytest.raises(SchemaError, match="edrpou is bigint, expected string"):
        construction.construction_ranking(spark, linked_data, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_payroll_overlap_writes_matched_name_reports(spark, tmp_path):
    append_input_file(
        tmp_path, "expenses", [{"name": "Cоломко Іва", "amount": Decimal(100)}]
    )
    data_dir = append_input_file(
        tmp_path, "donations", [{"name": "Солмоко Іва", "amount": Decimal(7)}]
    )
    totals_df = payroll.payroll_donor_overlap(spark, data_dir, str(tmp_path / "out"))
    assert to_tuples(totals_df) == [(1, 100, 0, 7)]
    assert read_parquet_rows(tmp_path / "out/shared_names") == [
        {"name": "соломко іва", "has_exact": False, "has_near": True}
    ]
    assert (
        read_parquet_rows(tmp_path / "out/spelling_pairs")[0]["donor_name"]
        == "солмоко іва"
    )
    assert read_parquet_rows(tmp_path / "out/latin_runs") == [
        {"source": "salaries", "token": "C", "n": 1}
    ]


def test_mobility_rounds_half_to_even_and_writes_no_personal_data(spark, tmp_path):
    exam_scores = ["101,0", *["102,0"] * 7, "103,0", "junk"]
    append_input_file(
        tmp_path,
        "exams",
        [{"regname": "м.Київ", "ukrball100": score} for score in exam_scores],
    )
    admissions = [
        ("101", "м. Київ"),
        ("102", "Лісова область"),
        ("103", None),
        ("103", None),
    ]
    data_dir = append_input_file(
        tmp_path,
        "admissions",
        [{"ukr_mark": score, "region": region} for score, region in admissions],
    )
    out_dir = tmp_path / "out"
    mobility_df = mobility.regional_mobility(spark, data_dir, str(out_dir))
    assert_rows_equal(
        mobility_df, [("м. Київ", "stayed", 1, 12), ("м. Київ", "moved", 7, 88)]
    )
    assert read_parquet_rows(out_dir / "link_report") == [
        {"n_unique": 8, "n_ambiguous": 1, "n_unmatched": 1}
    ]
    assert (
        sum(row["n_unparsable"] for row in read_parquet_rows(out_dir / "score_report"))
        == 1
    )
    assert not {"outid", "name", "entrant_row"} & {
        column
        for table_dir in out_dir.iterdir()
        for column in read_parquet_rows(table_dir)[0]
    }


def test_exam_extract_samples_input_and_round_trips_through_csv(
    spark, awkward_data, tmp_path
):
    extract_df = scores.exam_extract(
        spark, awkward_data, str(tmp_path), size=1_200, seed=4
    )
    all_exams_sql = """
        SELECT outid, regname, COLUMNS('^(ukr|math|bio|hist|eng|geo|chem|phys)ball100'),
               coalesce(nullif(spaball100, 'null'), nullif(deuball100, 'null'), nullif(fraball100, 'null'))
        FROM exams"""
    rows = to_tuples(extract_df)
    assert len(rows) == 1_200
    assert not Counter(rows) - Counter(to_tuples(run_sql(all_exams_sql, awkward_data)))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "exam_extract"), dict(extract_df.dtypes)), rows
    )


def test_review_sample_is_subset_of_links_stratified_by_distance(spark, awkward_data):
    sql = f"""{procurement_sql.LINKS}
        SELECT university_id, tender_row, i.university_name, t.university_name, distance
        FROM links JOIN institutions i USING (university_id) JOIN tenders t USING (tender_row)"""
    links = to_tuples(run_sql(sql, awkward_data))
    sample = to_tuples(link_quality.link_review_sample(spark, awkward_data))
    assert set(sample) <= set(links)
    assert len(set(sample)) == len(sample)
    counts_by_distance = Counter(link[-1] for link in links)
    assert Counter(link[-1] for link in sample) == {
        distance: min(count, 50) for distance, count in counts_by_distance.items()
    }


def test_one_to_one_assignment_follows_candidate_order(spark, awkward_data):
    sql = f"""
        SELECT university_id, tender_row, distance FROM ({procurement_sql.FUZZY_LEFT_JOIN})
        JOIN institutions USING (university_id)
        WHERE {procurement_sql.IS_PUBLIC} AND registry_name != '' AND tender_name != ''"""
    candidates = to_tuples(run_sql(sql, awkward_data))
    assert_rows_equal(
        procurement.one_to_one_assignment(spark, awkward_data),
        assign_in_order(candidates),
    )


def test_normalise_scores_reports_unparsable_values(spark, tmp_path):
    append_input_file(
        tmp_path, "exams", [{"ukrball100": "1,2,3", "mathball100": "null"}]
    )
    scores.normalise_scores(
        spark,
        append_input_file(tmp_path, "admissions", [{"math": ""}]),
        str(tmp_path / "out"),
    )
    report = read_parquet_rows(tmp_path / "out/score_report")
    unparsable = {
        row["column_name"]: row["commonest_bad"]
        for row in report
        if row["n_unparsable"]
    }
    assert unparsable == {"ukrball100": "1,2,3", "math": ""}


def test_buyers_are_sorted_with_ties_in_input_order_and_nulls_last(spark, awkward_data):
    expected = run_sql(rows_sql.LARGEST_BUYERS_FIRST, awkward_data)[
        "tender_row"
    ].to_pylist()
    assert [
        row.tender_row for row in largest_buyers_first(spark, awkward_data).collect()
    ] == expected


def test_audit_sample_is_subset_of_donations(spark, awkward_data):
    sample = Counter(to_tuples(donations_to_audit(spark, awkward_data)))
    assert sample.total() == 200
    assert sample <= Counter(
        to_tuples(load(awkward_data, "donations").drop_columns("received_at"))
    )


def test_cli_passes_options_to_jobs(spark, small_data, tmp_path):
    cli.main(["head_rows", small_data, str(tmp_path), "--size", "2"])
    assert [row["tender_row"] for row in read_parquet_rows(tmp_path / "head_rows")] == [
        1,
        2,
    ]
    cli.main(
        ["csv_scan_typed", small_data, str(tmp_path), "--types", '{"edrpou": "bigint"}']
    )
    assert isinstance(read_parquet_rows(tmp_path / "permits")[0]["edrpou"], int)


def test_latin_runs_are_counted_per_ledger_including_duplicate_names(spark, tmp_path):
    append_input_file(
        tmp_path,
        "expenses",
        [{"name": name} for name in ("Cірко Iван", "Cірко Iван", "Cич", None)],
    )
    data_dir = append_input_file(
        tmp_path, "donations", [{"name": name} for name in ("Cич", "Бойko", "Бойko")]
    )
    payroll.payroll_donor_overlap(spark, data_dir, str(tmp_path / "out"))
    latin_runs = sorted(
        tuple(row.values()) for row in read_parquet_rows(tmp_path / "out/latin_runs")
    )
    assert latin_runs == [
        ("donations", "C", 1),
        ("donations", "ko", 2),
        ("salaries", "C", 3),
        ("salaries", "I", 2),
    ]
