"""Tests for jobs that resume from the stored output of a previous run."""

import json
from datetime import datetime

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_input_file,
    load,
    run_sql,
    to_tuples,
    read_parquet_rows,
)
from zvirka.plans import (
    construction_sql,
    mobility_sql,
    payroll,
    payroll_sql,
    procurement_sql,
    refresh,
    refresh_sql,
    run_all,
)


def answer(response_id, day, name):
    body = json.dumps(
        [{"university": {"id": 1, "name": name}}, {"university": {"name": "no id"}}]
    )
    return {
        "response_id": response_id,
        "fetched_at": datetime(2019, 1, day),
        "body": body,
    }


def test_upsert_does_not_overwrite_newer_response_with_older(spark, tmp_path):
    runs = [
        ([answer(1, 20, "new"), {"body": "[{"}], "updated"),
        ([answer(3, 10, "old")], "unchanged"),
    ]
    for run_index, (responses, expected_outcome) in enumerate(runs):
        append_input_file(
            tmp_path / str(run_index), "institutions", [{"university_name": "stored"}]
        )
        data_dir = append_input_file(
            tmp_path / str(run_index), "registry_responses", responses
        )
        merged_df = refresh.registry_refresh_upsert(
            spark, data_dir, str(tmp_path / "out")
        )
        assert_rows_equal(
            merged_df.select("university_name", "outcome"), [("new", expected_outcome)]
        )
        assert len(read_parquet_rows(tmp_path / "out/quarantine")) == len(responses)


def test_relink_is_idempotent_and_matches_full_recompute(spark, awkward_data, tmp_path):
    assert not refresh.relink_after_refresh(
        spark, awkward_data, str(tmp_path)
    ).isEmpty()
    assert refresh.relink_after_refresh(spark, awkward_data, str(tmp_path)).isEmpty()
    full_recompute_cte = procurement_sql.build_links_cte(
        institutions=f"({refresh_sql.REGISTRY_REFRESH_UPSERT})"
    )
    columns = ["university_id", "tender_row", "university_short_name", "distance"]
    stored_df = refresh.open_links_table(spark, str(tmp_path)).read().select(columns)
    assert_matches_sql(
        stored_df,
        f"{full_recompute_cte} SELECT {', '.join(columns)} FROM links",
        awkward_data,
    )


def test_restart_recomputes_only_failed_stale_or_corrupt_results(
    spark, small_data, tmp_path, monkeypatch
):
    for table in {table for tables in run_all.INPUTS.values() for table in tables}:
        data_dir = append_input_file(tmp_path, table, load(small_data, table))
    out_dir = tmp_path / "out"

    def list_output_files():
        return {
            result_name: sorted((out_dir / result_name).glob("*.parquet"))
            for result_name in run_all.INPUTS
        }

    with monkeypatch.context() as patch:
        patch.setattr(
            payroll,
            "overlap_totals",
            lambda _: spark.range(1).selectExpr("int(raise_error('stopped'))"),
        )
        with pytest.raises(Exception, match="stopped"):
            run_all.run_all_analyses(spark, data_dir, str(out_dir))
    assert "payroll_donor_overlap" not in [
        row["result_name"] for row in read_parquet_rows(out_dir / "results")
    ]

    files_before = list_output_files()
    files_before["regional_mobility"][0].write_bytes(b"cut short for the test")
    append_input_file(tmp_path, "permits", [{"edrpou": "00000000"}])
    row_counts = dict(
        to_tuples(run_all.run_all_analyses(spark, data_dir, str(out_dir)))
    )
    recomputed = {
        result_name
        for result_name, paths in list_output_files().items()
        if paths != files_before[result_name]
    }
    assert recomputed == {
        "payroll_donor_overlap",
        "regional_mobility",
        "construction_ranking",
    }

    sql_by_name = {
        **vars(procurement_sql),
        **vars(construction_sql),
        **vars(payroll_sql),
        **vars(mobility_sql),
    }
    assert set(row_counts) == set(run_all.INPUTS)
    for result_name, n_rows in row_counts.items():
        expected = to_tuples(run_sql(sql_by_name[result_name.upper()], data_dir))
        assert n_rows == len(expected)
        assert_rows_equal(spark.read.parquet(str(out_dir / result_name)), expected)
