"""Tests that streaming jobs produce the same final result regardless of micro-batch boundaries and restarts."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, assert_rows_equal, append_input_file, load
from zvirka.cli import discover_jobs
from zvirka.sources.batches import BatchTable
from zvirka.streaming import final_results_sql
from zvirka.streaming.admissions import stream_regional_mobility
from zvirka.streaming.permits import stream_housing_counts
from zvirka.streaming.tenders import stream_tender_linkage

# Job name -> (streamed tables, static tables).
INPUTS = {
    "stream_tender_linkage": (["tenders"], ["institutions"]),
    "permit_register_upsert": (["permits"], []),
    "stream_housing_counts": (["permits"], ["institutions"]),
    "stream_ledger_dedup": (["expenses"], []),
    "stream_donation_screening": (["donations"], ["expenses"]),
    "stream_monthly_overlap": (["donations"], ["expenses"]),
    "stream_salary_then_donation": (["expenses", "donations"], []),
    "stream_regional_mobility": (["admissions"], ["exams"]),
}


@pytest.fixture(scope="class")
def fail_after_storing_the_second_batch():
    """Raise after each table's first successful write of batch 1, forcing the stream to replay a stored batch."""
    original_write = BatchTable.write
    failed_paths = set()

    def write_then_fail(table, batch_id, df):
        write_result = original_write(table, batch_id, df)
        if batch_id == 1 and table.path not in failed_paths:
            failed_paths.add(table.path)
            raise OSError("stopped for the test")
        return write_result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "write", write_then_fail)
        yield


@pytest.mark.usefixtures("fail_after_storing_the_second_batch")
class TestShuffledBatchesWithStops:
    @pytest.mark.parametrize("job", INPUTS)
    def test_final_result_matches_reference_sql(
        self, spark, awkward_data, tmp_path_factory, in_parallel, job
    ):
        def check_job(job_name):
            work_dir, (streamed_tables, static_tables) = (
                tmp_path_factory.mktemp(job_name),
                INPUTS[job_name],
            )
            for table in static_tables:
                append_input_file(work_dir, table, load(awkward_data, table))
            for table in streamed_tables:
                rows = load(awkward_data, table)
                permutation = random.Random(23).sample(
                    range(rows.num_rows), rows.num_rows
                )
                for batch_index in range(3):
                    append_input_file(
                        work_dir, table, rows.take(permutation[batch_index::3])
                    )
            for n_restarts in range(4):
                try:
                    result_df = discover_jobs()[job_name](
                        spark, str(work_dir), str(work_dir / "out"), files_per_batch=1
                    )
                except StreamingQueryException as exc:
                    assert "stopped for the test" in str(exc)
                else:
                    assert_matches_sql(
                        result_df,
                        getattr(final_results_sql, job_name.upper()),
                        awkward_data,
                    )
                    return n_restarts, len(list(work_dir.glob("out/*/batch=1")))

        n_restarts, n_tables = in_parallel(check_job, job)
        assert n_restarts == n_tables > 0


def test_fuzzy_link_is_retracted_when_exact_match_arrives(spark, tmp_path):
    append_input_file(tmp_path, "institutions", [{"university_name": "Ліцей Гамма"}])
    # The misspelling is synthetic test data.
    for tender_row, name, distance in ((1, "Ліцей Гамам", 1), (2, "Ліцей Гамма", 0)):
        data_dir = append_input_file(
            tmp_path, "tenders", [{"tender_row": tender_row, "university_name": name}]
        )
        links_df = stream_tender_linkage(spark, data_dir, str(tmp_path / "out"))
        assert_rows_equal(links_df, [(1, tender_row, distance, None, None)])


def test_permit_update_reassigns_count_to_new_builder(spark, tmp_path):
    append_input_file(
        tmp_path,
        "institutions",
        [{"university_edrpou": 11111111}, {"university_edrpou": 22222222}],
    )
    for day, code in ((1, "11111111"), (2, "22222222")):
        permit = {
            "edrpou": code,
            "type_of_construction": "житло",
            "received_at": datetime(2018, 1, day),
        }
        data_dir = append_input_file(tmp_path, "permits", [permit])
        assert_rows_equal(
            stream_housing_counts(spark, data_dir, str(tmp_path / "out")),
            [(day, code, 1)],
        )


def test_second_matching_admission_removes_exam_taker_from_counts(spark, tmp_path):
    append_input_file(tmp_path, "exams", [{"regname": "м.Київ", "ukrball100": "150,0"}])
    for entrant_row, expected in ((1, [("м. Київ", "stayed", 1, 100)]), (2, [])):
        admission = {"entrant_row": entrant_row, "ukr_mark": "150", "region": "м. Київ"}
        data_dir = append_input_file(tmp_path, "admissions", [admission])
        assert_rows_equal(
            stream_regional_mobility(spark, data_dir, str(tmp_path / "out")), expected
        )
