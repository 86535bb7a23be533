"""Tests for the physical plans of the join and streaming jobs, including those of their intermediate tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_matches_sql, append_input_file, load, get_physical_plan
from zvirka.cli import discover_jobs
from zvirka.plans.mobility import (
    deduplicate_exam_takers,
    regional_mobility,
    count_taker_cohorts,
)
from zvirka.plans.mobility_sql import REGIONAL_MOBILITY
from zvirka.plans.scores import read_score_tables
from zvirka.streaming import runner

JOINS = (
    "exact_links_after_cleaning",
    "institutions_with_permits",
    "composite_score_join",
    "buyers_with_permit_counts",
    "salaries_of_donors",
    "donations_by_salaried",
    "donations_from_outsiders",
    "fuzzy_left_join",
    "donations_near_payroll",
    "near_missed_payroll_names",
    "join_coverage",
    "donations_traced_to_payroll",
    "registry_buyer_spellings",
    "taker_link_status",
    "near_score_linkage",
)
# Input tables per streaming job. The first table receives a small final micro-batch.
STREAMS = {
    "stream_tender_linkage": ("tenders", "institutions"),
    "stream_donation_screening": ("donations", "expenses"),
    "permit_register_upsert": ("permits",),
    "stream_housing_counts": ("permits", "institutions"),
    "stream_salary_then_donation": ("donations", "expenses"),
    "stream_regional_mobility": ("admissions", "exams"),
}


@pytest.fixture(scope="class")
def check_every_write():
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert not re.search("Cartesian|NestedLoop", get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield


@pytest.mark.usefixtures("check_every_write")
class TestOnlyEqualityJoins:
    @pytest.mark.parametrize("job", JOINS)
    def test_plan_has_no_cartesian_or_nested_loop_join(
        self, without_broadcasts, awkward_data, in_parallel, job
    ):
        plan = in_parallel(
            lambda job_name: get_physical_plan(
                discover_jobs()[job_name](without_broadcasts, awkward_data)
            ),
            job,
        )
        assert not re.search("Cartesian|NestedLoop", plan)


def test_exams_are_shuffled_once_by_id_and_once_by_pattern(
    without_broadcasts, small_data
):
    exams_df, admissions_df = read_score_tables(without_broadcasts, small_data)
    exam_side_plan = get_physical_plan(
        count_taker_cohorts(deduplicate_exam_takers(exams_df), admissions_df)
    ).split("FileScan")[0]
    assert exam_side_plan.count("Exchange hashpartitioning") == 2


def test_skewed_score_patterns_are_split_without_changing_results(
    without_broadcasts, large_data
):
    exams_df, admissions_df = read_score_tables(without_broadcasts, large_data)
    assert "_left_part" in get_physical_plan(
        count_taker_cohorts(deduplicate_exam_takers(exams_df), admissions_df)
    )
    assert_matches_sql(
        regional_mobility(without_broadcasts, large_data), REGIONAL_MOBILITY, large_data
    )


@pytest.fixture(scope="class")
def shuffled_rows(meter):
    """Yield a function that returns the shuffled row count per micro-batch, given a stream's output directory."""
    original_land_and_process = runner.land_and_process

    def land_and_process_with_label(
        session, out_dir, process, history, batch_df, batch_id
    ):
        with meter.labelled(f"{out_dir}#{batch_id}"):
            original_land_and_process(
                session, out_dir, process, history, batch_df, batch_id
            )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "land_and_process", land_and_process_with_label)
        yield lambda out_dir: [
            meter.cost(f"{out_dir}#{batch_id}").shuffled for batch_id in range(2)
        ]


class TestSmallBatches:
    @pytest.mark.parametrize("job", STREAMS)
    def test_neither_history_nor_static_side_is_shuffled(
        self,
        without_broadcasts,
        medium_data,
        large_data,
        tmp_path_factory,
        in_parallel,
        shuffled_rows,
        job,
    ):
        def measure_shuffled_rows(job_name):
            work_dir, (streamed_table, *other_tables) = (
                tmp_path_factory.mktemp(job_name),
                STREAMS[job_name],
            )
            # This job packs adjacent permits into one row, so it needs the large dataset to shuffle thousands of rows.
            data_dir = (
                large_data if job_name == "stream_housing_counts" else medium_data
            )
            for table in other_tables:
                append_input_file(work_dir, table, load(data_dir, table))
            for batch in (
                load(data_dir, streamed_table).slice(2),
                load(data_dir, streamed_table).slice(0, 2),
            ):
                append_input_file(work_dir, streamed_table, batch)
            discover_jobs()[job_name](
                without_broadcasts,
                str(work_dir),
                str(work_dir / "out"),
                files_per_batch=1,
            )
            return shuffled_rows(work_dir / "out")

        large_batch_shuffled, small_batch_shuffled = in_parallel(
            measure_shuffled_rows, job
        )
        assert small_batch_shuffled < 300 < 2_000 < large_batch_shuffled
