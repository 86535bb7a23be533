"""Tests that after a static table is revised, a stream's result matches a full recompute with the revised table."""

import random
import shutil
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_input_file,
    load,
    to_tuples,
)
from zvirka.cli import discover_jobs
from zvirka.operators.buckets import store_bucketed
from zvirka.sources.batches import BatchTable
from zvirka.sources.tables import read_stream, read_table
from zvirka.streaming import final_results_sql
from zvirka.streaming.ledgers import stream_monthly_overlap
from zvirka.streaming.runner import get_history_table
from zvirka.streaming.static_side import StaticSide

# Job name -> (streamed table, static table).
INPUTS = {
    "stream_tender_linkage": ("tenders", "institutions"),
    "stream_donation_screening": ("donations", "expenses"),
    "stream_regional_mobility": ("admissions", "exams"),
    "stream_monthly_overlap": ("donations", "expenses"),
    "stream_housing_counts": ("permits", "institutions"),
}


def shuffled(table: pa.Table, seed: int) -> pa.Table:
    return table.take(random.Random(seed).sample(range(table.num_rows), table.num_rows))


def split_into_versions(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return overlapping old and new versions of a table, each sampling about half of its names or ids.

    In the old version, some institutions have their ids swapped.
    """
    keys = table["name" if "name" in table.column_names else 0].to_pylist()
    old_version, new_version = (
        table.filter([random.Random(f"{seed} {key}").random() < 0.5 for key in keys])
        for seed in (1, 2)
    )
    if "university_id" in old_version.column_names:
        ids = old_version["university_id"].to_pylist()
        old_version = old_version.set_column(
            0, "university_id", pa.array([*reversed(ids[:30]), *ids[30:]])
        )
    return old_version, new_version


@pytest.mark.parametrize("job", INPUTS)
def test_static_table_revision_applies_to_earlier_and_later_rows(
    spark, awkward_data, tmp_path_factory, in_parallel, job
):
    def check_job(job_name):
        work_dir, (streamed_table, static_table) = (
            tmp_path_factory.mktemp(job_name),
            INPUTS[job_name],
        )
        run_job = partial(
            discover_jobs()[job_name], spark, str(work_dir), str(work_dir / "out")
        )
        rows, (old_version, new_version) = shuffled(
            load(awkward_data, streamed_table), 3
        ), split_into_versions(load(awkward_data, static_table))
        append_input_file(work_dir, static_table, old_version)
        append_input_file(work_dir, streamed_table, rows.slice(0, rows.num_rows // 2))
        stale_rows = set(map(repr, to_tuples(run_job())))

        pq.write_table(new_version, work_dir / f"{static_table}.parquet/part-0.parquet")
        revised_df = run_job()
        assert_matches_sql(
            revised_df, getattr(final_results_sql, job_name.upper()), work_dir
        )
        append_input_file(work_dir, streamed_table, rows.slice(rows.num_rows // 2))
        assert_matches_sql(
            run_job(), getattr(final_results_sql, job_name.upper()), work_dir
        )
        return stale_rows, set(map(repr, to_tuples(revised_df)))

    stale_rows, revised_rows = in_parallel(check_job, job)
    assert stale_rows - revised_rows and revised_rows - stale_rows


def test_resume_fails_when_previous_static_version_is_missing(spark, tmp_path):
    for table in INPUTS["stream_monthly_overlap"]:
        data_dir = append_input_file(tmp_path, table, [{"name": "Анна"}])
    stream_monthly_overlap(spark, data_dir, str(tmp_path / "out"))
    append_input_file(tmp_path, "expenses", [{"name": "Богдан"}])
    for missing_dir in ("_indexes", "_versions"):
        incomplete_out_dir = shutil.copytree(
            tmp_path / "out",
            tmp_path / f"without{missing_dir}",
            ignore=shutil.ignore_patterns(missing_dir),
        )
        with pytest.raises(FileNotFoundError, match="start a new output folder"):
            stream_monthly_overlap(spark, data_dir, str(incomplete_out_dir))


def test_failed_steps_are_replayed_with_their_original_static_version(spark, tmp_path):
    data_dir = str(tmp_path)
    out_dir = str(tmp_path / "out")
    calls = []
    steps_to_fail = {1, 2}
    result_table = BatchTable(spark, f"{out_dir}/result", "id bigint")

    def record_and_commit(step, *call):
        calls.append((step, *call))
        if step in steps_to_fail:
            steps_to_fail.remove(step)
            raise OSError("stopped for the test")
        result_table.write(step, spark.range(1))

    def process_batch(index, batch_df, step):
        record_and_commit(
            step,
            "batch",
            sorted(key for key, in to_tuples(index.rows())),
            to_tuples(batch_df),
        )

    def run_stream():
        open_index = partial(
            store_bucketed,
            read_table(spark, data_dir, "institutions").select(key_column),
            [key_column],
        )
        stream_df = read_stream(spark, data_dir, "tenders", 1).select("tender_row")
        static_side = StaticSide(spark, data_dir, "institutions", out_dir, open_index)
        history = get_history_table(stream_df, out_dir)
        static_side.drain(
            stream_df,
            result_table,
            process_batch,
            lambda changes_df, step: record_and_commit(
                step, "revision", to_tuples(changes_df)
            ),
            history,
        )
        return history

    key_column = "university_id"
    for row_id in (1, 2, 3, 4):
        append_input_file(tmp_path, "institutions", [{key_column: row_id}])
        if row_id != 3:
            append_input_file(tmp_path, "tenders", [{"tender_row": row_id}])
        if row_id in (2, 3):
            with pytest.raises(Exception, match="stopped for the test"):
                run_stream()
        else:
            history = run_stream()

    assert [(*call[:-1], sorted(call[-1])) for call in calls] == [
        (0, "batch", [1], [(1,)]),
        *[(1, "batch", [1], [(2,)])] * 2,
        *[(2, "revision", [(2, 1), (3, 1)])] * 2,
        (3, "batch", [1, 2, 3], [(4,)]),
        (4, "revision", [(4, 1)]),
    ]
    assert_rows_equal(history.read(), [(1,), (2,), (4,)])
