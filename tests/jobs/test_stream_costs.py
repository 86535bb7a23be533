"""Tests that the cost of an incremental run scales with batch size, not history size. All rows are synthetic."""

from datetime import date, datetime
from functools import partial
from hashlib import sha256

import pytest

from tests.support import assert_rows_equal, append_input_file, to_tuples
from zvirka.cli import discover_jobs
from zvirka.concurrency import run_concurrently
from zvirka.sources.tables import read_stream
from zvirka.streaming.ledgers import stream_monthly_overlap
from zvirka.streaming.state import track_max_by_key

N_KEYS = 5_000
HISTORY_SIZES = 15_000, 150_000
LETTERS = {byte: "абвгдежзиклмнпрстуфцчшщюя"[byte % 25] for byte in range(256)}
# Input tables seeded with history for each streaming job. The last table receives the new batch.
INPUTS = {
    "stream_tender_linkage": ("institutions", "tenders"),
    "stream_donation_screening": ("expenses", "donations"),
    "stream_salary_then_donation": ("expenses", "donations"),
    "stream_regional_mobility": ("exams", "admissions"),
    "stream_monthly_overlap": ("expenses", "donations"),
    "stream_housing_counts": ("institutions", "permits"),
    "permit_register_upsert": ("permits",),
}


def record(entity_id, row_id):
    """Build a person, institution or permit row for use in any table. It matches only rows with the same entity id."""
    name = (
        sha256(str(entity_id).encode())
        .digest()[:24]
        .decode("latin-1")
        .translate(LETTERS)
    )
    return {
        **dict.fromkeys(
            ("university_id", "tender_row", "payment_id", "donation_id", "entrant_row"),
            row_id,
        ),
        **dict.fromkeys(("name", "university_name"), name),
        **dict.fromkeys(("permit_id", "university_edrpou"), 10**7 + entity_id),
        **dict.fromkeys(
            ("edrpou", "outid", "ukrball100", "ukr_mark"), str(10**7 + entity_id)
        ),
        "type_of_construction": f"житло {row_id}",
        "paid_on": date(2018, 1, 1),
    }


@pytest.fixture(scope="class")
def past():
    return [record(entity_id, entity_id) for entity_id in range(max(HISTORY_SIZES))]


class TestTenTimesTheHistory:
    @pytest.mark.parametrize("job", INPUTS)
    def test_batch_read_and_shuffle_cost_is_independent_of_history_size(
        self,
        without_broadcasts,
        tmp_path_factory,
        in_parallel,
        meter,
        past,
        record_property,
        job,
    ):
        def measure_batch_cost(job_name, history_size):
            work_dir = tmp_path_factory.mktemp(f"{job_name}_{history_size}_")
            run_job = partial(
                discover_jobs()[job_name],
                without_broadcasts,
                str(work_dir),
                str(work_dir / "out"),
            )
            for table in INPUTS[job_name]:
                append_input_file(work_dir, table, past[:history_size])
            run_job()
            # 10% of the batch reuses existing keys, spread evenly across the history.
            entity_ids = [
                *range(0, history_size, 10 * history_size // N_KEYS),
                *range(10**6, 10**6 + 9 * N_KEYS // 10),
            ]
            later_timestamp = {"received_at": datetime(2019, 1, 1)}
            append_input_file(
                work_dir,
                INPUTS[job_name][-1],
                [
                    record(entity_id, 10**7 + entity_id) | later_timestamp
                    for entity_id in entity_ids
                ],
            )
            return meter.measure(run_job)[1]

        def measure_costs(job_name):
            return run_concurrently(
                without_broadcasts,
                {
                    size: partial(measure_batch_cost, job_name, size)
                    for size in HISTORY_SIZES
                },
            )

        short_history_cost, long_history_cost = in_parallel(measure_costs, job).values()
        record_property("costs", f"{short_history_cost} {long_history_cost}")
        assert N_KEYS <= long_history_cost.read < 1.25 * short_history_cost.read
        assert (
            N_KEYS / 2
            <= long_history_cost.shuffled
            < 1.25 * short_history_cost.shuffled
        )
        if job == "permit_register_upsert":
            # Only the batch is read: twice from its input file and twice after the stateful operator.
            assert long_history_cost.read == short_history_cost.read == 4 * N_KEYS


def test_static_table_is_reindexed_only_when_changed(spark, tmp_path):
    index_files, staff_counts = [], []
    for donation_id, new_employee in enumerate(["Анна", None, "Богдан"]):
        if new_employee:
            append_input_file(tmp_path, "expenses", [{"name": new_employee}])
        data_dir = append_input_file(
            tmp_path, "donations", [{"donation_id": donation_id, "name": "Богдан"}]
        )
        staff_counts.append(
            stream_monthly_overlap(spark, data_dir, str(tmp_path / "out"))
            .first()
            .n_staff
        )
        index_files.append(set((tmp_path / "out/_indexes").rglob("*.parquet")))
    assert index_files[0] == index_files[1] < index_files[2]
    assert staff_counts == [0, 0, 3]


def test_track_max_by_key_emits_old_and_new_value_per_change(spark, tmp_path):
    first_batch = [(1, "б"), (1, "а"), (2, None), (None, "я"), (-(2**63), '"\n')]
    for rows in (first_batch, [(1, "а"), (2, ""), (None, "😀"), (2, None)]):
        append_input_file(
            tmp_path,
            "tenders",
            [{"tender_row": key, "university_name": name} for key, name in rows],
        )
    stream_df = read_stream(spark, str(tmp_path), "tenders", 1)
    output_batches = []
    changes_df = track_max_by_key(
        stream_df.select("tender_row", "university_name"), "tender_row"
    )
    flattened_df = changes_df.selectExpr(
        "tender_row", "old IS NULL AS is_first", "old.university_name AS old", "new.*"
    )
    writer = flattened_df.writeStream.foreachBatch(
        lambda batch_df, _: output_batches.append(batch_df.toArrow())
    ).trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path / "out")).awaitTermination()
    assert_rows_equal(
        output_batches[0],
        [(key, True, None, name) for key, name in first_batch if name != "а"],
    )
    assert set(to_tuples(output_batches[1])) == {
        (2, False, None, ""),
        (None, False, "я", "😀"),
    }
    with pytest.raises(TypeError, match="all_money"):
        track_max_by_key(stream_df, "tender_row")
