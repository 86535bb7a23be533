"""Tests for the shuffle volume of exam rows. All ids and scores are synthetic."""

import pytest

from tests.support import assert_rows_equal, append_input_file
from zvirka.operators import lookup
from zvirka.plans.mobility import ambiguous_exam_takers

N_CANDIDATES = 4_000
AMBIGUOUS = [
    ("t1", None, 2),
    ("t2", None, 4),
    ("t3", None, 2),
    ("t99", None, 2),
    ("absent", None, 2),
]


@pytest.fixture
def scored(tmp_path):
    exam_rows = [
        {"outid": f"t{n}", "ukrball100": f"{n},0"}
        for n in (*range(N_CANDIDATES), 1, 2, 99)
    ]
    append_input_file(tmp_path, "exams", [*exam_rows, {"outid": "absent"}])
    return append_input_file(
        tmp_path,
        "admissions",
        [{"ukr_mark": mark} for mark in ("1", "2", "2", "3", "3", "4", None, None)],
    )


def test_only_hashes_are_shuffled_for_takers_without_duplicates(
    without_broadcasts, meter, scored
):
    result, metrics = meter.measure(
        lambda: ambiguous_exam_takers(without_broadcasts, scored).toArrow()
    )
    assert_rows_equal(result, AMBIGUOUS)
    assert metrics.shuffled < 1.2 * N_CANDIDATES


def test_result_is_unchanged_when_duplicates_exceed_broadcast_limit(
    spark, monkeypatch, scored
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    assert_rows_equal(ambiguous_exam_takers(spark, scored), AMBIGUOUS)
