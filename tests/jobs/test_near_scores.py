"""Tests for fallback linkage of nearly matching score patterns. All scores are synthetic."""

from pyspark.sql import DataFrameWriter

from tests.support import assert_rows_equal, append_input_file, get_physical_plan
from zvirka.plans.near_scores import near_score_linkage
from zvirka.sources.tables import ADMISSION_SCORES, EXAM_SCORES


def test_score_patterns_keep_full_precision_without_array_keys(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    taker_scores = ["150,0 1 2 3,0000000001", "151 x 1 2 3"]
    entrant_scores = ["150 1 2 3", "151 1 2 3"]
    append_input_file(
        tmp_path,
        "exams",
        [
            dict(zip(EXAM_SCORES, pattern.split(), strict=False))
            for pattern in taker_scores
        ],
    )
    data_dir = append_input_file(
        tmp_path,
        "admissions",
        [dict(zip(ADMISSION_SCORES, p.split(), strict=False)) for p in entrant_scores],
    )
    assert_rows_equal(
        near_score_linkage(spark, data_dir), [("1", 1, "hist", 3.0000000001, 3.0)]
    )
    assert plans and not any("lambdafunction" in plan for plan in plans)
