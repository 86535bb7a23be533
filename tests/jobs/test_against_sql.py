"""Compare each job that can be expressed in SQL with the reference query of the same name in a ``*_sql`` module."""

import importlib
import pkgutil
from functools import partial

import pytest

from tests.support import assert_matches_sql
from zvirka import plans, streaming
from zvirka.cli import discover_jobs

JOBS = discover_jobs()
REFERENCE_SQL = {
    name.lower(): query
    for package in (plans, streaming)
    for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    if module.name.endswith("_sql")
    for name, query in vars(importlib.import_module(module.name)).items()
    if name.isupper() and name.lower() in JOBS
}
ANALYSES = (
    "procurement_linkage",
    "construction_ranking",
    "payroll_donor_overlap",
    "regional_mobility",
)

# Report jobs that return a fixed number of rows, even for empty input.
EXPECTED_ROW_COUNTS = {
    "join_coverage": 3,
    "code_join_coverage": 2,
    "fuzzy_threshold_sweep": 4,
    "linkage_rule_accuracy": 10,
    "risk_correlations": 2,
    "payroll_donor_overlap": 1,
    "payroll_donor_overlap_from_workbooks": 1,
    "approx_ledger_overlap": 1,
    "score_parse_audit": 20,
    "approx_score_quartiles": 20,
    "table_profile": 57,
    "approx_key_counts": 57,
    "summary_stats": 4,
    "key_uniqueness": 7,
    "run_all_analyses": 7,
}
ITERATIVE_OR_APPROXIMATE_JOBS = (
    "one_to_one_assignment",
    "institution_entities",
    "person_name_clusters",
    "link_review_sample",
    "approx_name_suggestions",
    "approx_hot_keys",
    "exam_extract",
    "csv_scan_inferred",
    "xlsx_load_undeclared",
    "json_flatten_undeclared",
    "near_score_linkage",
    "relink_after_refresh",
    "stream_tender_linkage",
    "stream_housing_counts",
    "stream_regional_mobility",
)


def compare(spark, data_dir, job):
    assert_matches_sql(JOBS[job](spark, data_dir), REFERENCE_SQL[job], data_dir)


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_data, in_parallel, job):
    in_parallel(partial(compare, spark, awkward_data), job)


@pytest.mark.parametrize("job", ANALYSES)
def test_matches_sql_on_medium_dataset(spark, medium_data, in_parallel, job):
    in_parallel(partial(compare, spark, medium_data), job)


@pytest.mark.parametrize("job", [*EXPECTED_ROW_COUNTS, *ITERATIVE_OR_APPROXIMATE_JOBS])
def test_row_count_on_empty_tables(spark, empty_data, in_parallel, job):
    rows = in_parallel(lambda name: JOBS[name](spark, empty_data).collect(), job)
    assert len(rows) == EXPECTED_ROW_COUNTS.get(job, 0)
