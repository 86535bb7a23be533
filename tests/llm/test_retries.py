"""Corpus jobs must return the same results when tasks fail partway through and are retried."""

from functools import partial

from tests.support import assert_rows_equal, with_transient_failure, to_tuples
from zvirka.cli import get_module_jobs
from zvirka.concurrency import run_concurrently
from zvirka.llm import jobs
from zvirka.llm.tables import read_documents


def test_task_retries_do_not_change_results(
    spark, small_data, start_failing, monkeypatch, tmp_path
):
    runners = {
        name: partial(lambda job: job(spark, small_data).toArrow(), job)
        for name, job in get_module_jobs(jobs).items()
    }
    jobs.corpus_manifest(spark, small_data, str(tmp_path))
    verify_with_wrong_root = partial(
        jobs.unverified_documents,
        spark,
        small_data,
        str(tmp_path / "manifest"),
        "another root",
    )
    runners["unverified_documents"] = lambda: verify_with_wrong_root().toArrow()
    baseline = run_concurrently(spark, runners)
    start_failing()
    monkeypatch.setattr(
        jobs,
        "read_documents",
        lambda *args: with_transient_failure(read_documents(*args)),
    )
    retried = run_concurrently(spark, runners)
    assert len(retried) == 14
    for name, result in retried.items():
        assert result.num_rows
        assert_rows_equal(result, to_tuples(baseline[name]))
