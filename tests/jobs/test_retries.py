"""Tests that results are unchanged when tasks fail partway through and are retried."""

from functools import partial

from tests.support import assert_rows_equal, with_transient_failure, to_tuples
from zvirka.concurrency import run_concurrently
from zvirka.plans import mobility, payroll, procurement


def test_injected_failure_triggers_task_retry(spark):
    df = with_transient_failure(spark.range(5, numPartitions=1))
    threads = to_tuples(
        df.selectExpr("java_method('java.lang.Thread', 'currentThread')")
    )
    assert ["task 0.1 in stage" in thread for thread, in threads] == 5 * [True]


def test_task_retries_do_not_change_results(spark, small_data, start_failing):
    jobs = (
        procurement.procurement_linkage,
        payroll.person_name_clusters,
        mobility.regional_mobility,
    )
    job_runners = {
        job: partial(lambda job: job(spark, small_data).toArrow(), job) for job in jobs
    }
    baseline_results = run_concurrently(spark, job_runners)
    start_failing()
    for job, result in run_concurrently(spark, job_runners).items():
        assert result.num_rows
        assert_rows_equal(result, to_tuples(baseline_results[job]))
