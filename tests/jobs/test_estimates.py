"""Compare the approximate jobs with exact results."""

from tests.brute_force import trigram_similarity
from tests.support import run_sql, to_tuples
from zvirka.functions.text_sql import score
from zvirka.plans import (
    link_quality,
    payroll,
    payroll_sql,
    procurement_sql,
    profiling,
    scores,
)


def test_distinct_counts_are_within_five_percent(spark, large_data):
    for table, column, n_non_null, estimate in profiling.approx_key_counts(
        spark, large_data
    ).collect():
        exact_counts = run_sql(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}", large_data
        )
        ((exact_non_null, exact_distinct),) = to_tuples(exact_counts)
        assert estimate <= n_non_null == exact_non_null
        assert abs(estimate - exact_distinct) <= max(0.05 * exact_distinct, 2)


def test_quartile_rank_error_is_within_one_percent(spark, medium_data):
    for table, column, n, *quartiles in scores.approx_score_quartiles(
        spark, medium_data
    ).collect():
        values = (
            run_sql(f"SELECT {score(column)} AS value FROM {table}", medium_data)[
                "value"
            ]
            .drop_null()
            .to_numpy()
        )
        assert n == len(values)
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (values < estimate).sum() <= (p + 0.01) * n + 1
            assert (values <= estimate).sum() >= (p - 0.01) * n - 1


def test_hot_keys_include_null_and_exclude_rare_keys(spark, awkward_data, large_data):
    for data_dir in (awkward_data, large_data):
        hot_keys = to_tuples(profiling.approx_hot_keys(spark, data_dir))
        for table, (column,) in profiling.SKEW_CANDIDATE_KEYS.items():
            counts = dict(
                to_tuples(
                    run_sql(
                        f"SELECT {column}, count(*) FROM {table} GROUP BY 1", data_dir
                    )
                )
            )
            estimates, total = {
                key: n for source, _, key, n in hot_keys if source == table
            }, sum(counts.values())
            assert {key for key, n in counts.items() if n >= 0.01 * total} <= set(
                estimates
            )
            assert all(
                counts[key] >= 0.005 * total >= abs(counts[key] - n)
                for key, n in estimates.items()
            )


def test_ledger_overlap_excludes_null_and_empty_names(spark, awkward_data):
    sql = f"""{payroll_sql.LEDGERS}
        SELECT count(DISTINCT paid.name), count(DISTINCT gifts.name),
               count(DISTINCT name) FILTER (paid.name = gifts.name)
        FROM paid FULL JOIN gifts USING (name) WHERE name != ''"""
    assert to_tuples(payroll.approx_ledger_overlap(spark, awkward_data)) == to_tuples(
        run_sql(sql, awkward_data)
    )


def test_most_suggestions_are_within_tolerance_of_best_match(spark, medium_data):
    sql = f"""{procurement_sql.LINKS}
        SELECT (SELECT list(DISTINCT name) FROM registry ANTI JOIN links USING (university_id) WHERE name != ''),
               (SELECT list(DISTINCT name) FROM buyers ANTI JOIN links USING (tender_row) WHERE name != '')"""
    ((unmatched_institutions, unmatched_buyers),) = to_tuples(run_sql(sql, medium_data))
    suggestions = to_tuples(link_quality.approx_name_suggestions(spark, medium_data))
    for name, suggested_name, similarity in suggestions:
        assert name in unmatched_institutions
        assert suggested_name in unmatched_buyers
        assert similarity == trigram_similarity(name, suggested_name) >= 0.6
    actual_scores = {name: similarity for name, _, similarity in suggestions}
    assert len(actual_scores) == len(suggestions)
    best_scores = {
        name: max(trigram_similarity(name, buyer) for buyer in unmatched_buyers)
        for name in unmatched_institutions
    }
    within_tolerance = [
        actual_scores.get(name, 0) >= best - 0.05
        for name, best in best_scores.items()
        if best >= 0.7
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance) > 0
