import random
import re
from math import lgamma

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_native_plan, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, load, to_tuples
from zvirka.llm import jobs, recipe
from zvirka.llm.url_filter import beta_lower_bound, filter_urls


def classify_urls(spark, urls, host_counts=(), rules=None):
    """Run the URL filter on ``urls``, labelled by (host, bad pages, good pages) tuples. The hosts are synthetic."""
    pages = create_df(spark, "page_id bigint, url string", enumerate(urls))
    label_rows = [
        (f"http://{host}/", is_bad)
        for host, n_bad, n_good in host_counts
        for is_bad in [True] * n_bad + [False] * n_good
    ]
    labels = create_df(
        spark,
        "url string, bad boolean",
        [*label_rows, ("http://unknown.example/", None)],
    )
    return filter_urls(
        with_conflicting_columns(pages), with_conflicting_columns(labels), rules
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "x" * 100_000
    cases = {
        "https://Blog.EXAMPLE.org/es/1?x=/y#z": (
            "blog.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "https://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.example.com/de/://a\nb": (
            "É.example.com",
            "/de/://a\nb",
            "com/de/",
            "block",
        ),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = classify_urls(spark, [*cases, *cases], rules=recipe.URL_RULES)
    assert_rows_equal(
        result.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )
    assert_native_plan(result)


def test_block_takes_precedence_among_equal_length_rules(spark):
    result = classify_urls(
        spark,
        ["http://a.example/bc"],
        rules={"a.example/": "allow", "example/bc": "block"},
    )
    assert_rows_equal(result.select("rule", "verdict"), [("example/bc", "block")])


def test_reputation_requires_enough_labels_and_is_inherited_from_parent_domain(spark):
    host_counts = [(f"h{i}.good{i % 5}.co.uk", i % 3, 30) for i in range(20)]
    host_counts += [(f"h{i}.farm.co.uk", 28, 2) for i in range(5)] + [
        ("hacked.good0.co.uk", 90, 5),
        ("unlucky.good1.co.uk", 2, 0),
    ]
    expected = {
        "h1.good1.co.uk": "allow",
        "unlucky.good1.co.uk": "allow",
        "hacked.good0.co.uk": "block",
        "me@hacked.good0.co.uk.:8080": "block",
        "h0.farm.co.uk": "block",
        "unseen.farm.co.uk": "block",
        "excused.farm.co.uk": "allow",
        "unseen.other.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    result = classify_urls(
        spark,
        [f"http://{host}/" for host in expected],
        host_counts,
        {"excused.farm.co.uk/": "allow"},
    )
    assert dict(to_tuples(result.select("host", "verdict"))) == expected


def test_single_host_domain_does_not_double_count_pages(spark):
    host_counts = [
        (f"www.d{i}.example", 9 if i % 4 == 0 else 1, 1 if i % 4 == 0 else 9)
        for i in range(40)
    ]
    host_counts += [("www.unlucky.example", 2, 0), ("www.bad.example", 20, 0)]
    result = classify_urls(
        spark, ["http://www.unlucky.example/", "http://www.bad.example/"], host_counts
    )
    assert_rows_equal(result.select("page_id", "verdict"), [(0, "allow"), (1, "block")])


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = np.random.default_rng(1)
    true_rates = {
        f"h{i}.d{d}.example": rng.beta(20 * mean, 20 * (1 - mean))
        for d, mean in enumerate(rng.beta(2, 3, 20))
        for i in range(15)
    }
    n_bad = {host: int(rng.binomial(6, rate)) for host, rate in true_rates.items()}
    result = classify_urls(
        spark,
        [f"http://{host}/" for host in true_rates],
        [(host, n, 6 - n) for host, n in n_bad.items()],
    )
    estimates = to_tuples(result.select("host", "bad_share", "bad_share_bound"))
    shrinkage_mse = np.mean(
        [(rate - true_rates[host]) ** 2 for host, rate, _ in estimates]
    )
    assert shrinkage_mse < 0.5 * np.mean(
        [(n / 6 - true_rates[host]) ** 2 for host, n in n_bad.items()]
    )
    assert (
        0.85 < np.mean([true_rates[host] > bound for host, _, bound in estimates]) < 1
    )


def test_beta_lower_bound_approximates_true_quantile(spark):
    shapes = [
        (1.0, 1.0),
        (0.2, 9.0),
        (2.0, 30.0),
        (5.0, 5.0),
        (30.0, 2.0),
        (12.0, 0.5),
        (900.0, 700.0),
    ]
    bounds_df = create_df(spark, "a double, b double", shapes).select(
        "*", beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    )
    for a, b, bound in to_tuples(bounds_df):
        grid = (np.arange(1_000_000) + 0.5) / 1_000_000
        log_density = (
            (a - 1) * np.log(grid)
            + (b - 1) * np.log1p(-grid)
            + lgamma(a + b)
            - lgamma(a)
            - lgamma(b)
        )
        assert (
            abs(
                bound
                - grid[
                    np.searchsorted(np.cumsum(np.exp(log_density)) / len(grid), 0.05)
                ]
            )
            < 0.01
        )


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(spark, []).isEmpty()


def test_job_applies_rules_to_every_page(spark, medium_data):
    expected = []
    for page_id, url in to_tuples(
        load(medium_data, "pages").select(["page_id", "url"])
    ):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        rule_parts = (rule.partition("/") for rule in recipe.URL_RULES)
        matching_rules = [
            f"{h}/{p}"
            for h, _, p in rule_parts
            if f".{host.lower()}".endswith(f".{h}") and path.startswith(f"/{p}")
        ]
        expected.append(
            (page_id, host.lower(), path, max(matching_rules, key=len, default=None))
        )
    result = jobs.url_verdicts(spark, medium_data).toArrow()
    assert_rows_equal(result.select(["page_id", "host", "path", "rule"]), expected)
    assert all(
        recipe.URL_RULES.get(rule, verdict) == verdict
        for rule, verdict in to_tuples(result.select(["rule", "verdict"]))
    )


def reference_posteriors(host_counts):
    """Compute the beta posterior parameters of each three-label hostname, traversing the domain tree top-down."""

    def count_pages(node):
        return np.sum(
            [counts for host, *counts in host_counts if f".{host}".endswith(node)],
            axis=0,
        )

    priors = {"": np.ones(2)}
    for depth in (1, 2, 3):
        nodes = {
            "".join(f".{label}" for label in host.split(".")[-depth:])
            for host, *_ in host_counts
        }
        parents = {node: re.sub(r"^\.\w+", "", node) for node in nodes}
        leave_one_out = {
            node: priors[parent] + count_pages(parent) - count_pages(node)
            for node, parent in parents.items()
        }
        excess_variance = max_excess_variance = 0
        for node, shape in leave_one_out.items():
            n_bad = count_pages(node)[0]
            n = count_pages(node).sum()
            mean = shape[0] / shape.sum()
            uncertainty = 1 / (shape.sum() + 1)
            if n > 1:
                excess_variance += (
                    (n_bad - n * mean) ** 2 / (n * mean * (1 - mean))
                    - 1
                    - (n - 1) * uncertainty
                ) / (n + 10)
                max_excess_variance += (n - 1) * (1 - uncertainty) / (n + 10)
        overdispersion = np.clip(
            excess_variance / max_excess_variance, 1 / 1_001, 1 / 3
        )
        for node, shape in leave_one_out.items():
            priors[node] = (
                (1 / (overdispersion + (1 - overdispersion) / (shape.sum() + 1)) - 1)
                * shape
                / shape.sum()
            )
    return {host: priors[f".{host}"] + counts for host, *counts in host_counts}


def test_posteriors_and_verdicts_match_reference_implementation(spark):
    rng, host_counts = random.Random(4), []
    for domain in (
        f"{name}.{suffix}"
        for name in "abcd"
        for suffix in ("example", "test", "invalid")
    ):
        bad_rate = rng.choice([0.05, 0.4, 0.95])
        for site, n in enumerate(rng.choices([0, 1, 4, 40], k=5)):
            n_bad = sum(rng.random() < bad_rate for _ in range(n))
            host_counts.append((f"s{site}.{domain}", n_bad, n - n_bad))
    posteriors = reference_posteriors(host_counts)
    result = to_tuples(
        classify_urls(
            spark, [f"http://{host}/" for host in posteriors], host_counts
        ).drop("page_id", "path", "rule")
    )
    for host, verdict, bad_rate, bound in result:
        quantile = np.quantile(
            np.random.default_rng(0).beta(*posteriors[host], 100_000), 0.05
        )
        assert bad_rate == pytest.approx(posteriors[host][0] / posteriors[host].sum())
        assert bound == pytest.approx(quantile, abs=0.02)
        assert (verdict == "block") == (quantile > 0.5) or abs(quantile - 0.5) < 0.02
    assert {verdict for _, verdict, *_ in result} == {"allow", "block"}
