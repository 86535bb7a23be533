"""Filter URLs by explicit rules, falling back to host reputation when no rule matches.

The reputation is an empirical-Bayes estimate of the share of bad pages. A host's labelled pages update a beta prior
that comes from the other hosts of its registered domain. The domain's prior comes from the other domains under its
suffix, such as ``co.uk``, and the suffix's from all other pages. The prior strength is fitted per level by the method
of moments. A host is blocked only if the lower credible bound of its share exceeds the threshold, so a few bad pages
are not enough to block it, while an unseen host of a consistently bad domain is still blocked.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zvirka.llm.expressions import ascii_lower
from zvirka.operators.lookup import LookupTable
from zvirka.scratch import materialize

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Common multi-label public suffixes. Any top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.ua",
    "edu.ua",
    "gov.ua",
    "gov.uk",
    "net.au",
    "net.ua",
    "org.au",
    "org.ua",
    "org.uk",
)
HOST_LEVELS = ("suffix", "domain", "site")
# Cap on the strength of a node's prior, in pages: the default if it cannot be estimated, and bounds on the estimate.
DEFAULT_STRENGTH = 10.0
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1_000.0


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Mapping[str, str] | None = None,
    *,
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Allow or block each ``url`` in ``pages`` using ``rules`` and ``outcomes``, which has ``url`` and ``bad``.

    ``rules`` maps a host and a path prefix, written like ``example.org/es/``, to ``allow`` or ``block``. A rule also
    matches subdomains. The longest match takes precedence, and ties go to ``block``. If no rule matches, a page is
    blocked if its host's share of bad pages exceeds ``max_bad_share`` with the given ``confidence``.

    Returns one row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the posterior mean
    ``bad_share`` with its lower bound ``bad_share_bound``. A URL that is null or lacks ``://`` has an empty host and
    path, and all such pages share a reputation. Null outcomes are ignored and duplicates are each counted. Without
    outcomes, only rules can block. Duplicate pages are preserved, and empty input gives an empty result. URLs are
    never truncated. Other columns of either table are ignored, regardless of their names.
    """
    rules = dict(rules or {})
    if not set(rules.values()) <= {ALLOW, BLOCK} or not 0.5 <= confidence < 1:
        raise ValueError(
            f"a rule says {ALLOW} or {BLOCK}, and the confidence is at least 0.5 and below 1"
        )
    parsed_pages = _with_host_levels(
        pages.select("page_id", *extract_host_and_path(F.col("url"))), suffixes
    )
    scored_pages = _with_posterior(parsed_pages, outcomes, suffixes).select(
        "page_id",
        "host",
        "path",
        _match_longest_rule(rules).alias("rule"),
        F.expr("alpha / (alpha + beta) AS bad_share"),
        beta_lower_bound(F.col("alpha"), F.col("beta"), confidence).alias(
            "bad_share_bound"
        ),
    )
    is_blocked_by_rule = F.col("rule").isin(
        [rule for rule, verdict in rules.items() if verdict == BLOCK]
    )
    is_blocked = F.when(
        F.col("rule").isNull(), F.col("bad_share_bound") > max_bad_share
    ).otherwise(is_blocked_by_rule)
    verdict = F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, "bad_share", "bad_share_bound"
    )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` after the first ``://``, and the ``path`` up to any ``?`` or ``#``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), URL_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return a beta distribution's one-sided lower bound at ``confidence``, using Paulson's cube-root approximation."""
    z = NormalDist().inv_cdf(confidence)
    u, v = 1 / (9 * alpha), 1 / (9 * beta)
    a, b = 1 - u, 1 - v
    divisor = a * b + z * F.sqrt(a * a * v + b * b * u - z * z * u * v)
    odds = F.pow((a * a - z * z * u) / divisor, 3) * alpha / beta
    return (
        F.when(a <= z * F.sqrt(u), 0.0)
        .when(divisor <= 0, 1.0)
        .otherwise(odds / (1 + odds))
    )


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    def matches_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return F.concat(F.lit("."), "host").endswith(f".{host.lower()}") & F.col(
            "path"
        ).startswith(slash + path)

    by_precedence = sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    )
    return F.coalesce(
        *(F.when(matches_rule(rule), rule) for rule in by_precedence),
        F.lit(None).cast("string"),
    )


def _with_host_levels(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the ``HOST_LEVELS`` of ``host``. The site omits user info, port and trailing dot; an IP is its own domain."""
    site = F.col("site")
    suffix_depths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    is_ip_address = site.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")

    def get_last_labels(n_labels: int) -> Column:
        return F.substring_index(site, ".", -n_labels)

    def extract_suffix(n_extra_labels: int) -> Column:
        suffix_matches = (
            F.when(
                get_last_labels(n).isin(*suffixes), get_last_labels(n + n_extra_labels)
            )
            for n in suffix_depths
        )
        return F.coalesce(*suffix_matches, get_last_labels(1 + n_extra_labels))

    with_site = hosts.withColumn(
        "site", F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?$", "")
    )
    return with_site.withColumns(
        {
            "domain": F.when(is_ip_address, site).otherwise(extract_suffix(1)),
            "suffix": F.when(is_ip_address, "[address]").otherwise(extract_suffix(0)),
        }
    )


def _with_posterior(
    parsed_pages: DataFrame, outcomes: DataFrame, suffixes: Sequence[str]
) -> DataFrame:
    """Add ``alpha`` and ``beta`` of the site's posterior, without double-counting any labelled page."""
    labelled = outcomes.select(
        extract_host_and_path(F.col("url"))[0], F.col("bad").cast("boolean")
    )
    pages = _with_host_levels(labelled, suffixes).unionByName(
        parsed_pages.select(*HOST_LEVELS), allowMissingColumns=True
    )
    count_exprs = F.count_if("bad").alias("site_bad"), F.count_if(~F.col("bad")).alias(
        "site_good"
    )
    sites = counts = materialize(pages.groupBy(*HOST_LEVELS).agg(*count_exprs))
    for level in HOST_LEVELS[:-1]:
        totals = (
            F.sum(f"site_{outcome}").alias(f"{level}_{outcome}")
            for outcome in ("bad", "good")
        )
        sites = LookupTable(counts.groupBy(level).agg(*totals), level).join(sites)

    # At each level, alpha and beta are the parent's prior, and parent_bad and parent_good are its page counts.
    sites = materialize(sites).withColumns({"alpha": F.lit(1.0), "beta": F.lit(1.0)})
    parent_bad, parent_good = (
        F.lit(total or 0)
        for total in counts.agg(F.sum("site_bad"), F.sum("site_good")).first()
    )
    for level in HOST_LEVELS:
        node_bad = F.col(f"{level}_bad")
        node_good = F.col(f"{level}_good")
        alpha = F.col("alpha") + (parent_bad - node_bad)
        beta = F.col("beta") + (parent_good - node_good)
        sites = sites.withColumns(
            {"mean": alpha / (alpha + beta), "doubt": 1 / (alpha + beta + 1)}
        )
        nodes = sites.select(
            level,
            "mean",
            "doubt",
            node_bad.alias("bad"),
            (node_bad + node_good).alias("n"),
        ).distinct()
        dispersion = _estimate_dispersion(nodes)
        strength = 1 / (dispersion + (1 - dispersion) * F.col("doubt")) - 1
        sites = sites.withColumns(
            {
                "alpha": strength * F.col("mean"),
                "beta": strength * beta / (alpha + beta),
            }
        )
        parent_bad, parent_good = node_bad, node_good
    posteriors = sites.select(
        "site",
        (F.col("alpha") + parent_bad).alias("alpha"),
        (F.col("beta") + parent_good).alias("beta"),
    )
    return LookupTable(posteriors, "site").join(parsed_pages)


def _estimate_dispersion(nodes: DataFrame) -> float:
    """Estimate the dispersion of sibling nodes' true shares, as 1 / (strength + 1) of their beta distribution.

    ``mean`` is a node's expected share given its siblings, and ``doubt`` is the uncertainty of that estimate. The
    squared standardised residual of its n pages has the expectation 1 + (n - 1) * (doubt + (1 - doubt) * dispersion).
    """
    residual = "pow(bad - n * mean, 2) / (n * greatest(mean * (1 - mean), 1e-9))"
    # Down-weight large nodes, or one host with a third of all pages would dominate the estimate.
    damping = f"(n + {DEFAULT_STRENGTH}D)"
    moments = (
        f"sum(({residual} - 1 - (n - 1) * doubt) / {damping})",
        f"sum((n - 1) * (1 - doubt) / {damping})",
    )
    excess_variance, max_excess_variance = (
        nodes.filter("n > 1").selectExpr(*moments).first()
    )
    if not max_excess_variance:
        return 1 / (DEFAULT_STRENGTH + 1)
    return min(
        max(excess_variance / max_excess_variance, 1 / (MAX_STRENGTH + 1)),
        1 / (MIN_STRENGTH + 1),
    )
