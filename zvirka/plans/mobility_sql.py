"""DuckDB reference queries for the mobility jobs."""

from zvirka.plans.scores_sql import PATTERNS_CTE, SCORE_COLUMNS

TAKERS = f"""{PATTERNS_CTE},
takers AS MATERIALIZED (
    SELECT outid, nullif(min(regname), 'null') AS regname, min(home) AS home, count(*) AS n,
           min(entrant_row) AS entrant_row, min(region) AS region, any_value(results.scores) AS scores
    FROM results LEFT JOIN entrants USING (pattern) GROUP BY outid),
linked AS (FROM takers WHERE n = 1 AND entrant_row IS NOT NULL)"""

REGIONAL_MOBILITY = f"""{TAKERS}
SELECT home, CASE WHEN home = region THEN 'stayed' WHEN home != region THEN 'moved' END AS feature, count(*) AS n,
       round_even(100 * count(*) / sum(count(*)) OVER (PARTITION BY home), 0)::INT AS rel_freq
FROM linked GROUP BY 1, 2"""

MOBILITY_FLOWS = f"""{TAKERS}
SELECT home, region, count(*) AS n, 100 * count(*) / sum(count(*)) OVER (PARTITION BY home) AS share_perc
FROM linked GROUP BY 1, 2"""

LINK_RATE_BY_REGION = f"""{TAKERS}
SELECT home, count(*) AS n_takers, count(entrant_row) FILTER (n = 1) AS n_unique,
       count(*) FILTER (n > 1) AS n_ambiguous, count(*) FILTER (n = 1 AND entrant_row IS NULL) AS n_unmatched
FROM takers GROUP BY 1"""

AMBIGUOUS_EXAM_TAKERS = f"{TAKERS} SELECT outid, regname, n FROM takers WHERE n > 1"

UNIQUE_EXAM_LINKS = f"""{TAKERS}
SELECT outid, entrant_row, regname, region, count(*) OVER (PARTITION BY entrant_row) AS n_claims FROM linked"""

COMPOSITE_SCORE_JOIN = f"""{PATTERNS_CTE}
SELECT outid, entrant_row, regname, region
FROM results LEFT JOIN (FROM entrants WHERE list_count(scores) > 0) USING (pattern)"""

SCORE_JOIN_FANOUT = f"""{PATTERNS_CTE}
SELECT {SCORE_COLUMNS}, n_exams, n_admissions, n_exams * n_admissions AS n_pairs
FROM (SELECT pattern, scores, count(*) AS n_exams FROM results GROUP BY ALL)
JOIN (SELECT pattern, count(*) AS n_admissions FROM entrants GROUP BY ALL) USING (pattern)
WHERE n_exams > 1 OR n_admissions > 1"""

REGION_LABEL_AUDIT = f"""{PATTERNS_CTE}
SELECT coalesce(home, region) AS label, count(outid) AS n_exams, count(entrant_row) AS n_admissions,
       CASE WHEN n_exams * n_admissions > 0 THEN 'both' WHEN n_exams > 0 THEN 'exams' ELSE 'admissions' END AS found_in
FROM (FROM results UNION ALL BY NAME FROM entrants) GROUP BY 1"""
