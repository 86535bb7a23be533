"""DuckDB reference queries for the data quality audits."""

from zvirka.functions.text_sql import (
    WHITESPACE_PATTERN,
    clean_institution_name_sql,
    fuzzy_name_pairs_sql,
)
from zvirka.plans.construction_sql import IS_HOUSING
from zvirka.plans.payroll_sql import SALARIES, TOTAL
from zvirka.plans.scores_sql import HOME_REGION, PATTERNS_CTE

PERMIT_CODE_AUDIT = f"""
WITH judged AS (
    SELECT *, regexp_replace(edrpou, '{WHITESPACE_PATTERN}', '', 'g') AS unspaced,
           CASE WHEN coalesce(unspaced, '') = '' THEN 'missing' WHEN regexp_matches(unspaced, '[^0-9]') THEN 'letters'
                WHEN unspaced != edrpou THEN 'spaces' WHEN length(edrpou) = 8 THEN 'none' ELSE 'length' END AS defect,
           format('{{:0>8}}', translate(unspaced, 'OoОоIlІіЗз', '0000111133'))
               IN (SELECT format('{{:0>8}}', university_edrpou::VARCHAR) FROM institutions) AS is_known
    FROM permits)
SELECT defect, count(*) AS n_permits, count(*) FILTER (is_known) AS n_linkable,
       count(*) FILTER (is_known AND {IS_HOUSING}) AS n_linkable_housing
FROM judged GROUP BY 1"""

SALARY_PURPOSE_VARIANTS = f"""
SELECT purpose, count(*) AS n_payments, {TOTAL} AS amount, purpose = 'Заробітна плата' AS is_counted
FROM expenses WHERE contains({clean_institution_name_sql("purpose")}, 'заробітна плата') GROUP BY purpose"""

REPEATED_DELIVERY_EXCESS = " UNION ALL ".join(
    f"""
    SELECT '{ledger}' AS ledger, once.n AS n_payments, every.n - once.n AS n_repeats, once.total AS amount,
           (every.total - once.total)::DECIMAL(28, 2) AS excess
    FROM (SELECT count(*) AS n, {TOTAL} AS total FROM {source}) AS every,
         (SELECT count(*) AS n, {TOTAL} AS total FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM {source})) AS once"""
    for ledger, source in (("salaries", SALARIES), ("donations", "donations"))
)


def _region_stem(label: str) -> str:
    return f"regexp_replace({clean_institution_name_sql(label)}, '^(м|місто) +| +(обл|область)$', '', 'g')"


REGION_LABEL_SUGGESTIONS = f"""
WITH homes AS (SELECT DISTINCT {HOME_REGION} AS home, {_region_stem("home")} AS b FROM exams),
labels AS (
    SELECT region, {_region_stem("region")} AS a, count(*) AS n_admissions
    FROM admissions ANTI JOIN homes ON region = home GROUP BY region),
near AS ({fuzzy_name_pairs_sql("SELECT a FROM labels", "SELECT b FROM homes")})
SELECT region, n_admissions, home, distance FROM labels JOIN near USING (a) JOIN homes USING (b)
QUALIFY distance = 0 OR min(distance) OVER (PARTITION BY region) > 0"""

FAILED_SUBJECT_SENSITIVITY = f"""{PATTERNS_CTE},
readings AS (
    SELECT reading, outid, home, if(reading = 'zero', scores, [nullif(s, 0) FOR s IN scores])::VARCHAR AS pattern
    FROM results, (VALUES ('zero'), ('untaken')) t(reading) WHERE list_contains(scores, 0)),
takers AS (
    SELECT reading, count(*) = 1 AND count(entrant_row) = 1 AS is_unique, min(home) != min(region) AS has_moved
    FROM readings LEFT JOIN entrants USING (pattern) GROUP BY reading, outid)
SELECT reading, count(*) AS n_takers, count(*) FILTER (is_unique) AS n_unique,
       count(*) FILTER (is_unique AND has_moved) AS n_moved
FROM takers GROUP BY 1"""
