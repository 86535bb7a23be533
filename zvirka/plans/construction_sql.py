"""DuckDB reference queries for the construction jobs."""

from zvirka.functions.text_sql import folded
from zvirka.plans.procurement_sql import CODE, IS_PUBLIC, LINKS

MENTIONS_HOUSING = (
    "(contains(document, 'житло') OR contains(type_of_construction, 'житло')) IS TRUE"
)
IS_HOUSING = f"type_of_construction IS NOT NULL AND {MENTIONS_HOUSING}"

_RANKING = f"""{LINKS},
ranking AS (
    SELECT university_id, tender_row, registry_name AS university_name, code, doporog_money_perc, count(*) AS dabi_n
    FROM links JOIN permits ON code IS NOT DISTINCT FROM edrpou WHERE {IS_HOUSING} GROUP BY ALL)"""

CONSTRUCTION_RANKING = (
    f"{_RANKING} FROM ranking ORDER BY dabi_n DESC, university_id, tender_row"
)

LINKED_INSTITUTION_PERMITS = f"""{LINKS}
SELECT university_id, tender_row, doporog_money_perc, code, permit_id, document, type_of_construction,
       {MENTIONS_HOUSING} AS is_housing
FROM links JOIN permits ON code IS NOT DISTINCT FROM edrpou WHERE type_of_construction IS NOT NULL"""

CODE_JOIN_COVERAGE = " UNION ALL ".join(
    f"""(
    WITH codes AS (SELECT {code} AS code FROM institutions WHERE {IS_PUBLIC})
    SELECT '{stage}' AS stage, count(*) AS n_institutions, count(DISTINCT [code]) AS n_codes,
           (SELECT count(*) FROM codes SEMI JOIN permits ON code IS NOT DISTINCT FROM edrpou) AS matched_institutions,
           (SELECT count(*) FROM permits SEMI JOIN codes ON code IS NOT DISTINCT FROM edrpou) AS matched_permits
    FROM codes)"""
    for stage, code in (("unpadded", "university_edrpou::VARCHAR"), ("repaired", CODE))
)

HOUSING_KEYWORD_AUDIT = f"""
SELECT type_of_construction, count(*) AS n_permits, count(*) FILTER (contains(texts, 'житло')) AS n_keyword,
       count(*) FILTER (contains({folded("texts")}, 'житло')) AS n_folded,
       count(*) FILTER (contains(texts, 'житло') AND NOT contains(replace(texts, 'нежитло', '|'), 'житло')) AS n_negated
FROM (SELECT *, concat_ws('|', document, type_of_construction) AS texts FROM permits) GROUP BY 1"""

RISK_CORRELATIONS = f"""{_RANKING},
points(chart, x, y) AS (
    SELECT 'spend', all_money / 1000000, doporog_money_perc FROM links
    UNION ALL SELECT 'construction', doporog_money_perc, dabi_n FROM ranking)
SELECT chart, count(x) AS n_points, if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM (VALUES ('spend'), ('construction')) t(chart)
LEFT JOIN (FROM points WHERE isfinite(x) AND isfinite(y)) USING (chart) GROUP BY 1"""
