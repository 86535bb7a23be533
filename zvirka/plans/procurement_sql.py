"""DuckDB SQL reference queries for the procurement jobs."""

from zvirka.functions.text_sql import (
    clean_institution_name_sql,
    fuzzy_name_pairs_sql,
    pad_code_sql,
)

IS_PUBLIC = (
    "university_financing_type_name != 'Приватна' AND education_type_name != 'Коледж'"
)
NAME = clean_institution_name_sql("university_name")
CODE = pad_code_sql("university_edrpou")


def build_links_cte(max_distance: int = 2, institutions: str = "institutions") -> str:
    """Build a WITH clause defining ``registry`` (public institutions), ``buyers`` and the ``links`` between them."""
    unmatched_names_sql = "SELECT name FROM registry ANTI JOIN buyers USING (name)"
    return f"""
    WITH registry AS MATERIALIZED (SELECT *, {NAME} AS name, {CODE} AS code FROM {institutions} WHERE {IS_PUBLIC}),
    buyers AS MATERIALIZED (SELECT *, {NAME} AS name FROM tenders),
    matches AS MATERIALIZED (
        SELECT DISTINCT name AS a, name AS b, 0 AS distance FROM buyers
        UNION ALL ({fuzzy_name_pairs_sql(unmatched_names_sql, "SELECT name FROM buyers", max_distance)})),
    links AS MATERIALIZED (
        SELECT university_id, tender_row, a AS registry_name, b AS tender_name, university_short_name, region_name,
               code, doporog_money_perc, all_money, distance
        FROM registry r JOIN matches ON r.name IS NOT DISTINCT FROM a JOIN buyers t ON t.name IS NOT DISTINCT FROM b)"""


LINKS = build_links_cte()

PROCUREMENT_LINKAGE = f"""{LINKS}
SELECT university_id, tender_row, registry_name AS university_name, university_short_name, doporog_money_perc,
       all_money, distance, if(distance = 0, 'exact', 'fuzzy') AS match_kind
FROM links"""

PROCUREMENT_CHART_DATA = f"""{LINKS}
SELECT university_id, tender_row, university_short_name, round_even(all_money / 10000, 0) / 100 AS money_millions,
       doporog_money_perc, round_even(doporog_money_perc, 0) AS perc_rounded
FROM links"""

UNLINKED_INSTITUTIONS = f"""{LINKS}
SELECT name AS university_name, count(*) AS n_institutions
FROM registry ANTI JOIN links USING (university_id) GROUP BY 1"""

RAW_NAME_LEFT_JOIN = f"""
SELECT university_id, tender_row, i.university_name, university_short_name, doporog_money_perc, all_money
FROM institutions i LEFT JOIN tenders t ON i.university_name IS NOT DISTINCT FROM t.university_name
WHERE {IS_PUBLIC}"""

FUZZY_LEFT_JOIN = f"""
WITH registry AS (SELECT university_id, {NAME} AS a FROM institutions),
buyers AS (SELECT tender_row, {NAME} AS b FROM tenders),
near AS ({fuzzy_name_pairs_sql("SELECT a FROM registry", "SELECT b FROM buyers")})
SELECT university_id, tender_row, a AS registry_name, b AS tender_name, distance
FROM registry LEFT JOIN near USING (a) LEFT JOIN buyers USING (b)"""

BEST_MATCH_LINKAGE = f"""{LINKS},
closest AS (SELECT * FROM links QUALIFY distance = min(distance) OVER (PARTITION BY university_id))
SELECT university_id,
       CASE count(tender_row) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'linked' ELSE 'ambiguous' END AS status,
       if(count(tender_row) = 1, min(tender_row), NULL) AS tender_row, min(distance) AS distance,
       count(tender_row) AS n_closest
FROM registry LEFT JOIN closest USING (university_id) GROUP BY 1"""

PROCUREMENT_RISK_BY_REGION = f"""{LINKS},
spend AS (
    SELECT region_name, sum(all_money) AS total, sum(all_money * doporog_money_perc / 100) AS risky
    FROM (SELECT DISTINCT region_name, tender_row, all_money, doporog_money_perc FROM links)
    WHERE NOT isnan(all_money) AND NOT isnan(doporog_money_perc) GROUP BY 1)
SELECT r.region_name, count(*) AS n_institutions,
       count(*) FILTER (university_id IN (SELECT university_id FROM links)) AS n_linked,
       coalesce(total, 0) AS total_money, coalesce(risky, 0) AS risky_money,
       100 * risky / nullif(total, 0) AS risky_perc
FROM registry r LEFT JOIN spend s ON r.region_name IS NOT DISTINCT FROM s.region_name
GROUP BY r.region_name, total, risky"""
