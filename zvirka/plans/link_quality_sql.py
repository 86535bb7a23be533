"""DuckDB reference queries for the procurement linkage quality checks."""

from zvirka.functions.text_sql import (
    folded,
    clean_institution_name_sql,
    fuzzy_name_pairs_sql,
    clean_person_name_sql,
)
from zvirka.plans.procurement_sql import IS_PUBLIC, LINKS, NAME, build_links_cte

_STAGE_NAME_EXPR = f"CASE stage WHEN 'raw' THEN university_name WHEN 'folded' THEN {folded('university_name')} ELSE {NAME} END"
_STAGED_CTES = f"""
WITH stages(stage) AS (VALUES ('raw'), ('folded'), ('cleaned')),
registry AS (SELECT stage, {_STAGE_NAME_EXPR} AS name FROM institutions, stages WHERE {IS_PUBLIC}),
buyers AS (SELECT stage, {_STAGE_NAME_EXPR} AS name FROM tenders, stages),
absent AS (FROM buyers EXCEPT FROM registry)"""

JOIN_COVERAGE = f"""{_STAGED_CTES},
lonely AS (FROM registry r ANTI JOIN buyers b ON r.stage = b.stage AND r.name IS NOT DISTINCT FROM b.name)
SELECT stage, (SELECT count(*) FROM registry WHERE stage = s.stage) AS n_institutions,
       (SELECT count(*) FROM lonely WHERE stage = s.stage) AS unmatched_institutions,
       (SELECT count(*) FROM absent WHERE stage = s.stage) AS unmatched_tender_names
FROM stages s"""

UNMATCHED_TENDER_NAMES = (
    f"{_STAGED_CTES} SELECT stage, name AS university_name FROM absent"
)

FUZZY_THRESHOLD_SWEEP = f"""{build_links_cte(3)},
counted AS (
    SELECT max_distance, university_id, count(*) FILTER (distance <= max_distance) AS n
    FROM registry LEFT JOIN links USING (university_id), (VALUES (0), (1), (2), (3)) t(max_distance) GROUP BY ALL)
SELECT max_distance, sum(n)::BIGINT AS n_links, count(*) FILTER (n > 0) AS n_linked,
       count(*) FILTER (n > 1) AS n_ambiguous, count(*) FILTER (n = 0) AS n_unlinked
FROM counted GROUP BY 1"""

FUZZY_RESCUE_REVIEW = f"""{LINKS}
SELECT registry_name, tender_name, distance, count(*) AS n_links,
       count(*) OVER (PARTITION BY registry_name) - 1 AS n_rivals
FROM links WHERE distance > 0 GROUP BY registry_name, tender_name, distance"""

REUSED_TENDER_ROWS = f"""{LINKS}
SELECT tender_row, count(*) AS n_institutions, count(*) FILTER (distance = 0) AS n_exact,
       all_money * (count(*) - 1) AS excess_money
FROM links GROUP BY tender_row, all_money HAVING count(*) > 1"""

CHARACTER_CONFUSIONS = f"""{LINKS},
differences AS (
    SELECT DISTINCT registry_name AS a, tender_name AS b, [i FOR i IN range(1, length(a) + 1) IF a[i] != b[i]] AS places
    FROM links WHERE length(a) = length(b))
SELECT a[places[1]] AS registry_char, b[places[1]] AS tender_char, count(*) AS n_pairs
FROM differences WHERE len(places) = 1 GROUP BY ALL"""

LINKAGE_RULE_ACCURACY = f"""
WITH pairs AS MATERIALIZED (
    SELECT kind, left_name = right_name AS equal, avg(same_entity) > 0.5 AS same,
           if(kind = 'person', {clean_person_name_sql("left_name")}, {clean_institution_name_sql("left_name")}) AS a,
           if(kind = 'person', {clean_person_name_sql("right_name")}, {clean_institution_name_sql("right_name")}) AS b
    FROM reviewed_pairs WHERE left_name IS NOT NULL AND right_name IS NOT NULL AND same_entity IN (0, 1)
    GROUP BY kind, left_name, right_name HAVING avg(same_entity) != 0.5),
verdicts AS (
    SELECT kind, rule, same, coalesce(if(rule = 'raw', equal, distance <= most), false) AS accepted
    FROM (VALUES ('person'), ('institution')) k(kind)
    CROSS JOIN (VALUES ('raw', 0), ('cleaned', 0), ('within_1', 1), ('within_2', 2), ('within_3', 3)) r(rule, most)
    LEFT JOIN pairs USING (kind)
    LEFT JOIN ({fuzzy_name_pairs_sql("SELECT a FROM pairs", "SELECT b FROM pairs", 3)}) USING (a, b))
SELECT kind, rule,
       count(*) FILTER (accepted AND same) AS true_pos, count(*) FILTER (accepted AND NOT same) AS false_pos,
       count(*) FILTER (same AND NOT accepted) AS false_neg, count(*) FILTER (NOT (accepted OR same)) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision, true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM verdicts GROUP BY 1, 2"""
