"""DuckDB reference queries for the match views."""

from zvirka.functions.text_sql import fuzzy_name_pairs_sql
from zvirka.plans.payroll_sql import LEDGERS, NEAR
from zvirka.plans.procurement_sql import CODE, IS_PUBLIC, NAME
from zvirka.plans.scores_sql import PATTERNS_CTE

_LINK_INPUT_CTES = f"""
WITH registry AS (SELECT university_id, {NAME} AS registry_name, {CODE} AS code FROM institutions WHERE {IS_PUBLIC}),
buyers AS (SELECT tender_row, {NAME} AS tender_name FROM tenders)"""

EXACT_LINKS_AFTER_CLEANING = f"""{_LINK_INPUT_CTES}
SELECT registry.*, tender_row FROM registry LEFT JOIN buyers ON registry_name IS NOT DISTINCT FROM tender_name"""

INSTITUTIONS_WITH_PERMITS = f"""{_LINK_INPUT_CTES}
SELECT university_id, code, permit_id, type_of_construction
FROM registry LEFT JOIN permits ON code IS NOT DISTINCT FROM edrpou"""

BUYERS_WITH_PERMIT_COUNTS = f"""
SELECT tender_row, t.university_name AS university_name_x, university_id, code, i.university_name AS university_name_y,
       if(university_id IS NULL, NULL, (SELECT count(*) FROM permits WHERE edrpou IS NOT DISTINCT FROM code))
           AS n_permits
FROM (SELECT *, {NAME} AS name FROM tenders) t
LEFT JOIN (SELECT *, {NAME} AS name, {CODE} AS code FROM institutions) i ON t.name IS NOT DISTINCT FROM i.name"""

SALARIES_OF_DONORS = f"""{LEDGERS}
SELECT payment_id, name, amount FROM paid p SEMI JOIN gifts g ON p.name IS NOT DISTINCT FROM g.name"""

DONATIONS_FROM_OUTSIDERS = f"""{LEDGERS}
SELECT donation_id, name, amount FROM gifts g ANTI JOIN paid p ON p.name IS NOT DISTINCT FROM g.name"""

NAMES_IN_BOTH_LEDGERS = (
    f"{LEDGERS} SELECT name FROM paid INTERSECT SELECT name FROM gifts"
)

UNREGISTERED_BUILDERS = (
    f"SELECT edrpou FROM permits EXCEPT SELECT {CODE} FROM institutions"
)

DONATIONS_NEAR_PAYROLL = f"""{NEAR}
SELECT donation_id, amount, b AS name_x, a AS name_y, distance FROM gifts JOIN near ON name = b"""

NEAR_MISSED_PAYROLL_NAMES = (
    f"{NEAR} SELECT DISTINCT a AS name FROM near WHERE distance > 0"
)

DONATIONS_TRACED_TO_PAYROLL = f"""{NEAR},
matches AS (SELECT name AS a, name AS b, 0 AS distance FROM paid UNION FROM near ANTI JOIN paid ON b = name)
SELECT donation_id, name, a AS salary_name, distance FROM gifts LEFT JOIN matches ON name IS NOT DISTINCT FROM b"""

REGISTRY_BUYER_SPELLINGS = f"""{_LINK_INPUT_CTES}
SELECT a AS registry_name, b AS tender_name, distance
FROM ({fuzzy_name_pairs_sql("SELECT registry_name FROM registry", "SELECT tender_name FROM buyers")})"""

TAKER_LINK_STATUS = f"""{PATTERNS_CTE}
SELECT *, if(n_rows > 1 OR n_matches > 1, 'ambiguous', if(n_matches = 0, 'unmatched', 'unique')) AS status
FROM (SELECT outid, count(*) AS n_rows, (SELECT count(*) FROM entrants e WHERE e.pattern = r.pattern) AS n_matches
      FROM results r GROUP BY outid, pattern)"""
