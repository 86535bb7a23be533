"""DuckDB SQL reference queries for the registry jobs."""

from zvirka.functions.text_sql import folded, fuzzy_name_pairs_sql
from zvirka.plans.procurement_sql import CODE, NAME

_NAMES_SQL = """(
    SELECT 'institutions' AS table_name, university_id AS row_id, university_name FROM institutions
    UNION ALL SELECT 'tenders', tender_row, university_name FROM tenders)"""
_REGISTRATIONS_SQL = f"SELECT university_id AS id, university_edrpou AS code, nullif({NAME}, '') AS name FROM institutions"

CLEAN_INSTITUTION_NAMES = f"""
SELECT table_name, row_id, {folded("university_name")} AS folded_name, {NAME} AS clean_name,
       length(clean_name)::INT AS n_chars
FROM {_NAMES_SQL}"""

DUPLICATE_KEYS = f"""
SELECT table_name, {NAME} AS clean_name, count(*) AS n, count(DISTINCT [university_name]) AS n_spellings
FROM {_NAMES_SQL} GROUP BY 1, 2 HAVING n > 1"""

REPAIR_CODE = f"""
SELECT university_id, length(university_edrpou::VARCHAR)::INT AS n_chars, {CODE} AS code,
       regexp_full_match(code, '[0-9]{{8}}') IS TRUE AS is_valid
FROM institutions"""

REGISTRY_NEAR_DUPLICATES = f"""
WITH registrations AS MATERIALIZED ({_REGISTRATIONS_SQL}),
near AS ({fuzzy_name_pairs_sql("SELECT name FROM registrations", "SELECT name FROM registrations")})
SELECT l.id AS left_id, r.id AS right_id, distance, l.code = r.code AS same_code
FROM near JOIN registrations l ON l.name = a JOIN registrations r ON r.name = b WHERE l.id < r.id"""

INSTITUTION_ENTITIES = f"""
WITH RECURSIVE registrations AS MATERIALIZED ({_REGISTRATIONS_SQL}),
edges(a, b) AS MATERIALIZED (
    SELECT l.id, r.id FROM registrations l JOIN registrations r USING (code)
    UNION SELECT l.id, r.id FROM registrations l JOIN registrations r USING (name)),
reach(university_id, other) AS (
    SELECT id, id FROM registrations UNION SELECT university_id, b FROM reach JOIN edges ON other = a)
SELECT university_id, min(other) AS entity_id, count(*) AS n_members, count(DISTINCT code) AS n_codes
FROM reach JOIN registrations ON other = id GROUP BY 1"""
