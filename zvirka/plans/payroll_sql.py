"""DuckDB reference queries for the payroll jobs."""

from zvirka.functions.text_sql import fuzzy_name_pairs_sql, clean_person_name_sql

SALARIES = "expenses WHERE purpose = 'Заробітна плата'"
TOTAL = "coalesce(sum(amount), 0)::DECIMAL(28, 2)"

LEDGERS = f"""
WITH RECURSIVE paid AS MATERIALIZED (SELECT * REPLACE ({clean_person_name_sql("name")} AS name) FROM {SALARIES}),
gifts AS MATERIALIZED (SELECT * REPLACE ({clean_person_name_sql("name")} AS name) FROM donations)"""
NEAR = f"""{LEDGERS},
near AS MATERIALIZED ({fuzzy_name_pairs_sql("SELECT name FROM paid", "SELECT name FROM gifts")})"""

_SHARED = f"""{NEAR},
shared AS (
    SELECT DISTINCT name, EXISTS (FROM gifts g WHERE g.name IS NOT DISTINCT FROM p.name) AS has_exact,
           EXISTS (FROM near WHERE a = p.name AND distance > 0) AS has_near
    FROM paid p)"""
_CLUSTERS = f"""{LEDGERS},
pool AS MATERIALIZED (
    SELECT name, count(*) AS n FROM (FROM paid UNION ALL BY NAME FROM gifts) WHERE name != '' GROUP BY 1),
near AS MATERIALIZED ({fuzzy_name_pairs_sql("SELECT name FROM pool", "SELECT name FROM pool")}),
reach(origin, other) AS (SELECT name, name FROM pool UNION SELECT origin, b FROM reach JOIN near ON other = a),
clusters AS MATERIALIZED (
    SELECT origin AS name, min(other) AS cluster_key, count(*) AS n_spellings,
           first(other ORDER BY n DESC, other) AS canonical_name
    FROM reach JOIN pool ON other = pool.name GROUP BY origin)"""

PAYROLL_DONOR_OVERLAP = f"""{_SHARED},
common AS (SELECT name AS known FROM shared WHERE has_exact OR has_near),
variants AS (SELECT name AS known FROM paid UNION SELECT b FROM near)
SELECT (SELECT count(*) FROM common) AS n_shared,
       (SELECT {TOTAL} FROM paid SEMI JOIN common ON name IS NOT DISTINCT FROM known) AS received,
       (SELECT {TOTAL} FROM gifts SEMI JOIN common ON name IS NOT DISTINCT FROM known) AS given,
       (SELECT {TOTAL} FROM gifts SEMI JOIN variants ON name IS NOT DISTINCT FROM known) AS given_incl_variants"""

SALARY_DONOR_SPELLING_PAIRS = f"""{NEAR}
SELECT DISTINCT name AS salary_name, b AS donor_name, distance FROM paid LEFT JOIN near ON name = a"""

SHARED_LEDGER_NAMES = f"{_SHARED} FROM shared WHERE has_exact OR has_near"

DONATIONS_BY_SALARIED = f"""{LEDGERS}
SELECT donation_id, name, amount, paid_on FROM gifts g SEMI JOIN paid p ON g.name IS NOT DISTINCT FROM p.name"""

PAYROLL_DONOR_BY_PERSON = f"""{NEAR}
SELECT *, 100 * given::DOUBLE / nullif(received, 0)::DOUBLE AS returned_perc
FROM (SELECT name, count(*) AS n_payments, {TOTAL} AS received FROM paid WHERE name != '' GROUP BY 1)
JOIN (SELECT a AS name, count(*) AS n_donations, {TOTAL} AS given
      FROM near JOIN gifts ON b = name WHERE b != '' GROUP BY a)
USING (name)"""

_WORDS = r"regexp_extract_all(name, '[^\p{Z}\x09-\x0D\x85]+')"

DONOR_INITIALS_LINKAGE = f"""{NEAR},
leftovers AS (
    SELECT name AS donor_name, {_WORDS} AS d, count(*) AS n_donations, {TOTAL} AS given
    FROM gifts WHERE name != '' AND name NOT IN (SELECT b FROM near WHERE a != '') GROUP BY name),
payroll AS (SELECT DISTINCT name AS salary_name, {_WORDS} AS s FROM paid WHERE name != '')
SELECT donor_name, salary_name, if(list_sort(d) = list_sort(s), 'same_words', 'initials') AS rule,
       count(*) OVER (PARTITION BY donor_name) AS n_partners, n_donations, given
FROM leftovers, payroll
WHERE list_sort(d) = list_sort(s)
   OR len(d) = 3 AND len(s) = 3 AND (d = [s[1], s[2][1], s[3][1]] OR s = [d[1], d[2][1], d[3][1]])"""

PERSON_NAME_CLUSTERS = f"{_CLUSTERS} FROM clusters"

PAYROLL_DONOR_BY_ENTITY = f"""{_CLUSTERS}
FROM (SELECT cluster_key, n_spellings, {TOTAL} AS received FROM clusters JOIN paid USING (name) GROUP BY 1, 2)
JOIN (SELECT cluster_key, {TOTAL} AS given FROM clusters JOIN gifts USING (name) GROUP BY 1) USING (cluster_key)"""

CLEAN_PERSON_NAMES = f"""
SELECT name, {clean_person_name_sql("name")} AS clean_name, count(payment_id) AS n_expenses, count(donation_id) AS n_donations
FROM (FROM expenses UNION ALL BY NAME FROM donations) WHERE name IS NOT NULL GROUP BY name"""

FOREIGN_SCRIPT_TOKENS = f"""
WITH names(source, name) AS (
    SELECT 'tenders', university_name FROM tenders UNION ALL SELECT 'donations', name FROM donations
    UNION ALL SELECT 'salaries', name FROM {SALARIES})
SELECT source, token, count(*) AS n
FROM (SELECT source, unnest(regexp_split_to_array(name, '[^a-zA-Z]+')) AS token FROM names)
WHERE token != '' GROUP BY ALL"""
