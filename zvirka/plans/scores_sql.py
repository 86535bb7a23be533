"""DuckDB SQL reference queries for the score jobs."""

from zvirka.functions.text_sql import score

SUBJECTS = ("ukr", "math", "bio", "hist", "eng", "geo", "chem", "phys", "inoz")

_MINOR_LANGUAGE_SCORE = (
    f"coalesce({score('spaball100')}, {score('deuball100')}, {score('fraball100')})"
)
_EXAM_SCORES = [
    *(score(f"{subject}ball100") for subject in SUBJECTS[:-1]),
    _MINOR_LANGUAGE_SCORE,
]
_ADMISSION_SCORES = map(
    score, ("ukr_mark", "math", "bio", "hist", "eng", "geo", "him", "phiz", "inoz")
)

HOME_REGION = r"regexp_replace(nullif(regname, 'null'), 'м\.Київ', 'м. Київ')"
PATTERNS_CTE = f"""
WITH results AS MATERIALIZED (
    SELECT outid, regname, {HOME_REGION} AS home, [{", ".join(_EXAM_SCORES)}] AS scores, scores::VARCHAR AS pattern
    FROM exams),
entrants AS MATERIALIZED (
    SELECT entrant_row, region, [{", ".join(_ADMISSION_SCORES)}] AS scores, scores::VARCHAR AS pattern
    FROM admissions)"""
SCORE_COLUMNS = ", ".join(
    f"scores[{index}] AS {subject}" for index, subject in enumerate(SUBJECTS, start=1)
)

SCORE_CELLS = """(
    SELECT 'exams' AS table_name, *
    FROM (SELECT COLUMNS('ball100') FROM exams) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'admissions', *
    FROM (SELECT * EXCLUDE (entrant_row, name, region) FROM admissions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))"""

SCORE_PARSE_AUDIT = f"""
WITH judged AS (
    SELECT *, {score("cell")} AS number, if(number IS NULL, nullif(cell, 'null'), NULL) AS bad,
           count(*) OVER (PARTITION BY table_name, column_name, cell) AS n
    FROM {SCORE_CELLS})
SELECT table_name, column_name, count(number) AS n_numbers, count(*) - count(number) - count(bad) AS n_untaken,
       count(bad) AS n_unparsable, first(bad ORDER BY n DESC, bad) FILTER (bad IS NOT NULL) AS commonest_bad
FROM judged GROUP BY 1, 2"""

NORMALISE_SCORES = f"""{PATTERNS_CTE}
SELECT 'exams' AS table_name, outid AS record_id, nullif(regname, 'null') AS region_label, {SCORE_COLUMNS} FROM results
UNION ALL SELECT 'admissions', entrant_row::VARCHAR, region, {SCORE_COLUMNS} FROM entrants"""

SCORE_PATTERN_ANONYMITY = f"""{PATTERNS_CTE},
coarse AS (
    SELECT DISTINCT outid, grain, list_count(scores)::INT AS n_subjects,
           [CASE grain WHEN 'exact' THEN s WHEN 'whole' THEN floor(s) ELSE floor(s / 10) END FOR s IN scores] AS seen
    FROM results, (VALUES ('exact'), ('whole'), ('tens')) t(grain))
SELECT grain, n_subjects, count(*) AS n_takers, count(*) FILTER (crowd = 1) AS n_alone,
       count(*) FILTER (crowd < 5) AS n_under_five
FROM (SELECT *, count(*) OVER (PARTITION BY grain, seen) AS crowd FROM coarse) GROUP BY 1, 2"""
