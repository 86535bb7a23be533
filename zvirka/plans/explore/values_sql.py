"""DuckDB reference queries for the views of individual cleaning steps."""

from zvirka.functions.text_sql import (
    WHITESPACE_PATTERN,
    folded,
    clean_person_name_sql,
    score,
    trim_sql,
    strip_punctuation_sql,
)
from zvirka.plans.mobility_sql import TAKERS
from zvirka.plans.scores_sql import PATTERNS_CTE
from zvirka.sources.tables import EXAM_SCORES


def _select_buyer_names(name_expr: str) -> str:
    return f"SELECT tender_row, {name_expr} AS university_name FROM tenders"


LOWERED_BUYER_NAMES = _select_buyer_names("lower(university_name)")
SINGLE_SPACED_BUYER_NAMES = _select_buyer_names(
    f"regexp_replace(university_name, '{WHITESPACE_PATTERN}', ' ', 'g')"
)
TRIMMED_BUYER_NAMES = _select_buyer_names(trim_sql("university_name"))
FOLDED_BUYER_NAMES = _select_buyer_names(folded("university_name"))
UNPUNCTUATED_BUYER_NAMES = _select_buyer_names(strip_punctuation_sql("university_name"))

BUYER_NAME_LENGTHS = (
    "SELECT tender_row, length(university_name)::INT AS n_chars FROM tenders"
)

BUYER_NAME_WORDS = f"""
FROM (SELECT tender_row, unnest(regexp_split_to_array(university_name, '{WHITESPACE_PATTERN}')) AS word FROM tenders)
WHERE word != ''"""

CLEANED_DONOR_NAMES = f"SELECT donation_id, name, {clean_person_name_sql('name')} AS clean_name FROM donations"

HOUSING_KEYWORD_HITS = """
SELECT permit_id, contains(document, 'житло') AS in_document,
       contains(type_of_construction, 'житло') AS in_type_of_construction
FROM permits"""

PADDED_PERMIT_CODES = """
SELECT permit_id, edrpou, if(length(edrpou) < 8, lpad(edrpou, 8, '0'), edrpou) AS padded FROM permits"""

REGISTRY_CODES_AS_TEXT = (
    "SELECT university_id, university_edrpou::VARCHAR AS code FROM institutions"
)

PERMIT_CODES_AS_NUMBERS = """
SELECT permit_id, edrpou, if(regexp_full_match(edrpou, '[ 0-9.eE+-]+'), try_cast(edrpou AS DOUBLE), NULL) AS number
FROM permits"""

INSTITUTION_SECTORS = f"""
SELECT university_id, CASE WHEN financing = 'приватна' THEN 'private' WHEN financing != '' THEN 'public' END AS sector
FROM (SELECT *, lower({trim_sql("university_financing_type_name")}) AS financing FROM institutions)"""

SPEND_IN_MILLIONS = """
SELECT tender_row, all_money / 1000000 AS total, all_money / 1000000 * doporog_money_perc / 100 AS risky FROM tenders"""

ROUNDED_SHARES = """
SELECT tender_row, round_even(doporog_money_perc, 0) AS whole,
       round_even(doporog_money_perc * 100, 0) / 100 AS hundredths
FROM tenders"""

HOME_REGIONS = f"{PATTERNS_CTE} SELECT outid, home FROM results"

MINOR_LANGUAGE_SCORES = """
SELECT outid, [cell FOR cell IN [spaball100, deuball100, fraball100] IF cell != 'null'][1] AS inozball100 FROM exams"""

NUMERIC_EXAM_SCORES = f"""SELECT outid, {", ".join(f"{score(name)} AS {name}" for name in EXAM_SCORES)} FROM exams"""

LINKED_TAKER_MOVES = f"""{TAKERS}
SELECT outid, home, region, CASE WHEN home = region THEN 'stayed' WHEN home != region THEN 'moved' END AS feature
FROM linked"""
