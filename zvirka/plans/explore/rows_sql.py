"""DuckDB reference queries for the row and column views."""

from zvirka.functions.text_sql import score
from zvirka.plans.construction_sql import MENTIONS_HOUSING
from zvirka.plans.payroll_sql import SALARIES
from zvirka.plans.procurement_sql import IS_PUBLIC
from zvirka.sources.tables import ADMISSION_SCORES

REGISTRY_DIRECTORY = """
SELECT university_id, university_name, university_short_name, region_name, university_address FROM institutions"""

NAMELESS_ADMISSIONS = (
    f"SELECT entrant_row, {', '.join(ADMISSION_SCORES)}, region FROM admissions"
)

EXAM_SCORE_COLUMNS = "SELECT outid, COLUMNS('(?i)ball100') FROM exams"

TENDERS_IN_PLAIN_ENGLISH = """
SELECT tender_row, university_name AS buyer, doporog_money_perc AS below_threshold_perc, all_money AS total_spend
FROM tenders"""

TENDERS_WITH_RISKY_MONEY = (
    "SELECT *, all_money * doporog_money_perc / 100 AS risky_money FROM tenders"
)

NUMERIC_ADMISSION_SCORES = f"""
SELECT entrant_row, {", ".join(f"{score(name)} AS {name}" for name in ADMISSION_SCORES)} FROM admissions"""

EXAMS_WITH_REAL_NULLS = r"""
SELECT nullif(COLUMNS('outid|regname'), 'null') AS '\0', birth, nullif(COLUMNS('schooltype|.*ball100'), 'null') AS '\0'
FROM exams"""

PUBLIC_REGISTRY = f"SELECT * FROM institutions WHERE {IS_PUBLIC}"

RISKY_BUYERS = "SELECT * FROM tenders WHERE doporog_money_perc >= 50 AND NOT isnan(doporog_money_perc)"

TENDERS_WITHOUT_SHARE = "SELECT * FROM tenders WHERE doporog_money_perc IS NULL OR isnan(doporog_money_perc)"

PERMITS_OF_KNOWN_TYPE = (
    "SELECT * EXCLUDE (received_at) FROM permits WHERE type_of_construction IS NOT NULL"
)

PERMITS_MENTIONING_HOUSING = (
    f"SELECT * EXCLUDE (received_at) FROM permits WHERE {MENTIONS_HOUSING}"
)

LARGEST_BUYERS_FIRST = "FROM tenders ORDER BY if(isnan(all_money), NULL, all_money) DESC NULLS LAST, tender_row"

MONEY_MOVEMENTS = f"""
SELECT 'salary' AS kind, name, amount, paid_on FROM {SALARIES}
UNION ALL SELECT 'donation', name, amount, paid_on FROM donations"""
