"""DuckDB reference queries for the count views."""

from zvirka.plans.construction_sql import IS_HOUSING
from zvirka.plans.payroll_sql import LEDGERS, SALARIES, TOTAL
from zvirka.plans.procurement_sql import CODE, IS_PUBLIC
from zvirka.plans.scores_sql import HOME_REGION

HOUSING_PERMIT_TOTAL = f"SELECT count(*) AS n FROM permits WHERE {IS_HOUSING}"

HOUSING_PERMITS_PER_BUILDER = (
    f"SELECT edrpou, count(*) AS dabi_n FROM permits WHERE {IS_HOUSING} GROUP BY 1"
)

RESULTS_PER_HOME_AND_SCHOOL = (
    f"SELECT {HOME_REGION} AS home, schooltype, count(*) AS n FROM exams GROUP BY ALL"
)

SCHOOL_SHARES_PER_HOME = f"""
SELECT *, round_even(100 * n / sum(n) OVER (PARTITION BY home), 0)::INT AS rel_freq
FROM ({RESULTS_PER_HOME_AND_SCHOOL})"""

SALARY_TOTAL = f"SELECT {TOTAL} AS total FROM {SALARIES}"

PAYROLL_NAMES = f"{LEDGERS} SELECT DISTINCT name FROM paid"

PUBLIC_CODE_UNIQUENESS = f"""
SELECT 'code' AS column_name, count(*) AS n_rows, count(DISTINCT [{CODE}]) AS n_distinct,
       n_rows = n_distinct AS is_unique
FROM institutions WHERE {IS_PUBLIC}"""
