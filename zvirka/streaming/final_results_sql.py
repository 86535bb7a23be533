"""DuckDB SQL for the expected output of each streaming job after all input has been processed."""

from zvirka.functions.text_sql import clean_person_name_sql
from zvirka.plans.construction_sql import IS_HOUSING
from zvirka.plans.mobility_sql import REGIONAL_MOBILITY
from zvirka.plans.payroll_sql import LEDGERS, NEAR, TOTAL
from zvirka.plans.procurement_sql import CODE, IS_PUBLIC, LINKS

STREAM_TENDER_LINKAGE = f"{LINKS} SELECT university_id, tender_row, distance, doporog_money_perc, all_money FROM links"

PERMIT_REGISTER_UPSERT = """
SELECT permit_id, edrpou, document, type_of_construction, issued_on,
       count(DISTINCT (edrpou, document, type_of_construction, issued_on)) OVER (PARTITION BY permit_id) AS n_versions
FROM permits
QUALIFY 1 = row_number() OVER (
    PARTITION BY permit_id
    ORDER BY received_at DESC, type_of_construction DESC NULLS LAST, document DESC NULLS LAST, edrpou DESC NULLS LAST,
             issued_on DESC NULLS LAST)"""

STREAM_HOUSING_COUNTS = f"""
SELECT university_id, {CODE} AS code, count(*) AS dabi_n
FROM institutions JOIN ({PERMIT_REGISTER_UPSERT}) ON {CODE} IS NOT DISTINCT FROM edrpou
WHERE {IS_PUBLIC} AND {IS_HOUSING} GROUP BY ALL"""

STREAM_LEDGER_DEDUP = (
    "SELECT DISTINCT payment_id, name, purpose, amount, paid_on FROM expenses"
)

STREAM_DONATION_SCREENING = f"""{NEAR}
SELECT DISTINCT donation_id, b AS donor_name, a AS salary_name, distance
FROM gifts JOIN near ON name = b WHERE a != '' AND b != ''"""

STREAM_MONTHLY_OVERLAP = f"""{LEDGERS},
once AS (
    SELECT *, {clean_person_name_sql("name")} IN (SELECT name FROM paid WHERE name != '') AS is_staff
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM donations))
SELECT date_trunc('month', paid_on)::DATE AS month_start, count(*) AS n_donations, {TOTAL} AS given,
       count(*) FILTER (is_staff) AS n_staff,
       coalesce(sum(amount) FILTER (is_staff), 0)::DECIMAL(28, 2) AS given_by_staff
FROM once GROUP BY 1"""

STREAM_SALARY_THEN_DONATION = f"""{LEDGERS}
SELECT DISTINCT payment_id, donation_id, name, (g.paid_on - p.paid_on)::INT AS days_after
FROM paid p JOIN gifts g USING (name) WHERE name != '' AND g.paid_on - p.paid_on BETWEEN 0 AND 30"""

STREAM_REGIONAL_MOBILITY = REGIONAL_MOBILITY
