"""DuckDB SQL reference queries for the registry refresh jobs."""

from zvirka.plans.ingest_sql import JSON_SCAN_FLATTEN
from zvirka.plans.procurement_sql import CODE, build_links_cte

REGISTRY_REFRESH_UPSERT = f"""
WITH stored AS (SELECT * REPLACE ({CODE} AS university_edrpou) FROM institutions),
newest AS (
    SELECT f.* EXCLUDE (response_id, item_no) FROM ({JSON_SCAN_FLATTEN}) f JOIN registry_responses USING (response_id)
    WHERE university_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY university_id ORDER BY fetched_at DESC, response_id DESC, item_no DESC)),
changed AS (FROM newest EXCEPT FROM stored)
SELECT *, if(university_id IN (SELECT university_id FROM stored), 'updated', 'inserted') AS outcome FROM changed
UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (university_id)"""

RELINK_AFTER_REFRESH = f"""
WITH old_links AS ({build_links_cte()} FROM links),
new_links AS ({build_links_cte(institutions=f"({REGISTRY_REFRESH_UPSERT})")} FROM links)
SELECT university_id, tender_row, if(o.distance IS NULL, 'added', 'removed') AS outcome,
       coalesce(o.distance, n.distance) AS distance
FROM old_links o FULL JOIN new_links n USING (university_id, tender_row)
WHERE o.distance IS NULL OR n.distance IS NULL"""
