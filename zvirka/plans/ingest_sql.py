"""DuckDB reference query for flattening the registry responses."""

from zvirka.sources.deliveries import REGISTRY_FIELD_TYPES

_TEXT_LEAVES = ", ".join(
    f"item ->> '$.{path}' AS {path.replace('.', '_')}"
    for path, dtype in REGISTRY_FIELD_TYPES.items()
    if dtype == "string"
)

JSON_SCAN_FLATTEN = f"""
WITH arrays AS (
    SELECT response_id, CASE WHEN json_valid(body) THEN if(json_type(body) = 'ARRAY', body -> '$[*]', NULL) END AS items
    FROM registry_responses)
SELECT response_id, item_no::INT AS item_no,
       if(json_type(item, '$.university.id') LIKE '%BIGINT', try_cast(item ->> '$.university.id' AS BIGINT), NULL)
           AS university_id,
       {_TEXT_LEAVES}
FROM (SELECT response_id, generate_subscripts(items, 1) AS item_no, unnest(items) AS item FROM arrays)
WHERE json_type(item) = 'OBJECT'"""
