"""Parse stored API responses, each of which is expected to be a JSON array of objects."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zvirka.scratch import materialize

_END_SENTINEL = "end of body"


@dataclass(frozen=True)
class JsonResponses:
    """``items`` has one row per object in a valid response. ``quarantine`` has invalid responses, with a ``reason``."""

    items: DataFrame
    quarantine: DataFrame


def parse_responses(
    responses_df: DataFrame, leaf_types: Mapping[str, str]
) -> JsonResponses:
    """Flatten the JSON objects in the ``body`` column, passing the other columns of ``responses_df`` through.

    ``leaf_types`` maps dotted paths to data types; ``region.name`` becomes the column ``region_name``. ``item_no`` is
    the 1-based array index. Only complete, valid arrays are accepted, whereas ``from_json`` would also accept a single
    object or a truncated body.
    """
    passthrough_columns = [name for name in responses_df.columns if name != "body"]
    # The parser stops after the first value. Append a sentinel it must reach, so trailing garbage is rejected too.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(f',"{_END_SENTINEL}"]'))
    ).cast("array<variant>")
    validated_df = responses_df.withColumn("wrapped", wrapped).selectExpr(
        "*",
        f"""CASE WHEN body IS NULL THEN 'no body'
                 WHEN NOT try_cast(get(wrapped, 1) AS string) <=> '{_END_SENTINEL}' THEN 'not valid JSON'
                 WHEN NOT body RLIKE r'\\A\\s*\\[' THEN 'not an array'
            END AS reason""",
    )
    exploded_df = validated_df.selectExpr(
        *passthrough_columns,
        "reason",
        "if(reason IS NULL, NULL, body) AS body",
        "posexplode_outer(if(reason IS NULL, cast(wrapped[0] AS array<variant>), NULL)) AS (position, item)",
    )
    flattened_df = materialize(
        exploded_df.filter(
            "reason IS NOT NULL OR try_cast(item AS map<string, variant>) IS NOT NULL"
        ).select(
            *passthrough_columns,
            (F.col("position") + 1).alias("item_no"),
            *(
                _extract_leaf(path, data_type).alias(path.replace(".", "_"))
                for path, data_type in leaf_types.items()
            ),
            "reason",
            "body",
        )
    )
    return JsonResponses(
        items=flattened_df.filter("reason IS NULL").drop("reason", "body"),
        quarantine=flattened_df.filter("reason IS NOT NULL").select(
            *passthrough_columns, "reason", "body"
        ),
    )


def _extract_leaf(path: str, data_type: str) -> Column:
    value = F.try_variant_get("item", f"$.{path}", data_type)
    if data_type != "bigint":
        return value
    # The cast alone would accept "7" and true, and would truncate 7.5 to 7.
    return F.when(
        F.to_json(F.try_variant_get("item", f"$.{path}", "variant")).rlike(
            r"\A-?[0-9]+(\.0+)?\z"
        ),
        value,
    )
