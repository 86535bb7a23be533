"""Incrementally update the stored registry and its procurement links from newly fetched registry responses.

The first run in an output directory writes the initial snapshot as batch 0. Every run then merges the responses as the
next batch, which contains only the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.numbers import restore_leading_zeros
from zvirka.plans.procurement import MEASURES, link_procurement, build_link_table
from zvirka.scratch import materialize
from zvirka.sources.batches import KeyedTable
from zvirka.sources.deliveries import read_registry_responses
from zvirka.sources.sinks import resolve_output_dir, write_table
from zvirka.sources.tables import SCHEMAS, TIMESTAMP_TYPE, to_ddl, read_table

REGISTRY_COLUMNS = {**SCHEMAS["institutions"], "university_edrpou": "string"}
# Row provenance, compared on upsert so that a late-arriving older response cannot overwrite a newer one.
ORIGIN_TYPE = f"struct<fetched_at: {TIMESTAMP_TYPE}, response_id: bigint, item_no: int>"
LINK_SCHEMA = (
    "university_id bigint, tender_row bigint, university_name string, university_short_name string, "
    "doporog_money_perc double, all_money double, distance int, match_kind string"
)


def open_registry_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the ``registry`` table in an output directory."""
    return KeyedTable(
        spark,
        f"{folder}/registry",
        to_ddl({**REGISTRY_COLUMNS, "origin": ORIGIN_TYPE}),
        ["university_id"],
    )


def open_links_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the ``current_links`` table in an output directory."""
    return KeyedTable(spark, f"{folder}/current_links", LINK_SCHEMA, ["university_id"])


def _upsert_registry(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[KeyedTable, DataFrame]:
    """Upsert the responses into the stored registry. Return the table and the upserted rows with their ``outcome``."""
    institutions = read_table(spark, data_dir, "institutions")
    responses = read_registry_responses(spark, data_dir)
    missing_id_rows = responses.items.filter("university_id IS NULL").select(
        "response_id",
        "fetched_at",
        F.lit("no id").alias("reason"),
        F.to_json(F.struct("item_no", *REGISTRY_COLUMNS)),
    )
    write_table(responses.quarantine.union(missing_id_rows), f"{folder}/quarantine")

    registry = open_registry_table(spark, folder)
    initial_columns = {
        "university_edrpou": restore_leading_zeros(F.col("university_edrpou")),
        "origin": F.lit(None).cast(ORIGIN_TYPE),
    }
    registry.merge(0, institutions.withColumns(initial_columns))
    fetched = responses.items.filter("university_id IS NOT NULL")
    upserts = materialize(_get_newer_records(fetched, registry.read(matching=fetched)))
    registry.merge(registry.last_batch() + 1, upserts.drop("outcome"), withdraw=upserts)
    return registry, upserts


def _get_newer_records(fetched: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each institution's latest fetched record, if newer than any stored one, with its upsert ``outcome``."""
    values_expr = f"struct({', '.join(REGISTRY_COLUMNS)})"
    latest = fetched.groupBy("university_id").agg(
        F.expr(
            f"max(struct(struct(fetched_at, response_id, item_no) AS origin, {values_expr} AS values)) AS new"
        )
    )
    existing = registry.selectExpr(
        "university_id", "origin", f"{values_expr} AS values"
    )
    return (
        latest.join(existing, "university_id", "left")
        .filter("origin IS NULL OR origin < new.origin")
        .selectExpr(
            "new.values.*",
            "new.origin",
            """CASE WHEN values IS NULL THEN 'inserted'
                    WHEN values = new.values THEN 'unchanged'
                    ELSE 'updated' END AS outcome""",
        )
    )


def registry_refresh_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the saved registry responses into the ``registry`` table, keeping the latest record per institution.

    Returns the full registry with each row's ``outcome`` for this run: inserted, updated or unchanged.
    """
    registry, upserts = _upsert_registry(
        spark, data_dir, resolve_output_dir(spark, out_dir)
    )
    merged = (
        registry.read()
        .drop("origin")
        .join(upserts.select("university_id", "outcome"), "university_id", "left")
    )
    return merged.fillna({"outcome": "unchanged"})


def _build_links(institutions: DataFrame, tenders: DataFrame) -> DataFrame:
    return build_link_table(
        link_procurement(institutions, tenders, "university_short_name", *MEASURES)
    )


def relink_after_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored registry, update ``current_links``, and return the added and removed links.

    Each institution is linked independently, so only changed institutions are relinked. The links table uses the
    registry's batch numbers, which lets a run catch up on missed refreshes.
    """
    tenders = read_table(spark, data_dir, "tenders")
    folder = resolve_output_dir(spark, out_dir)
    registry, _ = _upsert_registry(spark, data_dir, folder)
    links = open_links_table(spark, folder)
    if links.last_batch() is None:
        links.merge(0, _build_links(registry.read(before=1), tenders))

    refreshed = registry.added_after(links.last_batch()).drop("origin")
    previous_snapshot = registry.read(before=links.last_batch() + 1, matching=refreshed)
    changed = materialize(
        refreshed.subtract(previous_snapshot.select(refreshed.columns))
    )
    old_links = links.read(matching=changed)
    new_links = links.merge(
        registry.last_batch(), _build_links(changed, tenders), withdraw=changed
    )

    join_keys = ["university_id", "tender_row"]
    added = new_links.join(old_links, join_keys, "anti").selectExpr(
        *join_keys, "'added' AS outcome", "distance"
    )
    return added.union(
        old_links.join(new_links, join_keys, "anti").selectExpr(
            *join_keys, "'removed'", "distance"
        )
    )
