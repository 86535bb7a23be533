"""Incrementally link streaming procurement totals to institutions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.operators.buckets import store_bucketed
from zvirka.operators.joins import equi_join
from zvirka.operators.linkage import cascade_link
from zvirka.operators.near_pairs import FuzzyIndex
from zvirka.operators.skew import skew_join
from zvirka.plans.procurement import (
    MAX_DISTANCE,
    filter_public_institutions,
    with_clean_name,
)
from zvirka.scratch import materialize
from zvirka.sources.batches import BatchTable, KeyedTable
from zvirka.sources.sinks import resolve_output_dir
from zvirka.sources.tables import read_stream, read_table
from zvirka.streaming.runner import FILES_PER_BATCH, get_history_table
from zvirka.streaming.static_side import StaticSide

LINKS_SCHEMA = "university_id bigint, tender_row bigint, distance int, doporog_money_perc double, all_money double"


class _RegistryIndex:
    """Registry rows bucketed by name (``by_name``), with a fuzzy index of the names (``near``)."""

    def __init__(self, registry: DataFrame, path: str):
        self.by_name = store_bucketed(registry, ["registry_name"], f"{path}/by_name")
        self.near = FuzzyIndex(
            self.rows().select("registry_name").distinct(),
            "registry_name",
            path,
            MAX_DISTANCE,
        )

    def rows(self) -> DataFrame:
        return self.by_name.rows()


def stream_tender_linkage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the ``tender_links`` table, deleting an institution's fuzzy links once an exact match arrives.

    ``settled_names`` lists the registry names that have had an exact match. When the registry changes, links for
    removed or renamed institutions are deleted, and new names are matched against all totals received so far.
    """
    institutions = filter_public_institutions(
        read_table(spark, data_dir, "institutions")
    )
    raw_tenders = read_stream(spark, data_dir, "tenders", files_per_batch)
    tenders = with_clean_name(raw_tenders, "tender").drop("tender_spelling")
    registry = with_clean_name(institutions, "registry").select(
        "university_id", "registry_name"
    )
    folder = resolve_output_dir(spark, out_dir)
    links_table = KeyedTable(
        spark,
        f"{folder}/tender_links",
        f"{LINKS_SCHEMA}, is_exact boolean",
        ["university_id", "is_exact"],
    )
    exact_names_table = BatchTable(
        spark,
        f"{folder}/settled_names",
        "registry_name string",
        ["registry_name"],
        probed=True,
    )
    history = get_history_table(tenders, folder)

    def process_batch(
        registry_index: _RegistryIndex, batch_df: DataFrame, step: int
    ) -> None:
        names = materialize(batch_df.select("tender_name").distinct())
        exact_candidates = names.selectExpr(
            "tender_name AS registry_name", "tender_name", "0 AS distance"
        )
        candidate_pairs = materialize(
            exact_candidates.union(
                registry_index.near.search(names, "tender_name").filter("distance > 0")
            )
        )
        registry_rows = registry_index.by_name.matching(candidate_pairs)
        previous_exact_names = exact_names_table.read(
            before=step, matching=registry_rows
        )
        exact_pairs = equi_join(
            exact_candidates, registry_rows, "registry_name", "semi"
        )
        new_exact_names = exact_names_table.write(
            step, equi_join(exact_pairs, previous_exact_names, "registry_name", "anti")
        )
        fuzzy_pairs = equi_join(
            candidate_pairs.filter("distance > 0"),
            previous_exact_names.union(new_exact_names),
            "registry_name",
            "anti",
        )
        matched_tenders = materialize(
            skew_join(
                batch_df, materialize(exact_pairs.union(fuzzy_pairs)), "tender_name"
            )
        )
        links = skew_join(registry_rows, matched_tenders, "registry_name").withColumn(
            "is_exact", F.col("distance") == 0
        )
        stale_keys = equi_join(
            registry_rows, new_exact_names, "registry_name", "semi"
        ).withColumn("is_exact", F.lit(False))
        links_table.merge(step, links, withdraw=stale_keys)

    def apply_registry_changes(changes: DataFrame, step: int) -> None:
        linkage = cascade_link(
            changes.filter("sign > 0"),
            history.read(),
            "registry_name",
            "tender_name",
            MAX_DISTANCE,
        )
        exact_pairs = linkage.pairs.filter("distance = 0")
        exact_names_table.write(
            step,
            equi_join(
                exact_pairs,
                exact_names_table.read(before=step, matching=exact_pairs),
                "registry_name",
                "anti",
            ),
        )
        stale_keys = changes.filter("sign < 0").withColumn(
            "is_exact", F.explode(F.lit([False, True]))
        )
        links_table.merge(
            step,
            linkage.links().withColumn("is_exact", F.col("distance") == 0),
            withdraw=stale_keys,
        )

    static_side = StaticSide(
        spark, data_dir, "institutions", folder, partial(_RegistryIndex, registry)
    )
    static_side.drain(
        tenders, links_table, process_batch, apply_registry_changes, history
    )
    return links_table.read().drop("is_exact")
