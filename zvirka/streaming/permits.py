"""Streaming jobs that track construction permits across duplicate, corrected and late deliveries.

The per-permit history that the jobs need is kept in the state store, so batches never look it up in a table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.operators.buckets import BucketedTable, store_bucketed
from zvirka.operators.lookup import LookupTable
from zvirka.plans.construction import is_housing_permit
from zvirka.plans.procurement import filter_public_institutions, with_code
from zvirka.session import with_settings
from zvirka.sources.batches import KeyedTable
from zvirka.sources.sinks import resolve_output_dir
from zvirka.sources.tables import read_stream, read_table
from zvirka.streaming.runner import FILES_PER_BATCH, drain, get_history_table
from zvirka.streaming.state import (
    CHAINED_STATE_SETTINGS,
    deduplicate_stream_with_arrow,
    track_max_by_key,
    is_new,
    with_batch_time,
)
from zvirka.streaming.static_side import StaticSide

# Columns that identify a permit version, in tie-break order for deliveries with the same ``received_at``.
VERSION_COLUMNS = ("type_of_construction", "document", "edrpou", "issued_on")

REGISTER_SCHEMA = "permit_id bigint, edrpou string, document string, type_of_construction string, issued_on date, n_versions bigint"
COUNTS_SCHEMA = "university_id bigint, code string, dabi_n bigint"


def permit_register_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each permit's latest version and distinct version count into ``permit_register``.

    The state holds a hash of every version seen, plus each permit's latest version and count. The result is therefore
    independent of arrival order, and an older version never overwrites a newer one.
    """
    permits = read_stream(spark, data_dir, "permits", files_per_batch)
    folder = resolve_output_dir(spark, out_dir)
    register = KeyedTable(
        spark, f"{folder}/permit_register", REGISTER_SCHEMA, ["permit_id"]
    )

    version_hash = F.unhex(F.sha2(F.to_json(F.struct(*VERSION_COLUMNS)), 256))
    versions = deduplicate_stream_with_arrow(
        permits.select("permit_id", version_hash.alias("version"))
    )
    candidates = permits.select(
        "permit_id", F.struct("received_at", *VERSION_COLUMNS).alias("offer")
    )
    latest_permits = (
        with_batch_time(candidates.unionByName(versions, allowMissingColumns=True))
        .groupBy("permit_id")
        .agg(
            F.max("offer").alias("current"),
            F.count("version").alias("n_versions"),
            is_new().alias("is_new"),
        )
        .select("permit_id", "current.*", "n_versions", "is_new")
    )
    drain(
        latest_permits,
        folder,
        lambda batch_df, batch_id: register.merge(
            batch_id, batch_df, withdraw=batch_df.filter("NOT is_new")
        ),
    )
    return register.read()


def stream_housing_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``housing_counts``: each public institution's count of permits whose latest version is for housing.

    When a permit's latest version changes, the old version is retracted from its code's count and the new one is added.
    An institution that is added to the registry, or whose code changes, gets the current running count for that code.
    """
    codes = with_code(
        filter_public_institutions(read_table(spark, data_dir, "institutions"))
    ).select("university_id", "code")
    permits = read_stream(
        with_settings(spark, CHAINED_STATE_SETTINGS),
        data_dir,
        "permits",
        files_per_batch,
    )
    folder = resolve_output_dir(spark, out_dir)
    counts = KeyedTable(
        spark, f"{folder}/housing_counts", COUNTS_SCHEMA, ["university_id"]
    )

    epoch_columns = {
        "received_at": F.expr(
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
        ),
        "issued_on": F.unix_date("issued_on"),
    }
    classified_permits = permits.select(
        "permit_id",
        "received_at",
        *VERSION_COLUMNS,
        is_housing_permit().alias("is_housing"),
    )
    deltas = track_max_by_key(
        classified_permits.withColumns(epoch_columns), "permit_id"
    ).selectExpr(
        "stack(2, old.edrpou, -int(old.is_housing), new.edrpou, int(new.is_housing)) AS (code, gain)"
    )
    aggregates = F.sum("gain").alias("dabi_n"), is_new().alias("is_new")
    counts_by_code = (
        with_batch_time(deltas.filter("gain != 0")).groupBy("code").agg(*aggregates)
    )
    history = get_history_table(counts_by_code, folder)

    def process_batch(
        registry_index: BucketedTable, batch_df: DataFrame, step: int
    ) -> None:
        updated_counts = registry_index.join(batch_df)
        counts.merge(
            step,
            updated_counts.filter("dabi_n > 0"),
            withdraw=updated_counts.filter("NOT is_new"),
        )

    def apply_registry_changes(changes: DataFrame, step: int) -> None:
        added_institutions = changes.filter("sign > 0")
        count_history = LookupTable(
            added_institutions.select("code").distinct(), "code"
        ).join(history.read_numbered(), "semi")
        latest_counts = LookupTable(
            count_history.groupBy("code").agg(
                F.max_by("dabi_n", "batch").alias("dabi_n")
            ),
            "code",
        )
        counts.merge(
            step,
            latest_counts.join(added_institutions).filter("dabi_n > 0"),
            withdraw=changes.filter("sign < 0"),
        )

    static_side = StaticSide(
        spark,
        data_dir,
        "institutions",
        folder,
        partial(store_bucketed, codes, ["code"]),
    )
    static_side.drain(
        counts_by_code, counts, process_batch, apply_registry_changes, history
    )
    return counts.read()
