"""Incrementally update regional mobility statistics as admission lists arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.operators.buckets import BucketedTable, open_bucketed, store_bucketed
from zvirka.operators.joins import equi_join
from zvirka.operators.unique_link import collapse
from zvirka.plans.mobility import (
    deduplicate_exam_takers,
    home_region,
    classify_mobility,
    with_relative_frequency,
)
from zvirka.plans.scores import SUBJECTS, admission_score_columns
from zvirka.scratch import materialize
from zvirka.sources.batches import BatchTable
from zvirka.sources.files import has_success_marker
from zvirka.sources.sinks import create_empty_df, resolve_output_dir
from zvirka.sources.tables import to_ddl, read_stream, read_table
from zvirka.streaming.runner import FILES_PER_BATCH
from zvirka.streaming.static_side import StaticSide

PATTERNS_SCHEMA = to_ddl(
    {**dict.fromkeys(SUBJECTS, "double"), "region": "string", "n_admissions": "bigint"}
)
COHORTS_SCHEMA = to_ddl(
    {"regname": "string", **dict.fromkeys(SUBJECTS, "double"), "count": "bigint"}
)
MOBILITY_SCHEMA = "home string, feature string, n bigint, rel_freq int"


def stream_regional_mobility(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update ``regional_mobility``, retracting links that a later admission makes ambiguous.

    The ``admitted_patterns`` state table counts admissions per score pattern until there are at least two. Exam takers
    with that pattern are added on its first admission and retracted on its second. Later corrections to exam results
    are looked up in the same table. No names or exam taker IDs are stored.
    """
    exams_df = read_table(spark, data_dir, "exams")
    admissions_df = read_stream(spark, data_dir, "admissions", files_per_batch).select(
        "region", *admission_score_columns()
    )
    output_root = resolve_output_dir(spark, out_dir)
    patterns_table = BatchTable(
        spark,
        f"{output_root}/admitted_patterns",
        PATTERNS_SCHEMA,
        SUBJECTS,
        probed=True,
    )
    mobility_table = BatchTable(
        spark, f"{output_root}/regional_mobility", MOBILITY_SCHEMA
    )

    def get_or_create_cohorts(path: str) -> BucketedTable:
        if has_success_marker(spark, path):
            return open_bucketed(spark, path, SUBJECTS, COHORTS_SCHEMA)
        cohorts_df = (
            deduplicate_exam_takers(exams_df)
            .filter("n_rows = 1")
            .groupBy("regname", *SUBJECTS)
            .count()
        )
        return store_bucketed(cohorts_df, SUBJECTS, path)

    def read_prior_admissions(patterns_df: DataFrame, step: int) -> DataFrame:
        return (
            patterns_table.read(before=step, matching=patterns_df)
            .groupBy(*SUBJECTS)
            .agg(
                F.min("region").alias("region"),
                F.sum("n_admissions").alias("n_admissions"),
            )
        )

    def update_mobility_totals(link_deltas_df: DataFrame, step: int) -> None:
        deltas_df = (
            link_deltas_df.groupBy("regname", "region")
            .agg(F.expr("sum(sign * count) AS n"))
            .select(home_region(), "region", "n")
            .select("home", classify_mobility(), "n")
        )
        counts_df = mobility_table.latest(before=step).drop("rel_freq").union(deltas_df)
        totals_df = counts_df.groupBy("home", "feature").agg(F.sum("n").alias("n"))
        mobility_table.write(step, with_relative_frequency(totals_df.filter("n > 0")))

    def process_batch(
        cohorts_table: BucketedTable, batch_df: DataFrame, step: int
    ) -> None:
        patterns_df = materialize(collapse(batch_df, SUBJECTS, "n_admissions"))
        prior_df = read_prior_admissions(patterns_df, step)
        appended_df = patterns_table.write(
            step,
            equi_join(
                patterns_df, prior_df.filter("n_admissions > 1"), SUBJECTS, "anti"
            ),
        )
        additions_df = equi_join(
            appended_df.filter("n_admissions = 1"), prior_df, SUBJECTS, "anti"
        ).withColumn("sign", F.lit(1))
        retractions_df = prior_df.filter("n_admissions = 1").withColumn(
            "sign", F.lit(-1)
        )
        update_mobility_totals(
            cohorts_table.join(additions_df.unionByName(retractions_df)), step
        )

    def apply_exam_corrections(changes_df: DataFrame, step: int) -> None:
        # Write an empty batch, since compaction may be due at this step.
        patterns_table.write(step, create_empty_df(spark, PATTERNS_SCHEMA))
        update_mobility_totals(
            equi_join(
                changes_df,
                read_prior_admissions(changes_df, step).filter("n_admissions = 1"),
                SUBJECTS,
            ),
            step,
        )

    static_side = StaticSide(
        spark, data_dir, "exams", output_root, get_or_create_cohorts
    )
    static_side.drain(
        admissions_df, mobility_table, process_batch, apply_exam_corrections
    )
    return mobility_table.latest()
