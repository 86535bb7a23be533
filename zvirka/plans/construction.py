"""Find institutions with housing construction on their land and compare it with their below-threshold procurement.

Permits identify the builder only by legal-entity code, so they are joined to procurement links through the registry.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.logic import any_column
from zvirka.functions.numbers import is_finite
from zvirka.functions.text import fold_lookalikes
from zvirka.operators.joins import equi_join
from zvirka.operators.linkage import Linkage
from zvirka.operators.skew import to_key_sizes, skew_join
from zvirka.operators.statistics import fit_linear_regressions, sum_per_case
from zvirka.plans.procurement import (
    get_link_id_columns,
    filter_public_institutions,
    read_linkage,
    with_code,
)
from zvirka.scratch import materialize
from zvirka.sources.sinks import write_tables
from zvirka.sources.tables import read_table

# The word for housing, and the prefix that turns it into "non-residential".
HOUSING_KEYWORD = "житло"
NEGATION = "не"

PERMIT_TEXT_COLUMNS = ("document", "type_of_construction")
# Procurement link columns these jobs need, in addition to the ids and names.
LINK_COLUMNS = ("university_edrpou", "doporog_money_perc")


def mentions_housing(keyword: str = HOUSING_KEYWORD) -> Column:
    """Return whether either permit text column contains ``keyword`` as an exact substring."""
    return any_column(PERMIT_TEXT_COLUMNS, lambda text: text.contains(keyword))


def is_housing_permit() -> Column:
    """Return whether a permit is for housing. Permits with a null construction type are excluded."""
    return F.col("type_of_construction").isNotNull() & mentions_housing()


def attach_housing_counts(
    linkage: Linkage, permits: DataFrame
) -> tuple[Linkage, DataFrame]:
    """Count the housing permits of the linked institutions.

    Returns the linkage filtered to institutions with housing permits, with ``code`` and ``dabi_n`` added, and a
    DataFrame with one row per linked ``code`` and its ``n_institutions``, ``n_links`` and ``dabi_n``.
    """
    links_per_name = linkage.pairs.groupBy("registry_name").agg(
        F.sum("n_right").alias("n_links")
    )
    linked = with_code(linkage.join_left(links_per_name)).select(
        "university_id", "registry_name", "code", "n_links"
    )
    linked = materialize(linked)
    housing_counts = (
        permits.filter(is_housing_permit())
        .groupBy("edrpou")
        .agg(F.count("*").alias("dabi_n"))
    )
    code_counts = linked.groupBy("code").agg(
        F.count("*").alias("n_institutions"), F.sum("n_links").alias("n_links")
    )
    code_counts = materialize(
        equi_join(code_counts, housing_counts, {"code": "edrpou"}, "left").fillna(
            {"dabi_n": 0}
        )
    )
    sizes = to_key_sizes(code_counts, ["code"], "n_institutions")
    builders = skew_join(
        linked,
        code_counts.filter("dabi_n > 0").select("code", "dabi_n"),
        "code",
        sizes=sizes,
    )
    return replace(linkage, left=builders), code_counts


def build_ranking_tables(linkage: Linkage, permits: DataFrame) -> dict[str, DataFrame]:
    """Build ``construction_ranking``, ``shared_codes`` (codes whose permits it repeats) and ``housing_total``."""
    builders, code_counts = attach_housing_counts(linkage, permits)
    id_columns = get_link_id_columns(linkage)
    ranking = builders.links().selectExpr(
        *id_columns,
        "registry_name AS university_name",
        "code",
        "doporog_money_perc",
        "dabi_n",
    )
    return {
        "construction_ranking": ranking.orderBy(F.desc("dabi_n"), *id_columns),
        "shared_codes": code_counts.filter("n_links > 1"),
        "housing_total": code_counts.selectExpr(
            "count_if(dabi_n > 0) AS n_codes", "coalesce(sum(dabi_n), 0) AS n_permits"
        ),
    }


def construction_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank procurement links by the institution's housing permit count, and include its below-threshold share.

    Writes ``construction_ranking``, ``shared_codes`` and ``housing_total``.
    """
    permits = read_table(spark, data_dir, "permits")
    outputs = write_tables(
        build_ranking_tables(read_linkage(spark, data_dir, *LINK_COLUMNS), permits),
        out_dir,
    )
    return outputs["construction_ranking"].orderBy(
        F.desc("dabi_n"), "university_id", "tender_row"
    )


def linked_institution_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each procurement link to the institution's permits with a non-null type, and flag housing permits."""
    permits = read_table(spark, data_dir, "permits").filter(
        "type_of_construction IS NOT NULL"
    )
    links = with_code(read_linkage(spark, data_dir, *LINK_COLUMNS).links())
    links = materialize(
        links.select("university_id", "tender_row", "doporog_money_perc", "code")
    )
    joined = skew_join(
        links,
        permits.select("edrpou", "permit_id", *PERMIT_TEXT_COLUMNS),
        {"code": "edrpou"},
    )
    return joined.withColumn("is_housing", mentions_housing())


def code_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the institutions and permits that match on legal-entity code, before and after normalizing it."""
    registry = with_code(
        filter_public_institutions(read_table(spark, data_dir, "institutions"))
    )
    code_counts = (
        registry.selectExpr(
            "stack(2, 'unpadded', string(university_edrpou), 'repaired', code) AS (stage, code)"
        )
        .groupBy("stage", "code")
        .agg(F.count("*").alias("n"))
    )
    permit_counts = (
        read_table(spark, data_dir, "permits")
        .groupBy("edrpou")
        .agg(F.count("*").alias("n_permits"))
    )
    return sum_per_case(
        equi_join(code_counts, permit_counts, {"code": "edrpou"}, "left"),
        "stage",
        ("unpadded", "repaired"),
        lambda stage: {
            "n_institutions": f"if(stage = {stage}, n, 0)",
            "n_codes": f"if(stage = {stage}, 1, 0)",
            "matched_institutions": f"if(stage = {stage} AND n_permits > 0, n, 0)",
            "matched_permits": f"if(stage = {stage}, n_permits, 0)",
        },
    )


def housing_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keyword matches per construction type: exact, including spelling variants, and negated only."""
    folded_match = any_column(
        PERMIT_TEXT_COLUMNS,
        lambda text: fold_lookalikes(text).contains(HOUSING_KEYWORD),
    )
    non_negated_match = any_column(
        PERMIT_TEXT_COLUMNS,
        lambda text: text.rlike(f"(?<!{NEGATION}){HOUSING_KEYWORD}"),
    )
    exact_match = mentions_housing()
    return (
        read_table(spark, data_dir, "permits")
        .groupBy("type_of_construction")
        .agg(
            F.count("*").alias("n_permits"),
            F.count_if(exact_match).alias("n_keyword"),
            F.count_if(exact_match | folded_match).alias("n_folded"),
            F.count_if(exact_match & ~non_negated_match).alias("n_negated"),
        )
    )


def risk_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression for each chart: below-threshold share on spend, and housing permits on that share.

    Each link is a data point. Links from the same procurement row have the same x, so they are pre-aggregated rather
    than expanded into individual rows.
    """
    permits = read_table(spark, data_dir, "permits")
    linkage = read_linkage(spark, data_dir, *LINK_COLUMNS, "all_money")
    builders, _ = attach_housing_counts(linkage, permits)
    counts = builders.left.groupBy(
        "registry_name", F.col("dabi_n").cast("double").alias("y")
    ).count()
    mean = "sum(count * y) / sum(count)"
    mean_square = "sum(count * y * y) / sum(count)"
    housing_stats = (
        equi_join(linkage.pairs, counts, "registry_name")
        .groupBy("tender_name")
        .agg(
            F.expr("sum(count) AS n_builders"),
            F.expr(f"if(min(y) = max(y), min(y), {mean}) AS dabi_mean"),
            F.expr(
                f"if(min(y) = max(y), 0, {mean_square} - pow({mean}, 2)) AS dabi_var"
            ),
        )
    )
    link_counts = linkage.pairs.groupBy("tender_name").agg(
        F.sum("n_left").alias("n_links")
    )
    point_stats = linkage.join_right(
        equi_join(link_counts, housing_stats, "tender_name", "left")
    ).selectExpr(
        """stack(2, 'spend', n_links, all_money / 1000000, doporog_money_perc, 0D,
                    'construction', n_builders, doporog_money_perc, dabi_mean, dabi_var) AS (chart, n, x, y, y_var)"""
    )
    fits = fit_linear_regressions(
        materialize(point_stats.filter(is_finite(F.col("x")) & is_finite(F.col("y")))),
        "chart",
    )
    charts = spark.sql("VALUES ('spend'), ('construction')").toDF("chart")
    return charts.join(fits, "chart", "left").fillna({"n_points": 0})
