"""Find the public institutions that spend most below the tender threshold, where no competition is required.

The procurement totals were entered manually and have no entity code, so they are linked to the registry by name:
first by exact match on the cleaned name, then by edit distance for the institutions that remain unmatched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.numbers import (
    is_present,
    percentage,
    restore_leading_zeros,
    round_half_even,
)
from zvirka.functions.text import clean_institution_name
from zvirka.operators.assignment import assign_one_to_one
from zvirka.operators.joins import equi_join
from zvirka.operators.linkage import Linkage, cascade_link, fuzzy_link
from zvirka.operators.skew import skew_join
from zvirka.scratch import materialize_all
from zvirka.sources.sinks import write_tables
from zvirka.sources.tables import read_tables

# The financing type and education type excluded from the analysis: private institutions and colleges.
PRIVATE = "Приватна"
COLLEGE = "Коледж"

MAX_DISTANCE = 2
MEASURES = ("doporog_money_perc", "all_money")


def filter_public_institutions(institutions: DataFrame) -> DataFrame:
    """Filter out private institutions, colleges, and rows with a null financing or education type."""
    return institutions.filter(
        (F.col("university_financing_type_name") != PRIVATE)
        & (F.col("education_type_name") != COLLEGE)
    )


def with_clean_name(df: DataFrame, prefix: str) -> DataFrame:
    """Replace ``university_name`` with the cleaned ``<prefix>_name`` and the raw ``<prefix>_spelling``."""
    cleaned = df.withColumn(
        f"{prefix}_name", clean_institution_name(F.col("university_name"))
    )
    return cleaned.withColumnRenamed("university_name", f"{prefix}_spelling")


def with_code(institutions: DataFrame) -> DataFrame:
    """Add ``code``, the legal-entity code as a zero-padded string."""
    return institutions.withColumn(
        "code", restore_leading_zeros(F.col("university_edrpou"))
    )


def link_procurement(
    institutions: DataFrame, tenders: DataFrame, *columns: str
) -> Linkage:
    """Link the public institutions to the procurement rows, by ``registry_name`` and ``tender_name``.

    Cleaning is the most expensive step per row, so the cleaned rows are materialized for downstream joins. If
    ``columns`` are given, the inputs are first pruned to those columns, the ids and the cleaned names.
    """
    required_columns = {
        "university_id",
        "tender_row",
        "registry_name",
        "tender_name",
        *columns,
    }
    sides = [
        df.drop(*set(df.columns) - required_columns) if columns else df
        for df in _prepare_link_inputs(institutions, tenders)
    ]
    return cascade_link(
        *materialize_all(*sides), "registry_name", "tender_name", MAX_DISTANCE
    )


def read_linkage(spark: SparkSession, data_dir: str, *columns: str) -> Linkage:
    """Read the institutions and tenders tables and link them with ``link_procurement``."""
    return link_procurement(
        *read_tables(spark, data_dir, "institutions", "tenders"), *columns
    )


def read_name_linkage(
    spark: SparkSession, data_dir: str, max_distance: int = MAX_DISTANCE
) -> Linkage:
    """Link the tables like ``read_linkage`` without materializing the rows, for queries that only need the names."""
    sides = _prepare_link_inputs(
        *read_tables(spark, data_dir, "institutions", "tenders")
    )
    return cascade_link(*sides, "registry_name", "tender_name", max_distance)


def _prepare_link_inputs(
    institutions: DataFrame, tenders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    registry = filter_public_institutions(institutions).select(
        "university_id",
        "university_name",
        "university_short_name",
        "university_edrpou",
        "region_name",
    )
    return with_clean_name(registry, "registry"), with_clean_name(tenders, "tender")


def get_link_id_columns(linkage: Linkage) -> list[str]:
    """Return the id columns of a link. Exported procurement lists have no ``tender_row`` column."""
    return (
        ["university_id", "tender_row"]
        if "tender_row" in linkage.right.columns
        else ["university_id"]
    )


def build_link_table(linkage: Linkage) -> DataFrame:
    """Return one row per link, with the institution's cleaned name as ``university_name``."""
    return linkage.links().selectExpr(
        *get_link_id_columns(linkage),
        "registry_name AS university_name",
        "university_short_name",
        *MEASURES,
        "distance",
        "if(distance = 0, 'exact', 'fuzzy') AS match_kind",
    )


def get_unlinked_rows(linkage: Linkage) -> DataFrame:
    """Return the unlinked institutions with their raw and cleaned names."""
    return linkage.join_left(linkage.pairs, "anti").selectExpr(
        "university_id",
        "registry_spelling AS university_name",
        "registry_name AS clean_name",
    )


def count_unlinked_names(linkage: Linkage) -> DataFrame:
    """Count the unlinked institutions per cleaned name."""
    return linkage.unmatched_left_names().toDF("university_name", "n_institutions")


def build_chart_table(links: DataFrame) -> DataFrame:
    """Build the chart data: spend in millions, rounded to two decimals, against the below-threshold share."""
    return links.select(
        "university_id",
        "tender_row",
        "university_short_name",
        (round_half_even(F.col("all_money") / 10_000) / 100).alias("money_millions"),
        "doporog_money_perc",
        round_half_even(F.col("doporog_money_perc")).alias("perc_rounded"),
    )


def procurement_linkage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link public institutions to their procurement totals, falling back to edit distance to handle typos.

    Writes ``procurement_links``, ``unlinked_institutions``, and ``name_counts``, which compares each input's row count
    with its number of distinct cleaned names. A difference means duplicate join keys, which cause fan-out.
    """
    linkage = read_linkage(
        spark, data_dir, "registry_spelling", "university_short_name", *MEASURES
    )
    name_counts = linkage.census.selectExpr(
        """stack(2, 'institutions', coalesce(sum(n_left), 0), count_if(n_left > 0),
                    'tenders', coalesce(sum(n_right), 0), count_if(n_right > 0)) AS (table_name, n_rows, n_names)"""
    )
    tables = {
        "procurement_links": build_link_table(linkage),
        "unlinked_institutions": get_unlinked_rows(linkage),
        "name_counts": name_counts,
    }
    return write_tables(tables, out_dir)["procurement_links"]


def procurement_chart_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``procurement_chart``, the source table for the chart of spend against below-threshold share."""
    chart = build_chart_table(
        read_linkage(spark, data_dir, "university_short_name", *MEASURES).links()
    )
    return write_tables({"procurement_chart": chart}, out_dir)["procurement_chart"]


def unlinked_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cleaned names of the public institutions that neither exact nor fuzzy matching could link."""
    return count_unlinked_names(read_name_linkage(spark, data_dir))


def raw_name_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join public institutions to procurement totals on the raw name, as a baseline before cleaning."""
    name_columns = ["university_name", "university_short_name"]
    institutions, tenders = read_tables(spark, data_dir, "institutions", "tenders")
    registry = filter_public_institutions(institutions).select(
        "university_id", *name_columns
    )
    joined = skew_join(registry, tenders, "university_name", "left")
    return joined.select("university_id", "tender_row", *name_columns, *MEASURES)


def fuzzy_left_join(
    spark: SparkSession, data_dir: str, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Left join every registry row, public or not, to all procurement rows with a name within ``max_distance``."""
    institutions, tenders = read_tables(spark, data_dir, "institutions", "tenders")
    sides = materialize_all(
        with_clean_name(institutions, "registry").select(
            "university_id", "registry_name"
        ),
        with_clean_name(tenders, "tender").select("tender_row", "tender_name"),
    )
    links = fuzzy_link(*sides, "registry_name", "tender_name", max_distance).links(
        "left"
    )
    return links.select(
        "university_id", "tender_row", "registry_name", "tender_name", "distance"
    )


def best_match_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each public institution to its closest procurement row by edit distance, marking ties as ambiguous."""
    linkage = read_linkage(spark, data_dir, "tender_row")
    first_rows = linkage.right.groupBy("tender_name").agg(
        F.min("tender_row").alias("tender_row")
    )
    best_matches = (
        equi_join(linkage.pairs, first_rows, "tender_name")
        .withColumn("least", F.expr("min(distance) OVER (PARTITION BY registry_name)"))
        .filter("distance = least")
        .groupBy("registry_name", "distance")
        .agg(
            F.sum("n_right").alias("n_closest"), F.min("tender_row").alias("tender_row")
        )
    )
    return linkage.join_left(best_matches, "left").selectExpr(
        "university_id",
        "CASE WHEN n_closest = 1 THEN 'linked' WHEN n_closest > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status",
        "if(n_closest = 1, tender_row, NULL) AS tender_row",
        "distance",
        "coalesce(n_closest, 0) AS n_closest",
    )


def one_to_one_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign procurement rows to public institutions one to one, closest names first, to avoid double counting."""
    institutions, tenders = read_tables(spark, data_dir, "institutions", "tenders")
    clean_name = F.nullif(clean_institution_name(F.col("university_name")), F.lit(""))
    sides = filter_public_institutions(institutions).select(
        "university_id", clean_name
    ), tenders.select("tender_row", clean_name)
    return assign_one_to_one(*sides, MAX_DISTANCE).toDF(
        "university_id", "tender_row", "distance"
    )


def procurement_risk_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate linked procurement by region: coverage, spend, and the below-threshold share weighted by spend.

    A procurement row counts once per region, even if it is linked to multiple institutions in that region.
    """
    linkage = read_linkage(spark, data_dir, "region_name", *MEASURES)
    name_counts = linkage.left.groupBy("region_name", "registry_name").agg(
        F.count("*").alias("n")
    )
    linked_names = linkage.pairs.select(
        "registry_name", F.lit(True).alias("is_linked")
    ).distinct()
    coverage = (
        equi_join(name_counts, linked_names, "registry_name", "left")
        .groupBy("region_name")
        .agg(
            F.sum("n").alias("n_institutions"),
            F.expr("sum(if(is_linked, n, 0)) AS n_linked"),
        )
    )
    spend_by_name = (
        linkage.right.filter(
            is_present(F.col("doporog_money_perc")) & is_present(F.col("all_money"))
        )
        .groupBy("tender_name")
        .agg(
            F.sum("all_money").alias("total"),
            F.expr("sum(all_money * doporog_money_perc / 100) AS risky"),
        )
    )
    region_tenders = (
        equi_join(name_counts, linkage.pairs, "registry_name")
        .select("region_name", "tender_name")
        .distinct()
    )
    spend_by_region = (
        equi_join(region_tenders, spend_by_name, "tender_name")
        .groupBy("region_name")
        .agg(F.sum("total").alias("total"), F.sum("risky").alias("risky"))
    )
    return equi_join(coverage, spend_by_region, "region_name", "left").select(
        *coverage.columns,
        F.expr("coalesce(total, 0) AS total_money"),
        F.expr("coalesce(risky, 0) AS risky_money"),
        percentage(F.col("risky"), F.col("total")).alias("risky_perc"),
    )
