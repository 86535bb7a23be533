"""Key cleaning, duplicate detection and entity resolution for the education registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.text import (
    clean_institution_name,
    fold_lookalikes,
    strip_punctuation,
)
from zvirka.operators.columns import union_tables
from zvirka.operators.components import connected_components
from zvirka.operators.linkage import self_link
from zvirka.operators.skew import lookup_join
from zvirka.plans.procurement import MAX_DISTANCE, with_code
from zvirka.scratch import materialize
from zvirka.sources.tables import read_table


def _read_institution_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw names from the registry and tenders as ``table_name``, ``row_id`` and ``university_name``."""
    tables = {
        table: read_table(spark, data_dir, table).selectExpr(
            f"{id_column} AS row_id", "university_name"
        )
        for table, id_column in (
            ("institutions", "university_id"),
            ("tenders", "tender_row"),
        )
    }
    return union_tables(tables, "table_name")


def _read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each registration's ``id``, ``code`` and cleaned ``name`` (null if empty after cleaning)."""
    clean_name = F.nullif(clean_institution_name(F.col("university_name")), F.lit(""))
    institutions = read_table(spark, data_dir, "institutions")
    return materialize(
        institutions.select("university_id", "university_edrpou", clean_name).toDF(
            "id", "code", "name"
        )
    )


def clean_institution_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the institution names from both sources after homoglyph normalisation and after punctuation removal."""
    return (
        _read_institution_names(spark, data_dir)
        .withColumn("folded_name", fold_lookalikes(F.col("university_name")))
        .withColumn("clean_name", strip_punctuation(F.col("folded_name")))
        .withColumn("n_chars", F.length("clean_name"))
        .drop("university_name")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate cleaned names per source. ``n_spellings`` above 1 means cleaning merged distinct raw names."""
    raw_name_counts = (
        _read_institution_names(spark, data_dir)
        .groupBy("table_name", "university_name")
        .count()
    )
    return (
        raw_name_counts.groupBy(
            "table_name",
            clean_institution_name(F.col("university_name")).alias("clean_name"),
        )
        .agg(F.sum("count").alias("n"), F.count("*").alias("n_spellings"))
        .filter("n > 1")
    )


def repair_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore leading zeros lost when legal-entity codes were read as numbers, and flag codes that remain invalid."""
    return with_code(read_table(spark, data_dir, "institutions")).selectExpr(
        "university_id",
        "length(string(university_edrpou)) AS n_chars",
        "code",
        "coalesce(code RLIKE '^[0-9]{8}$', false) AS is_valid",
    )


def registry_near_duplicates(
    spark: SparkSession, data_dir: str, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Find pairs of registrations whose names are within ``max_distance`` edits and could cause false matches."""
    linkage = self_link(_read_registrations(spark, data_dir), "name", max_distance)
    return (
        linkage.links()
        .filter("distance > 0 OR id_x < id_y")
        .selectExpr(
            "least(id_x, id_y) AS left_id",
            "greatest(id_x, id_y) AS right_id",
            "distance",
            "code_x = code_y AS same_code",
        )
    )


def institution_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve re-registrations and branches into entities using connected components over shared codes and names."""
    # Codes and names are nodes; each registration is an edge from its code to its name. Prefixes prevent ID collisions.
    code_node = "'code ' || code"
    name_node = "'name ' || name"
    registrations = _read_registrations(spark, data_dir).selectExpr(
        "id",
        "code",
        f"coalesce({code_node}, {name_node}, 'id ' || id) AS node",
        f"{name_node} AS other",
    )
    components = connected_components(
        registrations.selectExpr("node", "coalesce(other, node)")
    )
    members = materialize(
        lookup_join(registrations.drop("other"), components, "node").drop("node")
    )
    entities = members.groupBy("component").agg(
        F.min("id").alias("entity_id"),
        F.count("*").alias("n_members"),
        F.count_distinct("code").alias("n_codes"),
    )
    resolved = lookup_join(members, entities, "component")
    return resolved.selectExpr(
        "id AS university_id", "entity_id", "n_members", "n_codes"
    )
