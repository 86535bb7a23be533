"""Quality checks for the procurement linkage: coverage by stage, unmatched records and links for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.distance import osa_distance
from zvirka.functions.text import (
    clean_institution_name,
    clean_person_name,
    common_prefix_length,
    fold_lookalikes,
    strip_punctuation,
)
from zvirka.operators.linkage import count_names_by_stage
from zvirka.operators.sampling import sample_links
from zvirka.operators.similar_names import find_most_similar
from zvirka.operators.statistics import sum_per_case
from zvirka.plans.procurement import (
    filter_public_institutions,
    read_linkage,
    read_name_linkage,
)
from zvirka.sources.tables import read_table, read_tables

CLEANING_STAGES = {
    "raw": lambda name: name,
    "folded": fold_lookalikes,
    "cleaned": strip_punctuation,
}
CLEANERS = {"person": clean_person_name, "institution": clean_institution_name}
# Maximum edit distance each rule allows between cleaned names. Identical raw names are assigned a distance of -1.
RULE_MAX_DISTANCES = {
    "raw": -1,
    "cleaned": 0,
    "within_1": 1,
    "within_2": 2,
    "within_3": 3,
}


def _load_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    institutions, tenders = read_tables(spark, data_dir, "institutions", "tenders")
    return count_names_by_stage(
        filter_public_institutions(institutions),
        tenders,
        "university_name",
        CLEANING_STAGES,
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the institutions and tender names that remain unmatched after each cleaning stage."""
    return sum_per_case(
        _load_stage_counts(spark, data_dir),
        "stage",
        CLEANING_STAGES,
        lambda stage: {
            "n_institutions": f"if(stage = {stage}, n_left, 0)",
            "unmatched_institutions": f"if(stage = {stage} AND n_right = 0, n_left, 0)",
            "unmatched_tender_names": f"if(stage = {stage} AND n_left = 0, 1, 0)",
        },
    )


def unmatched_tender_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tender names that match no public institution at each cleaning stage."""
    return (
        _load_stage_counts(spark, data_dir)
        .filter("n_left = 0")
        .selectExpr("stage", "name AS university_name")
    )


def fuzzy_threshold_sweep(
    spark: SparkSession, data_dir: str, max_distance: int = 3
) -> DataFrame:
    """Report coverage and ambiguity for each edit distance threshold from 0 to ``max_distance``."""
    linkage = read_name_linkage(spark, data_dir, max_distance)
    thresholds = range(max_distance + 1)
    registry_names = linkage.census.filter("n_left > 0").selectExpr(
        "name AS registry_name", "n_left"
    )
    match_counts = (
        linkage.pairs.unionByName(registry_names, allowMissingColumns=True)
        .groupBy("registry_name", "n_left")
        .agg(
            *(
                F.expr(
                    f"sum(if(distance <= {threshold}, n_right, 0)) AS within_{threshold}"
                )
                for threshold in thresholds
            )
        )
    )
    return sum_per_case(
        match_counts,
        "max_distance",
        thresholds,
        lambda threshold: {
            "n_links": f"n_left * within_{threshold}",
            "n_linked": f"if(within_{threshold} > 0, n_left, 0)",
            "n_ambiguous": f"if(within_{threshold} > 1, n_left, 0)",
            "n_unlinked": f"if(within_{threshold} = 0, n_left, 0)",
        },
    )


def fuzzy_rescue_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name pairs linked only by fuzzy matching, with counts of links and competing fuzzy matches."""
    fuzzy_pairs = read_name_linkage(spark, data_dir).pairs.filter("distance > 0")
    return fuzzy_pairs.selectExpr(
        "registry_name",
        "tender_name",
        "distance",
        "n_left * n_right AS n_links",
        "count(*) OVER (PARTITION BY registry_name) - 1 AS n_rivals",
    )


def reused_tender_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tender rows linked to multiple institutions and the spend overcounted as a result."""
    linkage = read_linkage(spark, data_dir, "all_money")
    institution_counts = linkage.pairs.groupBy("tender_name").agg(
        F.sum("n_left").alias("n_institutions"),
        F.expr("sum(if(distance = 0, n_left, 0)) AS n_exact"),
    )
    return linkage.join_right(
        institution_counts.filter("n_institutions > 1")
    ).selectExpr(
        "tender_row",
        "n_institutions",
        "n_exact",
        "all_money * (n_institutions - 1) AS excess_money",
    )


def character_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the substitutions in linked names that differ by one character, to help extend the homoglyph map."""
    pairs = read_name_linkage(spark, data_dir, max_distance=1).pairs
    return (
        pairs.filter("distance = 1 AND length(registry_name) = length(tender_name)")
        .withColumn(
            "place",
            common_prefix_length(F.col("registry_name"), F.col("tender_name")) + 1,
        )
        .filter("substr(registry_name, place + 1) = substr(tender_name, place + 1)")
        .selectExpr(
            "substr(registry_name, place, 1) AS registry_char",
            "substr(tender_name, place, 1) AS tender_char",
        )
        .groupBy("registry_char", "tender_char")
        .agg(F.count("*").alias("n_pairs"))
    )


def link_review_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of ``size`` links per edit distance, with raw names, for manual review."""
    linkage = read_linkage(spark, data_dir, "registry_spelling", "tender_spelling")
    return sample_links(linkage, "university_id", "tender_row", size, seed).selectExpr(
        "university_id",
        "tender_row",
        "registry_spelling AS registry_name",
        "tender_spelling AS tender_name",
        "distance",
    )


def approx_name_suggestions(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.6
) -> DataFrame:
    """Suggest a similar unmatched tender name for each unmatched institution, e.g. an abbreviated or reordered one."""
    linkage = read_name_linkage(spark, data_dir)
    unmatched_names = linkage.unmatched_left_names().select("registry_name")
    return find_most_similar(
        unmatched_names,
        linkage.unmatched_right_names().select("tender_name"),
        min_similarity,
    )


def linkage_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of raw, cleaned and fuzzy name matching against the labeled pairs.

    Pairs reviewed more than once are labeled by majority vote; ties are excluded.
    """
    name_cols = ["left_name", "right_name"]
    reviews = (
        read_table(spark, data_dir, "reviewed_pairs")
        .dropna(subset=name_cols)
        .filter("same_entity IN (0, 1)")
    )
    pairs = (
        reviews.groupBy("kind", *name_cols)
        .agg(F.expr("sum(2 * same_entity - 1) AS margin"))
        .filter("margin != 0")
    )
    cleaned_names = (
        F.coalesce(
            *(
                F.when(F.col("kind") == kind, clean(F.col(name)))
                for kind, clean in CLEANERS.items()
            )
        )
        for name in name_cols
    )
    distance = F.when(F.expr("left_name = right_name"), -1).otherwise(
        osa_distance(*cleaned_names, max(RULE_MAX_DISTANCES.values()))
    )
    scored_pairs = pairs.select(
        "kind", distance.alias("edits"), F.expr("margin > 0 AS same")
    )
    counts = scored_pairs.groupBy(scored_pairs.columns).count()

    values_sql = ", ".join(
        f"('{kind}', '{rule}', {threshold})"
        for kind in CLEANERS
        for rule, threshold in RULE_MAX_DISTANCES.items()
    )
    rules = spark.sql(f"VALUES {values_sql}").toDF("kind", "rule", "most")
    outcomes = {
        "true_pos": (True, True),
        "false_pos": (True, False),
        "false_neg": (False, True),
        "true_neg": (False, False),
    }
    confusion_counts = (
        F.expr(
            f"sum(if(coalesce(edits <= most, false) = {predicted} AND same = {actual}, count, 0)) AS {name}"
        )
        for name, (predicted, actual) in outcomes.items()
    )
    return (
        rules.join(counts, "kind", "left")
        .groupBy("kind", "rule")
        .agg(*confusion_counts)
        .withColumn("precision", F.expr("try_divide(true_pos, true_pos + false_pos)"))
        .withColumn("recall", F.expr("try_divide(true_pos, true_pos + false_neg)"))
    )
