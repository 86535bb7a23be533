"""Data quality audits that measure the impact of known violations of the analyses' simplifying assumptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.logic import any_column
from zvirka.functions.numbers import sum_money
from zvirka.functions.text import clean_institution_name, pad_left
from zvirka.operators.columns import map_columns, union_tables
from zvirka.operators.linkage import cascade_link
from zvirka.operators.unique_link import merge_copies
from zvirka.plans.construction import is_housing_permit
from zvirka.plans.mobility import (
    deduplicate_exam_takers,
    home_region,
    classify_mobility,
    count_taker_cohorts,
)
from zvirka.plans.payroll import SALARY, read_ledgers
from zvirka.plans.procurement import with_code
from zvirka.plans.scores import SUBJECTS, read_score_tables
from zvirka.scratch import materialize, materialize_all
from zvirka.sources.tables import read_table, read_tables

# Latin and Cyrillic homoglyphs mistyped in codes, and the digits they map to.
DIGIT_LOOKALIKES = ("OoОоIlІіЗз", "0000111133")


def permit_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count permits by builder code ``defect``, and how many would match the registry after normalizing the code.

    The construction ranking joins on raw permit codes, so it misses every permit with a malformed code.
    """
    institutions, permits = read_tables(spark, data_dir, "institutions", "permits")
    code = F.col("edrpou")
    stripped_code = F.regexp_replace(code, r"(?U)\s", "")
    defect = (
        F.when(code.isNull() | (stripped_code == ""), "missing")
        .when(stripped_code.rlike("[^0-9]"), "letters")
        .when(stripped_code != code, "spaces")
        .when(F.length(code) != 8, "length")
        .otherwise("none")
    )
    code_counts = (
        permits.groupBy(code)
        .agg(
            F.count("*").alias("n"), F.count_if(is_housing_permit()).alias("n_housing")
        )
        .withColumns(
            {
                "defect": defect,
                "code": pad_left(F.translate(stripped_code, *DIGIT_LOOKALIKES), 8, "0"),
            }
        )
    )
    registry_codes = with_code(institutions).select(
        pad_left(F.col("code"), 8, "0").alias("code"), F.lit(True).alias("is_known")
    )
    return (
        code_counts.join(registry_codes.distinct(), "code", "left")
        .groupBy("defect")
        .agg(
            F.sum("n").alias("n_permits"),
            F.expr("sum(if(is_known, n, 0)) AS n_linkable"),
            F.expr("sum(if(is_known, n_housing, 0)) AS n_linkable_housing"),
        )
    )


def salary_purpose_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments for each purpose that mentions salary after cleaning, and flag the one the overlap counts."""
    purposes = (
        read_table(spark, data_dir, "expenses")
        .groupBy("purpose")
        .agg(
            F.count("*").alias("n_payments"), sum_money(F.col("amount")).alias("amount")
        )
    )
    variants = purposes.filter(
        clean_institution_name(F.col("purpose")).contains(SALARY.lower())
    )
    return variants.withColumn("is_counted", F.col("purpose") == SALARY)


def repeated_delivery_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate payment rows per ledger and measure how much they inflate the overlap analysis totals."""
    salaries, donations = read_ledgers(spark, data_dir)

    def summarize_duplicates(ledger: DataFrame) -> DataFrame:
        return merge_copies(ledger.drop("received_at")).agg(
            F.count("*").alias("n_payments"),
            F.expr("coalesce(sum(n_rows - 1), 0) AS n_repeats"),
            sum_money(F.col("amount")).alias("amount"),
            sum_money(F.expr("amount * (n_rows - 1)")).alias("excess"),
        )

    return union_tables(
        {
            "salaries": summarize_duplicates(salaries),
            "donations": summarize_duplicates(donations),
        },
        "ledger",
    )


def region_label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections for study region labels that match no home region.

    Everyone admitted under such a label is classified as having moved. Suggestions are the home regions that match
    exactly or fuzzily after cleaning.
    """
    exams, admissions = read_score_tables(spark, data_dir)
    home_regions = (
        exams.select("regname").distinct().select(home_region()).dropna().distinct()
    )
    labels = (
        admissions.dropna(subset=["region"])
        .groupBy("region")
        .agg(F.count("*").alias("n_admissions"))
    )
    unmatched_labels, home_regions = materialize_all(
        labels.join(home_regions.toDF("region"), "region", "anti").withColumn(
            "label", _region_stem(F.col("region"))
        ),
        home_regions.withColumn("home_label", _region_stem(F.col("home"))),
    )
    links = cascade_link(unmatched_labels, home_regions, "label", "home_label").links()
    return links.select("region", "n_admissions", "home", "distance")


def _region_stem(label: Column) -> Column:
    """Clean a region label and strip the full or abbreviated words for city and province."""
    return F.regexp_replace(
        clean_institution_name(label), "^(м|місто) +| +(обл|область)$", ""
    )


def failed_subject_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare link and move counts when a failed subject is treated as a score of 0 versus as not taken.

    Admission lists omit failed subjects, so under the first ``reading``, which the mobility study uses, exam takers
    who failed a subject are rarely linked. Only those takers are counted here.
    """
    exams, admissions = read_score_tables(spark, data_dir)
    failed = materialize(
        deduplicate_exam_takers(exams).filter(
            any_column(SUBJECTS, lambda score: score == 0)
        )
    )
    scenarios = {
        "zero": failed,
        "untaken": map_columns(
            failed, SUBJECTS, lambda score: F.nullif(score, F.lit(0))
        ),
    }
    cohorts = count_taker_cohorts(
        union_tables(scenarios, "reading"), admissions
    ).select("*", home_region())
    return (
        cohorts.select("*", classify_mobility())
        .groupBy("reading")
        .agg(
            F.sum("n_ids").alias("n_takers"),
            F.expr("sum(if(status = 'unique', n_ids, 0)) AS n_unique"),
            F.expr(
                "sum(if(status = 'unique' AND feature = 'moved', n_ids, 0)) AS n_moved"
            ),
        )
    )
