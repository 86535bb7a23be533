"""Views that project, filter and reshape the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.numbers import is_present, parse_score
from zvirka.operators.columns import (
    find_matching_columns,
    map_columns,
    sentinel_to_null,
    union_tables,
)
from zvirka.operators.sampling import sample_exact
from zvirka.plans.construction import mentions_housing
from zvirka.plans.payroll import read_ledgers
from zvirka.plans.procurement import filter_public_institutions
from zvirka.plans.scores import SCORE_SUFFIX, NOT_TAKEN_MARKER
from zvirka.sources.tables import ADMISSION_SCORES, read_table


def registry_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID, name and location columns of each institution."""
    return read_table(spark, data_dir, "institutions").select(
        "university_id",
        "university_name",
        "university_short_name",
        "region_name",
        "university_address",
    )


def nameless_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions without the entrant name column, which no analysis needs."""
    return read_table(spark, data_dir, "admissions").drop("name")


def exam_score_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the exam result ID and all columns matching the score suffix."""
    exams = read_table(spark, data_dir, "exams")
    return exams.select("outid", *find_matching_columns(exams, SCORE_SUFFIX))


def tenders_in_plain_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tenders with descriptive column names."""
    column_mapping = {
        "university_name": "buyer",
        "doporog_money_perc": "below_threshold_perc",
        "all_money": "total_spend",
    }
    return read_table(spark, data_dir, "tenders").withColumnsRenamed(column_mapping)


def tenders_with_risky_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tenders with the below-threshold spend added as ``risky_money``."""
    risky_money = F.col("all_money") * F.col("doporog_money_perc") / 100
    return read_table(spark, data_dir, "tenders").withColumn("risky_money", risky_money)


def numeric_admission_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all admission scores as numbers, preserving the column names."""
    scores = read_table(spark, data_dir, "admissions").select(
        "entrant_row", *ADMISSION_SCORES
    )
    return map_columns(scores, ADMISSION_SCORES, parse_score)


def exams_with_real_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exam results with the not-taken sentinel replaced by null."""
    return sentinel_to_null(read_table(spark, data_dir, "exams"), NOT_TAKEN_MARKER)


def public_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public institutions covered by the procurement analysis."""
    return filter_public_institutions(read_table(spark, data_dir, "institutions"))


def risky_buyers(
    spark: SparkSession, data_dir: str, min_share: float = 50
) -> DataFrame:
    """Return tender rows with at least ``min_share`` percent of their spend below the threshold."""
    share = F.col("doporog_money_perc")
    return read_table(spark, data_dir, "tenders").filter(
        is_present(share) & (share >= min_share)
    )


def tenders_without_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tender rows whose below-threshold share is missing."""
    return read_table(spark, data_dir, "tenders").filter(
        ~is_present(F.col("doporog_money_perc"))
    )


def permits_of_known_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return permits with a non-null construction type."""
    return (
        read_table(spark, data_dir, "permits")
        .drop("received_at")
        .dropna(subset=["type_of_construction"])
    )


def permits_mentioning_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return permits that contain the housing keyword in either text column."""
    return (
        read_table(spark, data_dir, "permits")
        .drop("received_at")
        .filter(mentions_housing())
    )


def largest_buyers_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort tenders by spend descending, with null and NaN last and ties broken by ``tender_row``."""
    spend = F.nanvl("all_money", F.lit(None))
    return read_table(spark, data_dir, "tenders").orderBy(
        spend.desc_nulls_last(), "tender_row"
    )


def donations_to_audit(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of exactly ``size`` donations."""
    return sample_exact(
        read_table(spark, data_dir, "donations").drop("received_at"), size, seed
    )


def money_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union salaries and donations, keeping duplicates."""
    salaries, donations = (
        ledger.select("name", "amount", "paid_on")
        for ledger in read_ledgers(spark, data_dir)
    )
    return union_tables({"salary": salaries, "donation": donations}, "kind")
