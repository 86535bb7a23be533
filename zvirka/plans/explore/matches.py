"""Exploratory views that join two tables by exact or fuzzy (edit distance) matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.operators.joins import equi_join
from zvirka.operators.linkage import cascade_link, fuzzy_join, fuzzy_link
from zvirka.operators.skew import lookup_join, skew_join
from zvirka.plans import payroll
from zvirka.plans.mobility import link_takers
from zvirka.plans.procurement import (
    filter_public_institutions,
    with_clean_name,
    with_code,
)
from zvirka.plans.scores import read_score_tables
from zvirka.scratch import materialize
from zvirka.sources.tables import read_table


def _read_public_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = with_code(
        with_clean_name(
            filter_public_institutions(read_table(spark, data_dir, "institutions")),
            "registry",
        )
    )
    return registry.select("university_id", "registry_name", "code")


def _read_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_clean_name(read_table(spark, data_dir, "tenders"), "tender").select(
        "tender_row", "tender_name"
    )


def _read_ledgers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    salaries, donations = map(
        payroll.clean_ledger, payroll.read_ledgers(spark, data_dir)
    )
    return salaries.select("payment_id", "name", "amount"), donations.select(
        "donation_id", "name", "amount"
    )


def exact_links_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join public institutions to procurement rows on the cleaned name."""
    registry = _read_public_registry(spark, data_dir)
    buyers = _read_buyers(spark, data_dir)
    return skew_join(registry, buyers, {"registry_name": "tender_name"}, "left")


def institutions_with_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join public institutions to permits on the institution's normalized code."""
    permits = read_table(spark, data_dir, "permits").select(
        "edrpou", "permit_id", "type_of_construction"
    )
    return skew_join(
        _read_public_registry(spark, data_dir).drop("registry_name"),
        permits,
        {"code": "edrpou"},
        "left",
    )


def buyers_with_permit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procurement row with its buyer's permit count, joined via the registry, and both name spellings.

    The count is 0 for a registered buyer without permits and null for an unregistered one. The code join is null-safe.
    """

    def select_with_join_key(df: DataFrame, *columns: str) -> DataFrame:
        return with_clean_name(df, "clean").selectExpr(
            *columns, "clean_name", "clean_spelling AS university_name"
        )

    buyers = select_with_join_key(read_table(spark, data_dir, "tenders"), "tender_row")
    registry = select_with_join_key(
        with_code(read_table(spark, data_dir, "institutions")), "university_id", "code"
    )
    permit_counts = (
        read_table(spark, data_dir, "permits")
        .groupBy("edrpou")
        .agg(F.count("*").alias("n_permits"))
    )
    buyers_with_codes = materialize(
        skew_join(buyers, registry, "clean_name", "left").drop("clean_name")
    )
    joined = lookup_join(buyers_with_codes, permit_counts, {"code": "edrpou"}, "left")
    return joined.withColumn(
        "n_permits", F.expr("if(university_id IS NULL, NULL, coalesce(n_permits, 0))")
    )


def salaries_of_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi join salary payments to donations on the cleaned name, so repeat donations do not duplicate a payment."""
    return lookup_join(*_read_ledgers(spark, data_dir), "name", "semi")


def donations_from_outsiders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the donations whose cleaned name is not on the payroll."""
    salaries, donations = _read_ledgers(spark, data_dir)
    return lookup_join(donations, salaries, "name", "anti")


def names_in_both_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cleaned names that match exactly between the payroll and donations."""
    payroll_names, donor_names = (
        ledger.select("name").distinct() for ledger in _read_ledgers(spark, data_dir)
    )
    return equi_join(payroll_names, donor_names, "name", "semi")


def unregistered_builders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct builder codes on permits that match no institution in the registry."""
    registry_codes = (
        with_code(read_table(spark, data_dir, "institutions")).select("code").distinct()
    )
    builder_codes = read_table(spark, data_dir, "permits").select("edrpou").distinct()
    return equi_join(builder_codes, registry_codes, {"edrpou": "code"}, "anti")


def donations_near_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy join donations to payroll names within an edit distance of two."""
    salaries, donations = _read_ledgers(spark, data_dir)
    joined = fuzzy_join(donations, salaries.select("name").distinct(), "name")
    return joined.select("donation_id", "amount", "name_x", "name_y", "distance")


def near_missed_payroll_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payroll names that have a fuzzy, non-exact match to at least one donor name."""
    return (
        payroll.shared_ledger_names(spark, data_dir).filter("has_near").select("name")
    )


def donations_traced_to_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join donations to payroll names by exact match, falling back to fuzzy matches."""
    salaries, donations = _read_ledgers(spark, data_dir)
    linkage = cascade_link(
        donations,
        salaries.selectExpr("name AS salary_name").distinct(),
        "name",
        "salary_name",
    )
    return linkage.links("left").select(
        "donation_id", "name", "salary_name", "distance"
    )


def registry_buyer_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of public institution and procurement names that match exactly or fuzzily."""
    linkage = fuzzy_link(
        _read_public_registry(spark, data_dir),
        _read_buyers(spark, data_dir),
        "registry_name",
        "tender_name",
    )
    return linkage.pairs.select("registry_name", "tender_name", "distance")


def taker_link_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each exam taker's score-based link to admissions: unique, ambiguous or unmatched."""
    return link_takers(*read_score_tables(spark, data_dir)).select(
        "outid", "n_rows", "n_matches", "status"
    )
