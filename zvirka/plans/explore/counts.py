"""Exploratory views of record counts and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.numbers import sum_money
from zvirka.operators.profile import uniqueness
from zvirka.plans.construction import is_housing_permit
from zvirka.plans.mobility import home_region, with_relative_frequency
from zvirka.plans.payroll import clean_ledger, salaries
from zvirka.plans.procurement import filter_public_institutions, with_code
from zvirka.sources.tables import read_table


def housing_permit_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count housing permits across all builders."""
    return (
        read_table(spark, data_dir, "permits")
        .filter(is_housing_permit())
        .agg(F.count("*").alias("n"))
    )


def housing_permits_per_builder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count housing permits per builder code, including codes missing from the registry."""
    housing_permits = read_table(spark, data_dir, "permits").filter(is_housing_permit())
    return housing_permits.groupBy("edrpou").agg(F.count("*").alias("dabi_n"))


def results_per_home_and_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exam results by home region and school type."""
    return (
        read_table(spark, data_dir, "exams")
        .groupBy(home_region(), "schooltype")
        .agg(F.count("*").alias("n"))
    )


def school_shares_per_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school type's share of a home region's exam results, as an integer percentage."""
    return with_relative_frequency(results_per_home_and_school(spark, data_dir))


def salary_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all salary payments, ignoring missing amounts."""
    return salaries(read_table(spark, data_dir, "expenses")).agg(
        sum_money(F.col("amount")).alias("total")
    )


def payroll_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cleaned names on the payroll."""
    return (
        clean_ledger(salaries(read_table(spark, data_dir, "expenses")))
        .select("name")
        .distinct()
    )


def public_code_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the normalized code is unique among public institutions, making it a safe join key for permits."""
    return uniqueness(
        with_code(
            filter_public_institutions(read_table(spark, data_dir, "institutions"))
        ).select("code")
    )
