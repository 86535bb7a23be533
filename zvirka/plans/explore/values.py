"""Views that show the output of a single cleaning or conversion step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions import numbers, text
from zvirka.functions.logic import if_else
from zvirka.operators.columns import map_columns
from zvirka.plans.construction import HOUSING_KEYWORD, PERMIT_TEXT_COLUMNS
from zvirka.plans.mobility import home_region, classify_mobility, unique_exam_links
from zvirka.plans.procurement import PRIVATE
from zvirka.plans.scores import minor_language_score
from zvirka.sources.tables import EXAM_SCORES, read_table


def _select_buyer_names(
    spark: SparkSession, data_dir: str, name_expr: Column
) -> DataFrame:
    return read_table(spark, data_dir, "tenders").select(
        "tender_row", name_expr.alias("university_name")
    )


def lowered_buyer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert buyer names to lowercase."""
    return _select_buyer_names(spark, data_dir, F.lower("university_name"))


def single_spaced_buyer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each run of whitespace in buyer names to a single space, so they print on one line."""
    return _select_buyer_names(
        spark, data_dir, F.regexp_replace("university_name", r"(?U)\s+", " ")
    )


def trimmed_buyer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace of any kind from buyer names."""
    return _select_buyer_names(
        spark, data_dir, text.trim_whitespace(F.col("university_name"))
    )


def folded_buyer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize case and homoglyphs in buyer names."""
    return _select_buyer_names(
        spark, data_dir, text.fold_lookalikes(F.col("university_name"))
    )


def unpunctuated_buyer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace punctuation in buyer names with spaces."""
    return _select_buyer_names(
        spark, data_dir, text.strip_punctuation(F.col("university_name"))
    )


def buyer_name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the character length of each buyer name, to help spot empty or overly long values."""
    return read_table(spark, data_dir, "tenders").select(
        "tender_row", F.length("university_name").alias("n_chars")
    )


def buyer_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each buyer name into one row per word."""
    words = F.explode(text.words(F.col("university_name")))
    return read_table(spark, data_dir, "tenders").select(
        "tender_row", words.alias("word")
    )


def cleaned_donor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each donation's raw donor name and the normalized name used for matching."""
    clean_name = text.clean_person_name(F.col("name")).alias("clean_name")
    return read_table(spark, data_dir, "donations").select(
        "donation_id", "name", clean_name
    )


def housing_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each permit text column contains the housing keyword; null text yields null."""
    match_flags = (
        F.col(name).rlike(HOUSING_KEYWORD).alias(f"in_{name}")
        for name in PERMIT_TEXT_COLUMNS
    )
    return read_table(spark, data_dir, "permits").select("permit_id", *match_flags)


def padded_permit_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each permit's EDRPOU code, both raw and left-padded with zeros to eight characters."""
    padded = text.pad_left(F.col("edrpou"), 8, "0").alias("padded")
    return read_table(spark, data_dir, "permits").select("permit_id", "edrpou", padded)


def registry_codes_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the registry's numeric EDRPOU codes to strings, without restoring leading zeros."""
    code = numbers.number_to_text(F.col("university_edrpou")).alias("code")
    return read_table(spark, data_dir, "institutions").select("university_id", code)


def permit_codes_as_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each permit's EDRPOU code and its parsed numeric value, which is null for malformed codes."""
    parsed_code = numbers.parse_double(F.col("edrpou")).alias("number")
    return read_table(spark, data_dir, "permits").select(
        "permit_id", "edrpou", parsed_code
    )


def institution_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify institutions as private or public by trimmed, lowercased financing type; null if it is blank."""
    financing = F.nullif(
        F.lower(text.trim_whitespace(F.col("university_financing_type_name"))),
        F.lit(""),
    )
    sector = if_else(financing == PRIVATE.lower(), "private", "public").alias("sector")
    return read_table(spark, data_dir, "institutions").select("university_id", sector)


def spend_in_millions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tender row's total and below-threshold spend in millions, unrounded."""
    return read_table(spark, data_dir, "tenders").selectExpr(
        "tender_row",
        "all_money / 1000000 AS total",
        "all_money / 1000000 * doporog_money_perc / 100 AS risky",
    )


def rounded_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each below-threshold share to zero and two decimal places, using half-even rounding."""
    share = F.col("doporog_money_perc")
    rounded = numbers.round_half_even(share).alias("whole"), numbers.round_half_even(
        share, 2
    ).alias("hundredths")
    return read_table(spark, data_dir, "tenders").select("tender_row", *rounded)


def home_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exam taker's home region, with the capital's name normalized to match admissions."""
    return read_table(spark, data_dir, "exams").select("outid", home_region())


def minor_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce each exam taker's Spanish, German and French scores into one column."""
    return read_table(spark, data_dir, "exams").select("outid", minor_language_score())


def numeric_exam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all eleven exam scores as numbers, accepting either decimal separator."""
    scores = read_table(spark, data_dir, "exams").select("outid", *EXAM_SCORES)
    return map_columns(scores, EXAM_SCORES, numbers.parse_score)


def linked_taker_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home region, admission region and mobility status of each uniquely linked exam taker."""
    return (
        unique_exam_links(spark, data_dir)
        .select("outid", home_region(), "region")
        .select("*", classify_mobility())
    )
