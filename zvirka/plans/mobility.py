"""Measure how many school leavers move to another region to study.

Exam results provide the home region and admissions the region of study. The only join key is the nine subject scores,
compared with null-safe equality so that untaken subjects match. A link is accepted only if it is the taker's sole
match. Entrants' names are never read, and the output tables contain regional aggregates only.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.concurrency import run_concurrently
from zvirka.functions.logic import if_else
from zvirka.functions.numbers import round_half_even
from zvirka.functions.text import replace_first
from zvirka.operators.columns import union_tables
from zvirka.operators.skew import to_key_sizes, skew_join
from zvirka.operators.statistics import with_group_percentage
from zvirka.operators.unique_link import (
    collapse,
    merge_copies,
    possibly_ambiguous,
    unique_link,
    unique_link_counts,
)
from zvirka.plans.scores import (
    EXTRACT_COLUMNS,
    SUBJECTS,
    admission_score_columns,
    exam_score_columns,
    extract_score_columns,
    known,
    build_parse_report,
    read_score_tables,
)
from zvirka.scratch import materialize, materialize_all
from zvirka.sources.csv import read_text_columns
from zvirka.sources.sinks import write_tables
from zvirka.sources.tables import read_table

# The capital's region label in the exam results and in the admissions, respectively.
CAPITAL_IN_EXAMS = "м.Київ"
CAPITAL = "м. Київ"

LINK_STATUSES = ("unique", "ambiguous", "unmatched")


def home_region() -> Column:
    """Return a taker's ``home`` region, normalised to the spelling used in the admissions."""
    return replace_first(
        known(F.col("regname")), re.escape(CAPITAL_IN_EXAMS), CAPITAL
    ).alias("home")


def classify_mobility() -> Column:
    """Classify a linked taker as stayed or moved in ``feature``; null if ``home`` or the study ``region`` is null."""
    return if_else(F.col("home") == F.col("region"), "stayed", "moved").alias("feature")


def select_exam_results(exams: DataFrame) -> DataFrame:
    """Select ``outid``, ``regname`` and the ``SUBJECTS`` scores from the exam results."""
    return exams.select("outid", "regname", *exam_score_columns())


def deduplicate_exam_takers(exams: DataFrame) -> DataFrame:
    """Deduplicate ``select_exam_results`` by taker and add ``n_rows``. Assumes rows sharing an id are identical."""
    return merge_copies(select_exam_results(exams), id_column="outid")


def link_takers(exams: DataFrame, admissions: DataFrame, *columns: str) -> DataFrame:
    """Return each taker with their link ``status`` and the given ``columns`` of a matching admission."""
    return unique_link(
        deduplicate_exam_takers(exams),
        admissions.select(*columns, *admission_score_columns()),
        SUBJECTS,
    )


def count_taker_cohorts(takers: DataFrame, admissions: DataFrame) -> DataFrame:
    """Count takers (``n_ids``) per score pattern, ``regname`` and link ``status``, with the matched ``region``."""
    return unique_link_counts(
        takers,
        admissions.select("region", *admission_score_columns()),
        SUBJECTS,
        "outid",
    )


def count_takers_by_region(takers: DataFrame, admissions: DataFrame) -> DataFrame:
    """Count takers (``n``) per ``home``, link ``status`` and, for unique links, ``region`` of study."""
    counts = (
        count_taker_cohorts(takers, admissions)
        .groupBy(
            "regname", "status", F.expr("if(status = 'unique', region, NULL) AS region")
        )
        .agg(F.sum("n_ids").alias("n"))
    )
    return counts.select(home_region(), "status", "region", "n")


def build_mobility_table(counts: DataFrame) -> DataFrame:
    """Aggregate the unique links in ``count_takers_by_region`` into stayed and moved counts per home region."""
    unique_links = counts.filter("status = 'unique'")
    return with_relative_frequency(
        unique_links.groupBy("home", classify_mobility()).agg(F.sum("n").alias("n"))
    )


def with_relative_frequency(counts: DataFrame) -> DataFrame:
    """Add ``rel_freq``: ``n`` as an integer percentage of the total for its ``home``."""
    shares = with_group_percentage(counts, ["home"], "n", "rel_freq")
    return shares.withColumn("rel_freq", round_half_even(F.col("rel_freq")).cast("int"))


def _status_count_columns() -> list[Column]:
    return [
        F.expr(f"coalesce(sum(if(status = '{status}', n, 0)), 0) AS n_{status}")
        for status in LINK_STATUSES
    ]


def build_mobility_tables(
    exams: DataFrame, takers: DataFrame, admissions: DataFrame
) -> dict[str, DataFrame]:
    """Build ``regional_mobility`` and its data quality reports, ``link_report`` and ``score_report``."""
    tasks = {
        "counts": lambda: materialize(count_takers_by_region(takers, admissions)),
        "score_report": lambda: materialize(build_parse_report(exams, admissions)),
    }
    counts, score_report = run_concurrently(exams.sparkSession, tasks).values()
    return {
        "regional_mobility": build_mobility_table(counts),
        "link_report": counts.agg(*_status_count_columns()),
        "score_report": score_report,
    }


def find_ambiguous_takers(takers: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return the takers that would fan out to ``n`` > 1 rows in a left join to the admissions."""
    linked = unique_link(
        *possibly_ambiguous(
            takers, admissions.select(admission_score_columns()), SUBJECTS
        ),
        SUBJECTS,
    )
    ambiguous = linked.filter("status = 'ambiguous'")
    fan_out = F.expr("n_rows * greatest(n_matches, 1)")
    return ambiguous.select(
        "outid", known(F.col("regname")).alias("regname"), fan_out.alias("n")
    )


def regional_mobility(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report per home region how many uniquely linked exam takers stayed and how many moved to study.

    Writes ``regional_mobility``, ``link_report`` and ``score_report``.
    """
    exams, admissions = read_score_tables(spark, data_dir)
    return write_tables(
        build_mobility_tables(exams, deduplicate_exam_takers(exams), admissions),
        out_dir,
    )["regional_mobility"]


def mobility_from_extract(
    spark: SparkSession, data_dir: str, extract_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute mobility from the CSV output of ``exam_extract``. Writes the same tables as ``regional_mobility``."""
    extract = read_text_columns(spark, extract_dir, EXTRACT_COLUMNS)
    admissions = read_table(spark, data_dir, "admissions")
    extract = materialize(extract)
    takers = collapse(
        extract.select("outid", "regname", *extract_score_columns()), ["outid"]
    )
    return write_tables(build_mobility_tables(extract, takers, admissions), out_dir)[
        "regional_mobility"
    ]


def mobility_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of uniquely linked takers, with each flow's share of its home region."""
    exams, admissions = read_score_tables(spark, data_dir)
    unique_links = count_takers_by_region(
        deduplicate_exam_takers(exams), admissions
    ).filter("status = 'unique'")
    return with_group_percentage(
        unique_links.groupBy("home", "region").agg(F.sum("n").alias("n")),
        ["home"],
        "n",
        "share_perc",
    )


def link_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uniquely linked, ambiguous and unmatched takers per home region, to detect linkage bias."""
    exams, admissions = read_score_tables(spark, data_dir)
    counts = count_takers_by_region(deduplicate_exam_takers(exams), admissions)
    return counts.groupBy("home").agg(
        F.sum("n").alias("n_takers"), *_status_count_columns()
    )


def ambiguous_exam_takers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the exam takers who are duplicated or match multiple admissions, with their join fan-out."""
    exams, admissions = read_score_tables(spark, data_dir)
    return find_ambiguous_takers(deduplicate_exam_takers(exams), admissions)


def unique_exam_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the takers who match exactly one admission, with the number of such takers linked to that admission."""
    unique_links = link_takers(
        *read_score_tables(spark, data_dir), "entrant_row", "region"
    ).filter("status = 'unique'")
    unique_links = materialize(
        unique_links.select(
            "outid", "entrant_row", known(F.col("regname")).alias("regname"), "region"
        )
    )
    link_counts = materialize(
        unique_links.groupBy("entrant_row").agg(F.count("*").alias("n_claims"))
    )
    return skew_join(
        unique_links,
        link_counts,
        "entrant_row",
        sizes=to_key_sizes(link_counts, ["entrant_row"], "n_claims"),
    )


def composite_score_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each exam result to all admissions with the same nine scores.

    Rows with all-null scores stay unmatched here, to avoid a Cartesian product of absentees and scoreless entrants.
    """
    exams, admissions = read_score_tables(spark, data_dir)
    results, entrants = materialize_all(
        select_exam_results(exams),
        admissions.select("entrant_row", "region", *admission_score_columns()),
    )
    has_score = F.coalesce(*SUBJECTS).isNotNull()
    joined = skew_join(
        results.filter(has_score), entrants.filter(has_score), SUBJECTS, "left"
    )
    all_results = joined.unionByName(
        results.filter(~has_score), allowMissingColumns=True
    )
    return all_results.select("outid", "entrant_row", "regname", "region")


def _count_rows_per_side(exams: DataFrame, admissions: DataFrame) -> DataFrame:
    """Count each distinct row in two tables with the same columns, as ``n_exams`` and ``n_admissions``."""
    sides = {"exams": exams, "admissions": admissions}
    count_columns = [
        F.count_if(F.col("side") == side).alias(f"n_{side}") for side in sides
    ]
    return union_tables(sides, "side").groupBy(exams.columns).agg(*count_columns)


def score_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score patterns that would cause fan-out in a join of exams to admissions, without running the join."""
    exams, admissions = read_score_tables(spark, data_dir)
    pattern_counts = _count_rows_per_side(
        exams.select(exam_score_columns()), admissions.select(admission_score_columns())
    )
    return pattern_counts.withColumn(
        "n_pairs", F.expr("n_exams * n_admissions")
    ).filter("n_pairs > 1")


def region_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the region labels of both sources, to find spelling mismatches that would be misclassified as moves."""
    exams, admissions = read_score_tables(spark, data_dir)
    label_counts = _count_rows_per_side(
        exams.select(home_region()).toDF("label"),
        admissions.select("region").toDF("label"),
    )
    return label_counts.withColumn(
        "found_in",
        F.expr(
            "CASE WHEN n_admissions = 0 THEN 'exams' WHEN n_exams = 0 THEN 'admissions' ELSE 'both' END"
        ),
    )
