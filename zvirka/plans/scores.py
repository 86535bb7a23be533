"""Normalise exam and admission scores to a common schema and check whether they can serve as a join key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.numbers import parse_score
from zvirka.operators.columns import (
    cells,
    list_columns,
    find_matching_columns,
    map_columns,
    union_tables,
)
from zvirka.operators.profile import approx_quartiles
from zvirka.operators.sampling import sample_exact
from zvirka.scratch import materialize
from zvirka.sources.sinks import resolve_output_dir, write_csv, write_tables
from zvirka.sources.tables import ADMISSION_SCORES, read_table, read_tables

# Sentinel used in the exam results for a subject not taken or an unknown region.
NOT_TAKEN_MARKER = "null"
# Identifies the score columns in the exam results.
SCORE_SUFFIX = "ball100"
# Admissions have one score for Spanish, German and French. If several were taken, the first in this order is used.
MINOR_LANGUAGES = ("spaball100", "deuball100", "fraball100")

# The nine subjects in a score pattern, in ``ADMISSION_SCORES`` order. The last is the minor language.
SUBJECTS = ("ukr", "math", "bio", "hist", "eng", "geo", "chem", "phys", "inoz")
EXTRACT_COLUMNS = (
    "outid",
    "regname",
    *(subject + SCORE_SUFFIX for subject in SUBJECTS),
)

# Bucket width used to truncate scores at each granularity; 0 disables bucketing.
SCORE_BUCKET_WIDTHS = {"exact": 0, "whole": 1, "tens": 10}


def exam_score_columns() -> list[Column]:
    """Return numeric exam score columns for ``SUBJECTS``, null where not taken or unparsable."""
    main_scores = [
        parse_score(F.col(subject + SCORE_SUFFIX)).alias(subject)
        for subject in SUBJECTS[:-1]
    ]
    return [
        *main_scores,
        F.coalesce(*(parse_score(F.col(name)) for name in MINOR_LANGUAGES)).alias(
            SUBJECTS[-1]
        ),
    ]


def extract_score_columns() -> list[Column]:
    """Return the equivalent of ``exam_score_columns`` for the extract, where minor languages are already merged."""
    return [
        parse_score(F.col(subject + SCORE_SUFFIX)).alias(subject)
        for subject in SUBJECTS
    ]


def admission_score_columns() -> list[Column]:
    """Return numeric admission score columns for ``SUBJECTS``, null where not taken or unparsable."""
    return [
        parse_score(F.col(name)).alias(subject)
        for name, subject in zip(ADMISSION_SCORES, SUBJECTS, strict=True)
    ]


def known(column: Column) -> Column:
    """Replace the ``NOT_TAKEN_MARKER`` sentinel with null in an exam results column."""
    return F.nullif(column, F.lit(NOT_TAKEN_MARKER))


def minor_language_score() -> Column:
    """Coalesce the ``MINOR_LANGUAGES`` columns into a single unparsed score."""
    return F.coalesce(*(known(F.col(name)) for name in MINOR_LANGUAGES)).alias(
        SUBJECTS[-1] + SCORE_SUFFIX
    )


def build_exam_extract(exams: DataFrame) -> DataFrame:
    """Project the exam results to ``EXTRACT_COLUMNS``, keeping the raw string values."""
    return exams.select(*EXTRACT_COLUMNS[:-1], minor_language_score())


def read_score_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the exams and admissions tables."""
    return read_tables(spark, data_dir, "exams", "admissions")


def _select_score_columns(
    exams: DataFrame, admissions: DataFrame
) -> dict[str, DataFrame]:
    exam_scores = exams.select(find_matching_columns(exams, SCORE_SUFFIX))
    return {"exams": exam_scores, "admissions": admissions.select(*ADMISSION_SCORES)}


def build_parse_report(exams: DataFrame, admissions: DataFrame) -> DataFrame:
    """Count numeric, missing and unparsable values per score column, and report the most frequent unparsable value."""
    score_tables = _select_score_columns(exams, admissions)
    # Score columns have low cardinality, so aggregate first to avoid parsing every row.
    value_counts = (
        cells(score_tables)
        .groupBy("table_name", "column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    parse_status = (
        F.when(known(F.col("value")).isNull(), "untaken")
        .when(parse_score(F.col("value")).isNull(), "unparsable")
        .otherwise("numbers")
    )
    report = (
        value_counts.withColumn("kind", parse_status)
        .groupBy("table_name", "column_name")
        .agg(
            *(
                F.expr(f"sum(if(kind = '{kind}', n, 0)) AS n_{kind}")
                for kind in ("numbers", "untaken", "unparsable")
            ),
            F.expr(
                "min(if(kind = 'unparsable', struct(-n, value), NULL)).value AS commonest_bad"
            ),
        )
    )
    return (
        list_columns(score_tables)
        .join(report, ["table_name", "column_name"], "left")
        .fillna(0)
    )


def score_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparsable scores, which would silently be matched as a subject not taken."""
    return build_parse_report(*read_score_tables(spark, data_dir))


def normalise_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalise exam and admission scores to one numeric schema, and report parse failures in ``score_report``."""
    exams, admissions = read_score_tables(spark, data_dir)
    write_tables({"score_report": build_parse_report(exams, admissions)}, out_dir)
    tables = {
        "exams": exams.select("outid", known(F.col("regname")), *exam_score_columns()),
        "admissions": admissions.select(
            F.col("entrant_row").cast("string"), "region", *admission_score_columns()
        ),
    }
    aligned = {
        table: df.toDF("record_id", "region_label", *SUBJECTS)
        for table, df in tables.items()
    }
    return union_tables(aligned, "table_name")


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every score column, to check that exams and admissions use the same scale."""

    def compute_quartiles(df: DataFrame) -> DataFrame:
        return approx_quartiles(map_columns(df, df.columns, parse_score))

    score_tables = _select_score_columns(*read_score_tables(spark, data_dir))
    return union_tables(
        {table: compute_quartiles(df) for table, df in score_tables.items()},
        "table_name",
    )


def score_pattern_anonymity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exam takers uniquely identified by their scores, and measure how bucketing improves k-anonymity."""
    takers = (
        read_table(spark, data_dir, "exams")
        .select("outid", *exam_score_columns())
        .distinct()
    )
    stack_args = ", ".join(
        f"'{granularity}', {width}"
        for granularity, width in SCORE_BUCKET_WIDTHS.items()
    )
    pattern_counts = (
        takers.selectExpr(
            *SUBJECTS,
            f"stack({len(SCORE_BUCKET_WIDTHS)}, {stack_args}) AS (grain, step)",
        )
        .selectExpr(
            "grain",
            *(
                f"{name} - if(step = 0, 0, {name} % step) AS {name}"
                for name in SUBJECTS
            ),
        )
        .groupBy("grain", *SUBJECTS)
        .agg(F.count("*").alias("crowd"))
    )
    n_subjects = " + ".join(f"int({name} IS NOT NULL)" for name in SUBJECTS)
    return pattern_counts.groupBy("grain", F.expr(n_subjects).alias("n_subjects")).agg(
        F.sum("crowd").alias("n_takers"),
        F.expr("count_if(crowd = 1) AS n_alone"),
        F.expr("sum(if(crowd < 5, crowd, 0)) AS n_under_five"),
    )


def exam_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` exam results with a merged minor-language score and write them to ``exam_extract`` as CSV."""
    projected = build_exam_extract(read_table(spark, data_dir, "exams"))
    extract = materialize(sample_exact(projected, size, seed, identity=["outid"]))
    write_csv(extract, f"{resolve_output_dir(spark, out_dir)}/exam_extract")
    return extract
