"""Link the takers and admissions that the exact score join leaves unmatched because one score is wrong or missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.operators.skew import to_key_sizes, skew_join
from zvirka.plans.scores import (
    SUBJECTS,
    admission_score_columns,
    exam_score_columns,
    read_score_tables,
)
from zvirka.scratch import materialize
from zvirka.sources.sinks import write_tables

# Fewer matching scores than this cannot reliably identify a person.
MIN_SHARED_SCORES = 3

_SEPARATOR = ";"


def near_score_linkage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link unmatched takers to unmatched admissions that differ in one subject, keeping only one-to-one matches.

    Writes ``rescued_links`` and ``rescue_report``, a summary of the unmatched takers. Entrants' names are never read.
    """
    unmatched = materialize(
        _find_unmatched_patterns(*read_score_tables(spark, data_dir))
    )
    candidates = materialize(_with_partner_counts(unmatched))
    links = materialize(
        candidates.filter("n_partners = 1 AND n_takers + n_admissions = 1")
        .withColumns(
            {
                "subject": F.lit(list(SUBJECTS))[F.col("place")],
                "scores": F.split("pattern", _SEPARATOR),
            }
        )
        .withColumns(
            {
                "gap": _wildcard_pattern(),
                "score": F.expr("double(nullif(scores[place], ''))"),
            }
        )
        .groupBy("gap", "subject")
        .agg(
            F.max("outid").alias("outid"),
            F.max("entrant_row").alias("entrant_row"),
            F.expr("max(if(n_takers = 1, score, NULL)) AS exam_score"),
            F.expr("max(if(n_admissions = 1, score, NULL)) AS admission_score"),
            F.expr("sum(n_takers) = 1 AND sum(n_admissions) = 1 AS is_pair"),
        )
        .filter("is_pair")
        .select("outid", "entrant_row", "subject", "exam_score", "admission_score")
    )
    count_deltas = (
        links.selectExpr("1L AS n_rescued", "-1L AS n_ambiguous", "0L AS n_unmatched")
        .union(candidates.selectExpr("0", "n_takers", "-n_takers"))
        .union(unmatched.selectExpr("0", "0", "n_takers"))
    )
    report = count_deltas.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_deltas.columns)
    )
    return write_tables({"rescued_links": links, "rescue_report": report}, out_dir)[
        "rescued_links"
    ]


def _serialize_scores(scores: list[Column]) -> Column:
    """Encode the scores losslessly as a string key. An array of doubles is copied and normalised at every step."""
    score_strings = (F.coalesce(score.cast("string"), F.lit("")) for score in scores)
    return F.concat_ws(_SEPARATOR, *score_strings).alias("pattern")


def _wildcard_pattern() -> Column:
    """Build the pattern of ``scores`` with a wildcard at index ``place``."""
    return F.concat_ws(
        _SEPARATOR,
        *(F.expr(f"if(place = {i}, '?', scores[{i}])") for i in range(len(SUBJECTS))),
    )


def _find_unmatched_patterns(exams: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return each ``pattern`` found on only one side, with its ``n_takers`` or ``n_admissions`` and one of its ids."""
    takers = exams.select("outid", _serialize_scores(exam_score_columns())).distinct()
    entrants = admissions.select(
        "entrant_row", _serialize_scores(admission_score_columns())
    )
    combined = takers.withColumn("is_taker", F.lit(True)).unionByName(
        entrants, allowMissingColumns=True
    )
    return (
        # This is a sort-based aggregation, so a leading hash key resolves nearly every comparison.
        combined.groupBy(F.hash("pattern").alias("lot"), "pattern")
        .agg(
            F.count("is_taker").alias("n_takers"),
            F.expr("count_if(is_taker IS NULL) AS n_admissions"),
            F.max("outid").alias("outid"),
            F.max("entrant_row").alias("entrant_row"),
        )
        .filter("n_takers = 0 OR n_admissions = 0")
        .drop("lot")
    )


def _with_partner_counts(unmatched: DataFrame) -> DataFrame:
    """Return the patterns with near matches on the other side, with ``n_partners`` and a differing index, ``place``.

    Near matches share a blocking key, ``gap``: the pattern with the differing subject masked. Matches are counted per
    key without generating pairs, so a frequent pattern costs no more than a rare one.
    """
    variants = (
        unmatched.withColumn("scores", F.split("pattern", _SEPARATOR))
        .selectExpr("*", "size(array_remove(scores, '')) AS n_scores")
        .selectExpr("*", f"explode(sequence(0, {len(SUBJECTS) - 1})) AS place")
        .filter(f"n_scores - int(scores[place] != '') >= {MIN_SHARED_SCORES}")
        .select(*unmatched.columns, "place", _wildcard_pattern().alias("gap"))
    )
    # Most blocking keys occur on one side only, so prefilter by hash. A collision only adds a false candidate.
    hash_stats = variants.groupBy(F.xxhash64("gap").alias("lot")).agg(
        F.expr("bool_or(n_takers > 0) AND bool_or(n_admissions > 0) AS on_both"),
        F.count("*").alias("n"),
    )
    shared_hashes = materialize(hash_stats.filter("on_both").drop("on_both"))
    hashed = variants.withColumn("lot", F.xxhash64("gap")).drop("gap")
    candidates = materialize(
        skew_join(
            hashed,
            shared_hashes.drop("n"),
            "lot",
            sizes=to_key_sizes(shared_hashes, ["lot"], "n"),
        ).drop("lot")
    )
    candidates = (
        candidates.withColumn("scores", F.split("pattern", _SEPARATOR))
        .withColumn("gap", _wildcard_pattern())
        .drop("scores")
    )
    shared_keys = materialize(
        candidates.groupBy("gap")
        .agg(
            F.sum("n_takers").alias("takers"),
            F.sum("n_admissions").alias("admissions"),
            F.count("*").alias("n"),
        )
        .filter("takers > 0 AND admissions > 0")
    )
    return (
        skew_join(
            candidates,
            shared_keys,
            "gap",
            sizes=to_key_sizes(shared_keys, ["gap"], "n"),
        )
        .groupBy(unmatched.columns)
        .agg(
            F.expr("sum(if(n_takers > 0, admissions, takers)) AS n_partners"),
            F.min("place").alias("place"),
        )
    )
