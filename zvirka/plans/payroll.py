"""Find the people who both draw a salary from a political organisation and donate to it, and total both amounts.

The only join key between the two ledgers is a manually entered name. Both are aggregated by cleaned name before
matching, which prevents double counting of payments and join fan-out on frequent names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.numbers import sum_money, percentage
from zvirka.functions.text import clean_person_name, has_text, latin_runs
from zvirka.operators.columns import union_tables
from zvirka.operators.components import connected_components
from zvirka.operators.linkage import Linkage, fuzzy_link
from zvirka.operators.name_forms import match_name_variants
from zvirka.operators.near_pairs import find_fuzzy_pairs
from zvirka.operators.skew import lookup_join
from zvirka.scratch import materialize
from zvirka.sources.sinks import write_tables
from zvirka.sources.tables import read_table, read_tables

# The ``purpose`` value that identifies a salary payment.
SALARY = "Заробітна плата"

MAX_DISTANCE = 2
# Sketches of 2**16 entries estimate a count with a standard error of 0.4%.
THETA_BITS = 16


def salaries(expenses: DataFrame) -> DataFrame:
    """Return the payments whose purpose exactly matches ``SALARY``."""
    return expenses.filter(F.col("purpose") == SALARY)


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Clean the ledger's ``name`` column."""
    return ledger.withColumn("name", clean_person_name(F.col("name")))


def read_ledgers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the salary payments and donations."""
    expenses, donations = read_tables(spark, data_dir, "expenses", "donations")
    return salaries(expenses), donations


def link_ledgers(paid: DataFrame, donated: DataFrame) -> Linkage:
    """Link ``salary_name`` to ``donor_name``. The ``census`` includes each name's ``received`` and ``given`` totals."""
    return _fuzzy_link_ledgers(
        paid, donated, _build_name_stats(_union_ledgers(paid, donated))
    )


def _fuzzy_link_ledgers(
    paid: DataFrame, donated: DataFrame, name_stats: DataFrame
) -> Linkage:
    left = clean_ledger(paid).selectExpr("name AS salary_name", "amount AS received")
    right = clean_ledger(donated).selectExpr("name AS donor_name", "amount AS given")
    return fuzzy_link(
        left, right, "salary_name", "donor_name", MAX_DISTANCE, name_stats
    )


def _union_ledgers(paid: DataFrame, donated: DataFrame) -> DataFrame:
    """Union both ledgers into the name statistics schema, keeping the raw names."""
    return paid.selectExpr(
        "name", "1 AS n_left", "0 AS n_right", "amount AS received"
    ).unionByName(
        donated.selectExpr("name", "0 AS n_left", "1 AS n_right", "amount AS given"),
        allowMissingColumns=True,
    )


def _aggregate_by_name(entries: DataFrame) -> DataFrame:
    count_columns = (F.sum(name).alias(name) for name in ("n_left", "n_right"))
    return materialize(
        entries.groupBy("name").agg(*count_columns, *_amount_total_columns())
    )


def _build_name_stats(entries: DataFrame) -> DataFrame:
    return _aggregate_by_name(clean_ledger(entries))


def _amount_total_columns() -> list[Column]:
    return [sum_money(F.col(name)).alias(name) for name in ("received", "given")]


def shared_names(linkage: Linkage) -> DataFrame:
    """Return each salary ``name`` with a null-safe exact (``has_exact``) or fuzzy (``has_near``) donor match."""
    exact_matches = linkage.census.filter("n_left > 0 AND n_right > 0").selectExpr(
        "name", "true AS is_exact"
    )
    fuzzy_matches = linkage.pairs.filter("distance > 0").selectExpr(
        "salary_name", "false"
    )
    match_flags = F.expr("any(is_exact) AS has_exact"), F.expr(
        "any(NOT is_exact) AS has_near"
    )
    return exact_matches.union(fuzzy_matches).groupBy("name").agg(*match_flags)


def spelling_pairs(linkage: Linkage) -> DataFrame:
    """Pair each salary name with every donor name within the edit distance threshold, or with null if unmatched."""
    unmatched = linkage.unmatched_left_names().select("salary_name")
    return linkage.pairs.select("salary_name", "donor_name", "distance").unionByName(
        unmatched, allowMissingColumns=True
    )


def overlap_totals(linkage: Linkage) -> DataFrame:
    """Return one row with the number of shared names and their salary and donation totals.

    ``given`` counts only donations whose name exactly matches a shared salary name. ``given_incl_variants`` also
    includes fuzzy matches.
    """
    match_flags = (
        linkage.pairs.filter("distance > 0")
        .selectExpr("stack(2, salary_name, true, donor_name, false) AS (name, paid)")
        .groupBy("name")
        .agg(F.expr("any(paid) AS near_donor"), F.expr("any(NOT paid) AS near_salary"))
    )
    is_shared = F.expr("n_left > 0 AND (n_right > 0 OR near_donor)")
    return linkage.census.join(match_flags, "name", "left").agg(
        F.count_if(is_shared).alias("n_shared"),
        sum_money(F.when(is_shared, F.col("received"))).alias("received"),
        sum_money(F.when(is_shared, F.col("given"))).alias("given"),
        sum_money(F.expr("if(n_left > 0 OR near_salary, given, NULL)")).alias(
            "given_incl_variants"
        ),
    )


def count_latin_tokens(sources: dict[str, DataFrame]) -> DataFrame:
    """Count (``n``) each run of Latin letters (``token``) per ``source``, given tables of raw names and counts."""
    names = union_tables(
        {source: df.toDF("name", "n") for source, df in sources.items()}, "source"
    ).filter("n > 0")
    tokens = names.select(
        "source", "n", F.explode(latin_runs(F.col("name"))).alias("token")
    )
    return tokens.groupBy("source", "token").agg(F.sum("n").alias("n"))


def build_overlap_tables(paid: DataFrame, donated: DataFrame) -> dict[str, DataFrame]:
    """Build ``overlap_totals`` and its audit tables: ``shared_names``, ``spelling_pairs`` and ``latin_runs``.

    The ledgers are scanned once. Only their distinct raw names are cleaned and searched for Latin letters.
    """
    raw_name_stats = _aggregate_by_name(_union_ledgers(paid, donated))
    linkage = _fuzzy_link_ledgers(paid, donated, _build_name_stats(raw_name_stats))
    counts_by_ledger = {
        "salaries": raw_name_stats.select("name", "n_left"),
        "donations": raw_name_stats.select("name", "n_right"),
    }
    return {
        "overlap_totals": overlap_totals(linkage),
        "shared_names": shared_names(linkage),
        "spelling_pairs": spelling_pairs(linkage),
        "latin_runs": count_latin_tokens(counts_by_ledger),
    }


def payroll_donor_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Total the salaries and donations of the people who appear in both ledgers.

    Writes ``overlap_totals``, ``shared_names``, ``spelling_pairs`` and ``latin_runs``.
    """
    return write_tables(build_overlap_tables(*read_ledgers(spark, data_dir)), out_dir)[
        "overlap_totals"
    ]


def salary_donor_spelling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each salary name with all donor names within the edit distance threshold, to detect typos."""
    return spelling_pairs(link_ledgers(*read_ledgers(spark, data_dir)))


def shared_ledger_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the salary names that also occur among the donors, flagging exact and fuzzy matches."""
    return shared_names(link_ledgers(*read_ledgers(spark, data_dir)))


def donations_by_salaried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the donations made under a cleaned name that is on the payroll."""
    paid, donated = map(clean_ledger, read_ledgers(spark, data_dir))
    return lookup_join(donated.drop("received_at"), paid, "name", "semi")


def payroll_donor_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each salaried donor's total salary, total donations including fuzzy matches, and percentage donated.

    A donation that matches multiple salary names counts towards each. ``payroll_donor_by_entity`` counts it once.
    """
    linkage = link_ledgers(*read_ledgers(spark, data_dir))
    name_stats = linkage.census.filter(has_text(F.col("name")))
    donation_totals = (
        linkage.pairs.join(
            name_stats.selectExpr("name AS donor_name", "given"), "donor_name"
        )
        .groupBy(F.col("salary_name").alias("name"))
        .agg(
            F.sum("n_right").alias("n_donations"),
            sum_money(F.col("given")).alias("given"),
        )
    )
    person_totals = name_stats.selectExpr(
        "name", "n_left AS n_payments", "received"
    ).join(donation_totals, "name")
    return person_totals.withColumn(
        "returned_perc", percentage(F.col("given"), F.col("received"))
    )


def donor_initials_linkage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link the donors left unmatched by edit distance to payroll names, matching on initials or reordered words.

    Each pair includes the donor's match and donation counts. Writes ``initials_review``, where donors with
    multiple matches are flagged ``is_ambiguous``.
    """
    linkage = link_ledgers(*read_ledgers(spark, data_dir))
    name_stats = linkage.census.filter(has_text(F.col("name")))
    donors = name_stats.filter("n_right > 0").selectExpr(
        "name AS donor_name", "n_right AS n_donations", "given"
    )
    unmatched = materialize(
        donors.join(
            linkage.pairs.filter(has_text(F.col("salary_name"))), "donor_name", "anti"
        )
    )
    payroll = name_stats.filter("n_left > 0").selectExpr("name AS salary_name")
    pairs = materialize(
        match_name_variants(unmatched, payroll, "donor_name", "salary_name")
    )
    donor_stats = (
        pairs.groupBy("donor_name")
        .agg(F.count("*").alias("n_partners"))
        .join(unmatched, "donor_name")
    )
    review = lookup_join(pairs, donor_stats, "donor_name").withColumn(
        "is_ambiguous", F.col("n_partners") > 1
    )
    return write_tables({"initials_review": review}, out_dir)["initials_review"].drop(
        "is_ambiguous"
    )


def _cluster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name statistics of both ledgers, with each name's connected ``component`` in the fuzzy match graph.

    Names without a fuzzy match are flagged ``is_alone``.
    """
    name_stats = _build_name_stats(
        _union_ledgers(*read_ledgers(spark, data_dir))
    ).filter(has_text(F.col("name")))
    names = name_stats.select("name")
    edges = find_fuzzy_pairs(
        names.toDF("a"),
        names.toDF("b"),
        "a",
        "b",
        MAX_DISTANCE,
        unequal_among=names,
        one_way=True,
    )
    components = connected_components(
        edges.selectExpr("unhex(md5(a))", "unhex(md5(b))")
    )
    clustered = name_stats.withColumn("node", F.unhex(F.md5("name"))).join(
        components, "node", "left"
    )
    cluster_columns = {
        "is_alone": F.col("component").isNull(),
        "component": F.coalesce("component", "node"),
    }
    return clustered.withColumns(cluster_columns).drop("node")


def person_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster payroll and donor names by transitive fuzzy matches, taking the most frequent spelling as canonical."""
    columns = (
        "name",
        "if(is_alone, NULL, component) AS component",
        "n_left + n_right AS n_rows",
    )
    names = materialize(_cluster_names(spark, data_dir).selectExpr(*columns))
    linked = names.filter("component IS NOT NULL")
    singletons = names.filter("component IS NULL")
    clusters = linked.groupBy("component").agg(
        F.min("name").alias("cluster_key"),
        F.count("*").alias("n_spellings"),
        F.expr("min(struct(-n_rows, name)).name AS canonical_name"),
    )
    clustered = lookup_join(linked.drop("n_rows"), clusters, "component").drop(
        "component"
    )
    return clustered.union(
        singletons.selectExpr(
            "name", "name AS cluster_key", "1L AS n_spellings", "name AS canonical_name"
        )
    )


def payroll_donor_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total salaries and donations per name cluster, for the clusters that appear in both ledgers."""
    clusters = (
        _cluster_names(spark, data_dir)
        .groupBy("component")
        .agg(
            F.min("name").alias("cluster_key"),
            F.count("*").alias("n_spellings"),
            *_amount_total_columns(),
            F.expr("max(n_left) > 0 AND max(n_right) > 0 AS in_both"),
        )
    )
    return clusters.filter("in_both").drop("component", "in_both")


def clean_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from each raw payee or donor name to its cleaned name, with row counts per ledger."""
    ledgers = {
        table: read_table(spark, data_dir, table).select("name")
        for table in ("expenses", "donations")
    }
    name_counts = (
        union_tables(ledgers, "ledger")
        .filter("name IS NOT NULL")
        .groupBy("name")
        .agg(
            *(
                F.count_if(F.col("ledger") == table).alias(f"n_{table}")
                for table in ledgers
            )
        )
    )
    return name_counts.select(
        "name",
        clean_person_name(F.col("name")).alias("clean_name"),
        "n_expenses",
        "n_donations",
    )


def foreign_script_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs of Latin letters in Cyrillic names, to identify which homoglyphs need normalising."""
    tenders = read_table(spark, data_dir, "tenders").selectExpr(
        "university_name AS name"
    )
    paid, donated = read_ledgers(spark, data_dir)
    sources = {"tenders": tenders, "donations": donated, "salaries": paid}
    return count_latin_tokens(
        {source: df.select("name", F.lit(1)) for source, df in sources.items()}
    )


def approx_ledger_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many cleaned names appear in both ledgers, in a single scan and without shuffling the names."""
    paid, donated = (
        clean_ledger(ledger).select("name") for ledger in read_ledgers(spark, data_dir)
    )
    # Theta sketches ignore nulls and empty strings, so no filter is needed.
    sketches = union_tables({"paid": paid, "donated": donated}, "ledger").selectExpr(
        f"theta_sketch_agg(if(ledger = 'paid', name, NULL), {THETA_BITS}) AS paid",
        f"theta_sketch_agg(if(ledger = 'donated', name, NULL), {THETA_BITS}) AS donated",
    )
    n_salary_names = F.theta_sketch_estimate("paid")
    n_donor_names = F.theta_sketch_estimate("donated")
    n_common_names = F.theta_sketch_estimate(F.theta_intersection("paid", "donated"))
    return sketches.select(
        n_salary_names,
        n_donor_names,
        F.least(n_common_names, n_salary_names, n_donor_names),
    ).toDF("salary_names", "donor_names", "common_names")
