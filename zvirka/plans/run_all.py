"""Run all analyses into one output directory. A run can be interrupted at any point and resumed.

The ``results`` table lists the completed results. It is built from one manifest per result, written after the result
table, with a fingerprint of its input and output files. A restart skips a result only if that fingerprint still
matches, so changed inputs and partially written tables both trigger a rebuild.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka import __version__
from zvirka.concurrency import once, run_concurrently
from zvirka.plans import construction, mobility, payroll, procurement
from zvirka.scratch import materialize
from zvirka.sources.files import file_listing
from zvirka.sources.sinks import resolve_output_dir, read_committed, write_table
from zvirka.sources.tables import read_tables, table_path

log = logging.getLogger(__name__)

INPUTS = {
    "procurement_linkage": ("institutions", "tenders"),
    "unlinked_institutions": ("institutions", "tenders"),
    "procurement_chart_data": ("institutions", "tenders"),
    "construction_ranking": ("institutions", "tenders", "permits"),
    "payroll_donor_overlap": ("expenses", "donations"),
    "ambiguous_exam_takers": ("exams", "admissions"),
    "regional_mobility": ("exams", "admissions"),
}
MANIFEST_SCHEMA = "result_name string, n_rows bigint, fingerprint string"


def run_all_analyses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the seven analysis results, skipping those that are up to date, and return their names and row counts."""
    table_names = sorted({table for tables in INPUTS.values() for table in tables})
    inputs = dict(
        zip(table_names, read_tables(spark, data_dir, *table_names), strict=True)
    )
    folder = resolve_output_dir(spark, out_dir)
    paths = {table: table_path(data_dir, table) for table in table_names}
    listings = run_concurrently(
        spark,
        {table: partial(file_listing, spark, path) for table, path in paths.items()},
    )

    def compute_fingerprint(result: str) -> str:
        files = [listings[table] for table in INPUTS[result]], file_listing(
            spark, f"{folder}/{result}"
        )
        return hashlib.sha256(repr((__version__, files)).encode()).hexdigest()

    def read_manifests(results: list[str]) -> DataFrame:
        return read_committed(
            spark,
            [f"{folder}/receipts/{result}" for result in results],
            MANIFEST_SCHEMA,
        )

    def write_summary(results: list[str]) -> DataFrame:
        return write_table(
            read_manifests(results).drop("fingerprint").coalesce(1), f"{folder}/results"
        )

    def write_result(result: str, build: Callable[[], DataFrame]) -> None:
        result_df = write_table(build(), f"{folder}/{result}")
        manifest = result_df.agg(
            F.lit(result), F.count("*"), F.lit(compute_fingerprint(result))
        )
        write_table(
            manifest.toDF("result_name", "n_rows", "fingerprint"),
            f"{folder}/receipts/{result}",
        )

    up_to_date = [
        result
        for result, _, fingerprint in read_manifests(list(INPUTS)).collect()
        if fingerprint == compute_fingerprint(result)
    ]
    log.info("up to date: %s", ", ".join(up_to_date) or "nothing")
    write_summary(up_to_date)
    pending = {
        result: build
        for result, build in _get_result_builders(inputs).items()
        if result not in up_to_date
    }
    run_concurrently(
        spark,
        {
            result: partial(write_result, result, build)
            for result, build in pending.items()
        },
    )
    return write_summary(list(INPUTS))


def _get_result_builders(
    inputs: dict[str, DataFrame],
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each result. Shared intermediates are computed lazily and at most once."""
    columns = "university_short_name", *procurement.MEASURES, *construction.LINK_COLUMNS
    get_linkage = once(
        lambda: procurement.link_procurement(
            inputs["institutions"], inputs["tenders"], *columns
        )
    )
    get_links = once(lambda: materialize(procurement.build_link_table(get_linkage())))
    ledgers = payroll.salaries(inputs["expenses"]), inputs["donations"]
    permits = inputs["permits"]
    exams = inputs["exams"]
    admissions = inputs["admissions"]
    get_takers = once(lambda: mobility.deduplicate_exam_takers(exams))
    return {
        "procurement_linkage": get_links,
        "unlinked_institutions": lambda: procurement.count_unlinked_names(
            get_linkage()
        ),
        "procurement_chart_data": lambda: procurement.build_chart_table(get_links()),
        "construction_ranking": lambda: construction.build_ranking_tables(
            get_linkage(), permits
        )["construction_ranking"],
        "payroll_donor_overlap": lambda: payroll.overlap_totals(
            payroll.link_ledgers(*ledgers)
        ),
        "ambiguous_exam_takers": lambda: mobility.find_ambiguous_takers(
            get_takers(), admissions
        ),
        "regional_mobility": lambda: mobility.build_mobility_table(
            mobility.count_takers_by_region(get_takers(), admissions)
        ),
    }
