"""Run the four analyses directly on raw source files. Each also writes rejected records to ``quarantine``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.operators.linkage import Linkage
from zvirka.operators.unique_link import collapse
from zvirka.plans.construction import LINK_COLUMNS, build_ranking_tables
from zvirka.plans.mobility import select_exam_results, build_mobility_tables
from zvirka.plans.payroll import build_overlap_tables, salaries
from zvirka.plans.procurement import (
    MEASURES,
    link_procurement,
    build_link_table,
    get_unlinked_rows,
)
from zvirka.sources.csv import CsvExports, CsvLayout
from zvirka.sources.deliveries import CSV_LAYOUTS, read_exports, read_workbooks
from zvirka.sources.dialect import Dialect
from zvirka.sources.large_csv import load_large_csvs
from zvirka.sources.sinks import write_tables
from zvirka.sources.tables import ADMISSION_SCORES, EXAM_SCORES, SCHEMAS

MOBILITY_LAYOUTS = {
    "exams": CsvLayout(dict.fromkeys(("outid", "regname", *EXAM_SCORES), "string")),
    "admissions": CsvLayout(dict.fromkeys((*ADMISSION_SCORES, "region"), "string")),
}


def _link_exports(exports: CsvExports) -> Linkage:
    return link_procurement(
        exports.records("institutions").drop("file_id"),
        exports.records("tenders").drop("file_id"),
    )


def _load_files(
    spark: SparkSession,
    data_dir: str,
    given: Mapping[str, str | None],
    layouts: Mapping[str, CsvLayout],
    dialect: Mapping[str, str] | None,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Load the columns declared in ``layouts`` from the ``given`` CSV paths, defaulting to files in ``data_dir``."""
    paths = {name: path or f"{data_dir}/{name}.csv" for name, path in given.items()}
    inputs, reports = load_large_csvs(
        spark, paths, layouts, keep_others=False, dialect=Dialect(**(dialect or {}))
    )
    return {
        name: df.toDF(*map(str.lower, df.columns)) for name, df in inputs.items()
    }, reports


def _build_mobility_from_exports(
    exams: DataFrame, admissions: DataFrame
) -> dict[str, DataFrame]:
    # Deduplicate by ID: records that share one belong to the same exam taker, even if other fields differ.
    return build_mobility_tables(
        exams, collapse(select_exam_results(exams), ["outid"]), admissions
    )


def procurement_linkage_from_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link the exported institutions to the exported procurement totals.

    Writes ``procurement_links`` and ``unlinked_institutions``.
    """
    exports = read_exports(spark, data_dir, "institutions", "tenders")
    linkage = _link_exports(exports)
    tables = {
        "procurement_links": build_link_table(linkage).drop("match_kind"),
        "unlinked_institutions": get_unlinked_rows(linkage),
        "quarantine": exports.quarantine(),
    }
    return write_tables(tables, out_dir)["procurement_links"]


def construction_ranking_from_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank procurement links from CSV exports by housing permit count and write the ``construction_ranking`` tables."""
    exports = read_exports(spark, data_dir, "institutions", "tenders", "permits")
    tables = build_ranking_tables(_link_exports(exports), exports.records("permits"))
    written = write_tables({**tables, "quarantine": exports.quarantine()}, out_dir)
    return written["construction_ranking"].orderBy(F.desc("dabi_n"), "university_id")


def ranking_from_csv_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    institutions: str | None = None,
    tenders: str | None = None,
    permits: str | None = None,
    dialect: Mapping[str, str] | None = None,
) -> DataFrame:
    """Link procurement records and rank them by housing permit count, directly from three CSV files of any size.

    ``institutions``, ``tenders`` and ``permits`` override the default ``<data_dir>/<name>.csv`` paths. Nothing is
    written unless all three files have their required columns. Writes ``procurement_links``, the
    ``construction_ranking`` tables and ``misfits`` (values that failed numeric parsing). See ``load_csv_file`` for
    the ``dialect`` options.
    """
    paths = {"institutions": institutions, "tenders": tenders, "permits": permits}
    inputs, reports = _load_files(
        spark,
        data_dir,
        paths,
        {**CSV_LAYOUTS, "tenders": CsvLayout(SCHEMAS["tenders"])},
        dialect,
    )
    linkage = link_procurement(
        inputs["institutions"],
        inputs["tenders"],
        "university_short_name",
        *LINK_COLUMNS,
        *MEASURES,
    )
    tables = {
        "procurement_links": build_link_table(linkage),
        **build_ranking_tables(linkage, inputs["permits"]),
        **reports,
    }
    ranking = write_tables(tables, out_dir)["construction_ranking"]
    return ranking.orderBy(F.desc("dabi_n"), "university_id", "tender_row")


def payroll_donor_overlap_from_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the payroll-donor overlap from the workbooks and write the ``payroll_donor_overlap`` tables."""
    ledgers = read_workbooks(spark, data_dir)
    tables = build_overlap_tables(salaries(ledgers.expenses), ledgers.donations)
    return write_tables({**tables, "quarantine": ledgers.quarantine}, out_dir)[
        "overlap_totals"
    ]


def regional_mobility_from_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Analyze mobility from the exam and admission exports and write the ``regional_mobility`` tables."""
    exports = read_exports(spark, data_dir, "exams", "admissions")
    tables = _build_mobility_from_exports(
        exports.records("exams"), exports.records("admissions")
    )
    return write_tables({**tables, "quarantine": exports.quarantine()}, out_dir)[
        "regional_mobility"
    ]


def mobility_from_csv_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exams: str | None = None,
    admissions: str | None = None,
    dialect: Mapping[str, str] | None = None,
) -> DataFrame:
    """Analyze mobility directly from CSV files of any size and write the ``regional_mobility`` tables.

    ``exams`` and ``admissions`` each accept a file, directory or glob pattern, and default to ``exams.csv`` and
    ``admissions.csv`` in ``data_dir``. Only the exam taker ID, region and score columns are required, and nothing is
    written unless every file has them. ``quarantine`` stores the file and line but omits the raw record, so entrant
    names never reach the output. See ``load_csv_file`` for the ``dialect`` options.
    """
    inputs, reports = _load_files(
        spark,
        data_dir,
        {"exams": exams, "admissions": admissions},
        MOBILITY_LAYOUTS,
        dialect,
    )
    tables = _build_mobility_from_exports(inputs["exams"], inputs["admissions"])
    quarantine = reports["quarantine"].drop("fields", "record")
    return write_tables({**tables, "quarantine": quarantine}, out_dir)[
        "regional_mobility"
    ]
