"""Load CSV exports as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.concurrency import run_concurrently
from zvirka.sources.batches import BatchTable
from zvirka.sources.csv import CsvExports, split_exports
from zvirka.sources.deliveries import CSV_LAYOUTS
from zvirka.sources.sinks import resolve_output_dir
from zvirka.sources.tables import to_ddl, read_stream
from zvirka.streaming.runner import FILES_PER_BATCH, drain

OUTPUT_SCHEMAS = {
    **{
        dataset: to_ddl({"file_id": "bigint", **layout.columns})
        for dataset, layout in CSV_LAYOUTS.items()
    },
    "quarantine": "file_id bigint, dataset string, record_no int, reason string, fields array<string>",
    "load_audit": "file_id bigint, dataset string, status string, n_accepted bigint, n_rejected bigint",
}


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append incoming exports to one table per dataset, plus a ``quarantine`` table and a per-file ``load_audit``.

    Returns cumulative counts per dataset: total and rejected files, and accepted and rejected records.
    """
    files_df = read_stream(spark, data_dir, "csv_files", files_per_batch)
    output_root = resolve_output_dir(spark, out_dir)
    tables = {
        name: BatchTable(spark, f"{output_root}/{name}", schema)
        for name, schema in OUTPUT_SCHEMAS.items()
    }

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        exports = CsvExports(lines_df, CSV_LAYOUTS)
        outputs = {dataset: exports.records(dataset) for dataset in CSV_LAYOUTS}
        outputs |= {"quarantine": exports.quarantine(), "load_audit": exports.audit()}
        run_concurrently(
            spark,
            {
                name: partial(table.write, batch_id, outputs[name])
                for name, table in tables.items()
            },
        )

    drain(split_exports(files_df, CSV_LAYOUTS), output_root, process_batch)
    return (
        tables["load_audit"]
        .read()
        .groupBy("dataset")
        .agg(
            F.count("*").alias("n_files"),
            F.expr("count_if(status != 'ok') AS n_rejected_files"),
            F.sum("n_accepted").alias("n_accepted"),
            F.sum("n_rejected").alias("n_rejected"),
        )
    )
