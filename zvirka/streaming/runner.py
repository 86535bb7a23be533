"""Shared micro-batch runner for the streaming jobs.

A job processes all new input files in batches and then returns. Rerunning it with the same output folder resumes from
its checkpoint. After an interruption, Spark replays the unfinished batch with the same batch ID, and the output
tables skip batches they have already committed, which gives exactly-once results.
No watermarks are used, because a report may arrive months late and must still be counted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zvirka.scratch import materialize, temporary_tables
from zvirka.sources.batches import BatchTable

log = logging.getLogger(__name__)

FILES_PER_BATCH = 1_000


def drain(
    stream: DataFrame,
    folder: str,
    process: Callable[[DataFrame, int], None],
    history: BatchTable | None = None,
) -> None:
    """Call ``process`` with the rows and ID of each available batch, saving the batch to ``history`` if given."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    batch_handler = partial(
        land_and_process, stream.sparkSession, folder, process, history
    )
    writer.foreachBatch(batch_handler).trigger(
        availableNow=True
    ).start().awaitTermination()


def get_history_table(stream: DataFrame, folder: str) -> BatchTable:
    """Return the table in which the job in ``folder`` can retain its batches for reprocessing."""
    return BatchTable(
        stream.sparkSession, f"{folder}/_history", stream.schema.toNullable().toDDL()
    )


def land_and_process(
    spark: SparkSession,
    folder: str,
    process: Callable,
    history: BatchTable | None,
    batch: DataFrame,
    number: int,
) -> None:
    """Materialize a batch in ``history``, or in a temporary table if there is none, and pass it to ``process``.

    A materialized batch can be read repeatedly and from the caller's session, where adaptive query execution is enabled.
    A replayed batch is still evaluated, so it updates the streaming state even when the output tables skip it.
    Intermediate tables are dropped after each batch, so scratch space does not grow with the number of batches.
    """
    if history and history.holds(number):
        batch.write.format("noop").mode("overwrite").save()
    with temporary_tables(spark):
        process(
            history.write(number, batch) if history else materialize(batch, spark),
            number,
        )
    log.info("finished batch %d of %s", number, folder)
