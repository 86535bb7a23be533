"""Stream-static joins against a table that may change between runs.

Each version of the table is indexed once. Batches always join to the version that the stored results are based on, so
a replayed batch sees the same rows as its first attempt. If the table has changed, a *revision* runs after the last
batch. It receives the inserted and deleted rows and updates the results incrementally. When a run completes, the
results are therefore the same as if the new version had been used from the start.

Batches and revisions share one sequence of *steps*, which are the batch IDs of the result tables. Each revision is
recorded in a write-ahead journal before it starts, and a run first completes any interrupted revision.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka import __version__
from zvirka.scratch import materialize, temporary_tables
from zvirka.sources.batches import BatchTable, KeyedTable
from zvirka.sources.files import (
    file_listing,
    has_success_marker,
    write_success_marker,
    glob_paths,
)
from zvirka.sources.tables import table_path
from zvirka.streaming.runner import drain

log = logging.getLogger(__name__)

# The step recorded for the initial version, which needs no revision.
_INITIAL_BATCH_ID = -1


class StaticIndex(Protocol):
    """A snapshot of a static table, indexed for a job's joins."""

    def rows(self) -> DataFrame:
        """Return the distinct indexed rows."""


class _IndexVersion(NamedTuple):
    step: int
    index_name: str


class StaticSide:
    """The static ``table`` of a stream-static join for the job in ``folder``.

    ``open_index`` returns the index at a given path, building it from the table if it does not exist. The path is
    derived from the table's file listing, so an unchanged table is not read or indexed again.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        folder: str,
        open_index: Callable[[str], StaticIndex],
    ):
        n_files, digest = file_listing(spark, table_path(data_dir, table))
        self.spark, self.folder = spark, folder
        self._current = f"{table}-{__version__}-{n_files}-{digest % 2**64:016x}"
        self._open_index = cache(open_index)

    def drain(
        self,
        stream: DataFrame,
        result_table: BatchTable | KeyedTable,
        process_batch: Callable[[StaticIndex, DataFrame, int], None],
        apply_changes: Callable[[DataFrame, int], None],
        history: BatchTable | None = None,
    ) -> None:
        """Call ``process_batch`` with each batch's index, rows and step, then ``apply_changes`` if the table changed.

        ``apply_changes`` receives the changed rows (``sign`` is 1 for inserts and -1 for deletes) and its step. Both
        callbacks must write their step to ``result_table`` last. Batches are saved to ``history`` if given.

        Raises ``FileNotFoundError`` if the journal or the index that the results are based on is missing, because the
        changes cannot be computed without them.
        """
        versions = self._journal()
        if not versions and result_table.last_batch() is not None:
            raise FileNotFoundError(
                f"{self.folder} has results but no journal of versions; start a new output folder"
            )
        versions = versions or [self._enter(_INITIAL_BATCH_ID)]
        self._finish_revision(versions, result_table, apply_changes)
        index = self._open(versions[-1].index_name)
        n_revisions = len(versions) - 1
        drain(
            stream,
            self.folder,
            lambda batch_df, batch_id: process_batch(
                index, batch_df, batch_id + n_revisions
            ),
            history,
        )
        if versions[-1].index_name != self._current:
            self._finish_revision(
                [*versions, self._enter(_next_batch_id(result_table))],
                result_table,
                apply_changes,
            )

    def _open(self, index_name: str) -> StaticIndex:
        path = f"{self.folder}/_indexes/{index_name}"
        if index_name != self._current and not has_success_marker(self.spark, path):
            raise FileNotFoundError(
                f"the results rest on {path}, which is gone; start a new output folder"
            )
        return self._open_index(f"{path}/index")

    def _journal(self) -> list[_IndexVersion]:
        markers = glob_paths(self.spark, f"{self.folder}/_versions/*/_SUCCESS")
        entries = (marker.split("/")[-2].split("=") for marker in markers)
        return sorted(
            _IndexVersion(int(step), index_name) for index_name, step in entries
        )

    def _enter(self, step: int) -> _IndexVersion:
        """Index the current version before recording it in the journal, as its files may be gone by a later run."""
        self._open(self._current)
        write_success_marker(self.spark, f"{self.folder}/_indexes/{self._current}")
        write_success_marker(
            self.spark, f"{self.folder}/_versions/{self._current}={step}"
        )
        return _IndexVersion(step, self._current)

    def _finish_revision(
        self,
        versions: list[_IndexVersion],
        result_table: BatchTable | KeyedTable,
        apply_changes: Callable,
    ) -> None:
        if versions[-1].step < _next_batch_id(result_table):
            return
        old_rows, new_rows = (
            self._open(version.index_name).rows() for version in versions[-2:]
        )
        signed_rows = old_rows.withColumn("sign", F.lit(-1)).union(
            new_rows.withColumn("sign", F.lit(1))
        )
        changes = (
            signed_rows.groupBy(old_rows.columns)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
        with temporary_tables(self.spark):
            apply_changes(materialize(changes), versions[-1].step)
        log.info("revised %s for %s", self.folder, versions[-1].index_name)


def _next_batch_id(result_table: BatchTable | KeyedTable) -> int:
    last_batch_id = result_table.last_batch()
    return 0 if last_batch_id is None else last_batch_id + 1
