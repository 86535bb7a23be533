"""Persistent tables that are updated incrementally, one batch at a time.

Each batch is a plain Parquet partition directory ``batch=N`` and is committed once Spark writes its ``_SUCCESS``
marker. Committed batches are immutable, which makes writes atomic and idempotent: a partial write leaves the table
unchanged, and so does a batch that is replayed after a restart.

Tables with a key are also compacted: every ``MERGED`` batches are copied into one segment under ``_segments``, every
``MERGED`` segments into a larger one, and so on. Readers use the largest committed segments, so the number of
directories they open is logarithmic in the batch count, and incomplete compactions are ignored.

In a ``probed`` table, the segments are bucketed tables under ``_buckets``, and a batch that is too large to scan is
bucketed immediately.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zvirka.operators.buckets import (
    SCANNED_ROWS,
    BucketedTable,
    open_bucketed,
    find_matching_rows,
    store_bucketed,
)
from zvirka.operators.joins import equi_join
from zvirka.operators.lookup import LookupTable
from zvirka.sources.files import has_success_marker, glob_paths, replace_folder
from zvirka.sources.sinks import create_empty_df

MERGED = 8


@dataclass(frozen=True)
class BatchTable:
    """A table of numbered batches with the DDL ``schema``, compacted if it has a ``key``.

    ``condense`` is an optional compaction hook that drops rows superseded by later batches in the same segment.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    condense: Callable[[DataFrame], DataFrame] | None = None
    probed: bool = False

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return has_success_marker(self.spark, self._batch(batch_id))

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch ID, if any. Directories are listed only if ``before`` is omitted."""
        if before is not None:
            return next(
                (
                    batch_id
                    for batch_id in reversed(range(before))
                    if self.holds(batch_id)
                ),
                None,
            )
        markers = glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return max(
            (int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers),
            default=None,
        )

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as the given batch, unless it is already committed, and return the stored batch."""
        if not self.holds(batch_id):
            replace_folder(
                self.spark,
                self._batch(batch_id),
                df.to(StructType.fromDDL(self.schema)).write.parquet,
            )
        stored_df = self._read([], [batch_id])
        if self.probed and stored_df.count() > SCANNED_ROWS:
            self._store_segment(range(batch_id, batch_id + 1), stored_df)
        if self.key:
            self._compact(batch_id + 1)
        return stored_df.drop("batch")

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read all batches of an append-only table, optionally filtered to the keys in ``matching``."""
        return self.read_numbered(before, matching).drop("batch")

    def read_numbered(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the same rows as ``read``, including the ``batch`` column."""
        stop = (self.last_batch() or 0) + 1 if before is None else before
        segments, batch_ids = self._parts(range(stop))
        if matching is None or not (segments or batch_ids):
            return self._read(segments, batch_ids)
        if self.probed and segments:
            return find_matching_rows(
                [*map(self._open, segments)], matching, self._read([], batch_ids)
            )
        return LookupTable(matching.select(*self.key).distinct(), self.key).join(
            self._read(segments, batch_ids), "semi"
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch of a small table in which each batch is a full snapshot."""
        batch_id = self.last_batch(before)
        return self._read([], [] if batch_id is None else [batch_id]).drop("batch")

    def _compact(self, stop: int) -> None:
        segment_size = MERGED
        while stop % segment_size == 0:
            span = range(stop - segment_size, stop)
            df = self._read(*self._parts(span))
            self._store_segment(span, self.condense(df) if self.condense else df)
            segment_size *= MERGED

    def _store_segment(self, span: range, df: DataFrame) -> None:
        if self.probed:
            store_bucketed(df, self.key, self._segment(span))
        elif not has_success_marker(self.spark, self._segment(span)):
            replace_folder(
                self.spark, self._segment(span), df.hint("rebalance").write.parquet
            )

    def _parts(self, numbers: range) -> tuple[list[str], list[int]]:
        """Return the fewest segments, plus the uncompacted batch IDs, covering the committed batches in ``numbers``."""
        segments, batch_ids, start = [], [], numbers.start
        while start < numbers.stop:
            spans = [range(start, start + 1)]
            while (
                self.key
                and start % (next_size := len(spans[0]) * MERGED) == 0
                and start + next_size <= numbers.stop
            ):
                spans.insert(0, range(start, start + next_size))
            if span := next(
                (
                    span
                    for span in spans
                    if has_success_marker(self.spark, self._segment(span))
                ),
                None,
            ):
                segments.append(self._segment(span))
            elif self.holds(start):
                batch_ids.append(start)
            start += len(span) if span else 1
        return segments, batch_ids

    def _batch(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _segment(self, span: range) -> str:
        return f"{self.path}/_{'buckets' if self.probed else 'segments'}/{span[0]}-{span[-1]}"

    def _open(self, segment: str) -> BucketedTable:
        return open_bucketed(
            self.spark, segment, self.key, f"{self.schema}, batch bigint"
        )

    def _read(self, segments: list[str], batch_ids: list[int]) -> DataFrame:
        schema, dfs = f"{self.schema}, batch bigint", []
        if batch_ids:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            dfs.append(reader.parquet(*map(self._batch, batch_ids)))
        if self.probed:
            dfs += [self._open(segment).rows() for segment in segments]
        elif segments:
            dfs.append(self.spark.read.schema(schema).parquet(*segments))
        return (
            reduce(DataFrame.union, dfs) if dfs else create_empty_df(self.spark, schema)
        )


class KeyedTable:
    """A large merge-on-read table that supports inserts, updates and deletes by key.

    A merge stores only the changes: tombstones for the keys whose earlier rows it deletes, and the rows it inserts.
    Changes are resolved at read time, so callers that need only some keys should pass them in ``matching``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        self.key = list(key)
        self.changes = BatchTable(
            spark, path, f"{schema}, _withdrawal boolean", self.key, self._standing
        )

    def merge(
        self, batch_id: int, df: DataFrame, withdraw: DataFrame | None = None
    ) -> DataFrame:
        """Atomically delete the stored rows for the keys in ``withdraw`` and insert ``df``. Return inserted rows."""
        changes = df.withColumn("_withdrawal", F.lit(False))
        if withdraw is not None:
            tombstones_df = (
                withdraw.select(self.key)
                .distinct()
                .withColumn("_withdrawal", F.lit(True))
            )
            changes = changes.unionByName(tombstones_df, allowMissingColumns=True)
        return (
            self.changes.write(batch_id, changes)
            .filter("NOT _withdrawal")
            .drop("_withdrawal")
        )

    def last_batch(self) -> int | None:
        """Return the batch ID of the latest committed merge, if any."""
        return self.changes.last_batch()

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one before a batch, optionally filtered to the keys in ``matching``."""
        stop = (self.last_batch() or 0) + 1 if before is None else before
        return self._rows(self.changes.read_numbered(stop, matching), n_batches=stop)

    def added_after(self, batch_id: int) -> DataFrame:
        """Return the current rows that were inserted after ``batch_id``."""
        later_changes_df = self.changes.read_numbered().filter(
            F.col("batch") > batch_id
        )
        return self._rows(
            later_changes_df, n_batches=(self.last_batch() or 0) - batch_id
        )

    def _rows(self, changes: DataFrame, n_batches: int) -> DataFrame:
        """Resolve changes into rows. Tombstones only affect earlier batches, so a single batch needs no resolution."""
        resolved_df = self._standing(changes) if n_batches > 1 else changes
        return resolved_df.filter("NOT _withdrawal").drop("batch", "_withdrawal")

    def _standing(self, changes: DataFrame) -> DataFrame:
        """Drop the changes from batches before each key's latest tombstone."""
        tombstones_df = (
            changes.filter("_withdrawal")
            .groupBy(self.key)
            .agg(F.max("batch").alias("_withdrawn_in"))
        )
        joined_df = equi_join(changes, tombstones_df, self.key, "left")
        return joined_df.filter("batch >= coalesce(_withdrawn_in, 0)").drop(
            "_withdrawn_in"
        )
