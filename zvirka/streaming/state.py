"""Stateful streaming operators. State is kept in Spark's state store, where a batch accesses only its own keys."""

import json
from collections.abc import Iterable, Iterator
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from zvirka.functions.logic import column, quoted
from zvirka.operators.row_streams import map_partition_rows
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Keys that differ only in this many low bits share one state entry (a page), which amortizes the Python call overhead.
PAGE_BITS = 5
# Chunk size for the map-side combine, which reduces each chunk to one row per key before the shuffle.
COMBINE_BATCH_SIZE = 20_000
# Spark rejects an aggregation after ``track_max_by_key`` because rows could be late. Without a watermark, none are.
CHAINED_STATE_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

_JSON_ORDERABLE_TYPES = ("boolean", "byte", "short", "integer", "long", "string")


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the ``_batch_time`` column for ``is_new``. In a stream, the timestamp is fixed per batch, even on replay."""
    return stream.withColumn("_batch_time", F.current_timestamp())


def is_new() -> Column:
    """Return an aggregate expression that is true if the group first appeared in the current batch."""
    return F.expr("min(_batch_time) = max(_batch_time)")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. An aggregation combines them map-side.
    """
    distinct_rows = (
        with_batch_time(stream).groupBy(stream.columns).agg(is_new().alias("_is_new"))
    )
    return distinct_rows.where("_is_new").drop("_is_new")


def deduplicate_stream_with_arrow(stream: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_stream``, but allow a downstream aggregation. Arrow does the map-side combine."""
    return stream.mapInArrow(
        _deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates()


def track_max_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Track the maximum row for each integer ``key``, and emit its ``old`` and ``new`` values when it changes.

    Each batch emits one row per changed key, with a null ``old`` for a new key. The other columns must be integers,
    booleans or strings, and are compared in column order with nulls first. Smaller or duplicate rows have no effect,
    so the net result of all changes is independent of arrival order.
    """
    value_schema = stream.drop(key).schema
    if unsupported_columns := [
        field.name
        for field in value_schema
        if field.dataType.typeName() not in _JSON_ORDERABLE_TYPES
    ]:
        raise TypeError(f"cannot order by {', '.join(unsupported_columns)}")
    value_json = F.to_json(
        F.struct(*map(column, value_schema.names)), {"ignoreNullFields": "false"}
    )
    pages = map_partition_rows(
        stream.select(column(key), value_json),
        _combine_max_by_key,
        "page bigint, offers string",
    )
    changes = pages.groupBy("page").applyInPandasWithState(
        _update_page_state,
        "changes string",
        "held string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    change_schema = f"key: bigint, old: {value_schema.simpleString()}, new: {value_schema.simpleString()}"
    exploded_changes = changes.select(
        F.inline(F.from_json("changes", f"array<struct<{change_schema}>>"))
    )
    return exploded_changes.selectExpr(f"key AS {quoted(key)}", "old", "new")


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _is_greater(candidate: str, current: str | None) -> bool:
    def sort_key(row_json: str) -> list[tuple]:
        return [(value is not None, value) for value in json.loads(row_json).values()]

    return current is None or (
        candidate != current and sort_key(candidate) > sort_key(current)
    )


def _combine_max_by_key(rows: Iterator[tuple]) -> Iterator[tuple]:
    for chunk in batched(rows, COMBINE_BATCH_SIZE):
        pages = {}
        for key, candidate in chunk:
            page = pages.setdefault(None if key is None else key >> PAGE_BITS, {})
            if _is_greater(candidate, page.get(key)):
                page[key] = candidate
        yield from (
            (page_id, json.dumps(page, ensure_ascii=False))
            for page_id, page in pages.items()
        )


def _update_page_state(
    page: tuple, arrived: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = json.loads(state.get[0]) if state.exists else {}
    updates = {}
    for candidates in (
        json.loads(candidates) for rows in arrived for candidates in rows["offers"]
    ):
        updates |= {
            key: candidate
            for key, candidate in candidates.items()
            if _is_greater(candidate, updates.get(key) or previous.get(key))
        }
    if updates:
        state.update((json.dumps({**previous, **updates}, ensure_ascii=False),))
        changes = (
            f'{{"key":{key},"old":{previous.get(key, "null")},"new":{row}}}'
            for key, row in updates.items()
        )
        yield pd.DataFrame({"changes": [f"[{','.join(changes)}]"]})
