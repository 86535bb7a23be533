"""Run a generator of rows over each partition, for the steps whose state is a Python structure."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

BATCH_BYTES = 4 * 2**20
BATCH_ROWS = 10_000


def map_partition_rows(
    df: DataFrame, step: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Feed the rows of each partition to ``step`` as tuples. Rows travel both ways in bounded Arrow batches."""
    columns = StructType.fromDDL(schema).toNullable()
    arrow_schema = to_arrow_schema(columns)
    return df.mapInArrow(
        lambda batches: rows_to_batches(step(batches_to_rows(batches)), arrow_schema),
        columns,
    )


def batches_to_rows(
    batches: Iterable[pa.RecordBatch], step: int = 1_000
) -> Iterator[tuple]:
    """The rows of ``batches`` as tuples, converted ``step`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield from zip(
                *(values.to_pylist() for values in batch.slice(start, step).columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """The inverse of ``as_rows``. A batch is sent off once its strings amount to ``BATCH_BYTES``."""
    strings = [
        position
        for position, kind in enumerate(schema.types)
        if kind in (pa.binary(), pa.string())
    ]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(row[position] or "") for position in strings)
        if size >= BATCH_BYTES or len(held) >= BATCH_ROWS:
            yield pa.record_batch(list(map(list, zip(*held))), schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch(list(map(list, zip(*held))), schema=schema)
