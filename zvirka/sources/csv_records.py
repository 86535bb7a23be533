"""Parse each CSV file in parallel, even if it contains multiline fields or unclosed quotes.

Spark's reader assigns such a file to a single task, because a task starting mid-file cannot tell whether it is inside
quotes. This module splits the file into fixed byte ranges and reads them twice. The first pass computes each range's
final quote state for both possible initial states, and chaining the results gives each range's actual initial state.
The second pass joins lines into records. At most one record spans each boundary, and it is reassembled afterwards.
Each task processes its range in slices of whole lines, which are chained and reassembled in the same way as ranges.

A field's opening quote is closed by the next unescaped (not doubled) quote, provided a comma or line ending follows.
If anything else follows, or the file ends first, the quote is unclosed. Its record then ends on the line where the
quote opened, and the next line starts a new record. A stray quote thus corrupts one record, not the rest of the file.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zvirka.functions.logic import literal
from zvirka.operators.row_streams import BATCH_ROWS
from zvirka.scratch import materialize
from zvirka.session import with_settings
from zvirka.sources.csv import split_fields_sql
from zvirka.sources.dialect import DECODING_SETTINGS, DEFAULT_DIALECT, Dialect
from zvirka.sources.files import glob_paths, get_total_bytes
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# The input is split into one byte range per core, with the range size clamped to these bounds.
MIN_RANGE_BYTES = 2**20
MAX_RANGE_BYTES = 64 * 2**20
# A task keeps one slice of its range in memory at a time: the lines that start within this many bytes.
SLICE_BYTES = 4 * 2**20
MAX_RECORD_BYTES = 256 * 2**20

_TEXT = r'(?:[^"]|"")*'
_FIELD = rf'(?:"{_TEXT}"|[^,"][^,]*)?'
_LAST_OPEN = rf'(?:{_FIELD},)*"{_TEXT}\z'
# A line whose quotes are all doubled preserves the quote state. Other lines are classified by the next three patterns.
_NEUTRAL = rf"\A{_TEXT}\z"
_OPENS = rf"\A{_LAST_OPEN}"
_CLOSES = rf'\A{_TEXT}"(?:,|\r?\z)'
_CLOSES_AND_OPENS = rf'\A{_TEXT}",{_LAST_OPEN}'
_WELL_FORMED = rf"\A(?:{_FIELD},)*{_FIELD}\r?\z"

_FAULTS = ("broken", "garbled")
_ENDINGS = (
    "file string, start bigint, slice_no bigint, n_lines bigint, n_bytes bigint, closes boolean, "
    "ends_open array<boolean>"
)
_PIECES = "file string, line_no bigint, record string, begins boolean, ends boolean, broken boolean, garbled boolean"


def read_records(
    spark: SparkSession,
    path: str,
    range_bytes: int | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read the ``file``, 1-based ``line_no`` and ``fields`` of each record. Empty lines are skipped.

    ``path`` is a file, directory or glob pattern. All files share the same two scans but are parsed independently.
    Files are identified by as many trailing path components as are needed to make their names unique.

    A record with an unclosed quote or invalid bytes for the encoding has its raw text in ``record`` and a ``reason``
    instead of fields. The same applies to a record larger than ``max_record_bytes``, which yields one row per slice
    it spans. ``range_bytes`` has no other effect on the result. Reading fails if a file changes during the read, or
    if it uses non-splittable compression and is larger than one range.
    """
    if range_bytes is None:
        size = sum(get_total_bytes(spark, match) for match in glob_paths(spark, path))
        range_bytes = min(
            max(size // spark.sparkContext.defaultParallelism + 1, MIN_RANGE_BYTES),
            MAX_RANGE_BYTES,
        )
    lines_df = _lines_in_ranges(spark, path, range_bytes, dialect)
    parse = partial(
        _parse_records, max_record_bytes=max_record_bytes, encoding=dialect.encoding
    )
    end_states_df = lines_df.mapInArrow(
        partial(_scan_slice_end_states, slice_bytes=SLICE_BYTES), _ENDINGS
    )
    plan = spark.sparkContext.broadcast(_chain(end_states_df.collect()))
    fragments_df = lines_df.mapInArrow(
        partial(_join_lines, plan=plan, slice_bytes=SLICE_BYTES), _PIECES
    )
    fragments_df = materialize(
        parse(fragments_df.withColumn("n_bytes", F.octet_length("record"))), spark
    )
    df = fragments_df.filter("begins AND ends")
    if any(starts_in_quotes for *_, starts_in_quotes, _ in plan.value.values()):
        reassembled_df = _merge_record_fragments(
            fragments_df.filter("NOT (begins AND ends)"), max_record_bytes
        )
        df = df.union(materialize(parse(reassembled_df)))
    if dialect.separator != DEFAULT_DIALECT.separator:
        restore = dialect.swap_commas
        df = df.withColumns(
            {
                "fields": F.transform("fields", restore),
                "record": restore(F.col("record")),
            }
        )
    df = df.filter("fields IS NOT NULL OR reason IS NOT NULL")
    return df.select("file", "line_no", "fields", "reason", "record")


def _lines_in_ranges(
    spark: SparkSession, path: str, range_bytes: int, dialect: Dialect
) -> DataFrame:
    """Read each ``line`` as comma-separated text, with its ``file``, range ``start`` and ``garbled`` decoding flag.

    Spark recomputes the split size for each scan from the available cores, bounded by two settings. Making both
    settings equal gives every scan the same splits, even when executors are added or removed.
    """
    split_settings = {
        "spark.sql.files.openCostInBytes": str(range_bytes),
        "spark.sql.files.maxPartitionBytes": str(range_bytes),
    }
    raw_df = with_settings(spark, split_settings | DECODING_SETTINGS).read.text(
        path, lineSep="\n"
    )
    paths = {tuple(file.split("/")) for file in raw_df.inputFiles()}
    depth = next(
        depth
        for depth in count(1)
        if len({parts[-depth:] for parts in paths}) == len(paths)
    )
    file = F.substring_index("_metadata.file_path", "/", -depth)
    unsplittable_error = F.raise_error(
        f"{path} cannot be cut into ranges; unpack it first"
    )
    start = F.when(
        F.col("_metadata.file_block_length") <= range_bytes,
        F.col("_metadata.file_block_start"),
    )
    line, garbled = dialect.decode(F.col("value"))
    lines_df = raw_df.select(
        file, start.otherwise(unsplittable_error), dialect.swap_commas(line), garbled
    )
    return lines_df.toDF("file", "start", "line", "garbled")


def _chain(
    endings: list[tuple],
) -> dict[tuple[str, int, int], tuple[int, int, int, bool, bool]]:
    """Map each (file, start, slice) to its line count, byte count, first line number, and start and end quote state."""
    return {
        key: state
        for _, group in groupby(sorted(endings), itemgetter(0))
        for key, state in _resolve_slice_states(list(group))
    }


def _resolve_slice_states(endings: list[tuple]) -> Iterator[tuple[tuple, tuple]]:
    will_close = [False]
    for *_, closes, _ in reversed(endings):
        will_close.append(will_close[-1] if closes is None else closes)
    line_no, in_quotes = 1, False
    for (*slice_key, n_lines, n_bytes, _, ends_open), closed_later in zip(
        endings, reversed(will_close[:-1])
    ):
        ends_in_quotes = ends_open[in_quotes] and closed_later
        yield tuple(slice_key), (n_lines, n_bytes, line_no, in_quotes, ends_in_quotes)
        line_no = line_no + n_lines
        in_quotes = ends_in_quotes


def _merge_record_fragments(
    fragments_df: DataFrame, max_record_bytes: int
) -> DataFrame:
    """Reassemble the records within the size limit. The windows process only two numbers per slice and no text."""
    file_window = Window.partitionBy("file").orderBy("line_no")
    record_window = Window.partitionBy("file", "first_line")
    metadata_df = (
        fragments_df.select(
            "file", "line_no", "begins", F.octet_length("record").alias("size")
        )
        .withColumn(
            "first_line", F.expr("max(if(begins, line_no, NULL))").over(file_window)
        )
        .select(
            "file",
            "line_no",
            "first_line",
            (F.sum(F.col("size") + 1).over(record_window) - 1).alias("n_bytes"),
        )
    )
    record_sql = (
        r"array_join(sort_array(collect_list(struct(line_no, record))).record, '\n')"
    )
    return (
        fragments_df.join(metadata_df, ["file", "line_no"])
        .groupBy(
            "file",
            F.expr(
                f"if(n_bytes <= {max_record_bytes}, first_line, line_no) AS own_line"
            ),
            "n_bytes",
        )
        .agg(
            F.expr(f"{record_sql} AS record"),
            *(F.bool_or(error_flag).alias(error_flag) for error_flag in _FAULTS),
        )
        .selectExpr(
            "file",
            "own_line AS line_no",
            "record",
            "n_bytes",
            "true AS begins",
            "true AS ends",
            *_FAULTS,
        )
    )


def _parse_records(
    pieces: DataFrame, max_record_bytes: int, encoding: str
) -> DataFrame:
    """Split complete, valid records into ``fields``. Fragments and invalid records keep their raw text."""
    reason_sql = f"""
        CASE WHEN n_bytes > {max_record_bytes} THEN 'record of over {max_record_bytes} bytes'
             WHEN garbled THEN {literal(f"not {encoding}")}
             WHEN broken THEN 'unclosed quote' END AS reason"""
    return (
        pieces.selectExpr(
            "*",
            reason_sql,
            r"left(record, length(record) - int(endswith(record, '\r'))) AS bare",
        )
        .selectExpr("*", "begins AND ends AND reason IS NULL AS is_sound")
        .withColumn(
            "fields",
            F.expr(f"if(is_sound AND bare != '', {split_fields_sql('bare')}, NULL)"),
        )
        .withColumn("record", F.expr("if(is_sound, NULL, record)"))
        .select(
            "file", "line_no", "fields", "reason", "record", "begins", "ends", *_FAULTS
        )
    )


def _iter_ranges(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[tuple[str, int, Iterator[tuple]]]:
    """Yield the file, start offset and ``_iter_slices`` iterator of each range."""
    chunks = (chunk for batch in batches for chunk in _split_at_range_boundaries(batch))
    for range_key, group in groupby(
        chunks, lambda chunk: (chunk["file"][0].as_py(), chunk["start"][0].as_py())
    ):
        yield *range_key, _iter_slices(group, slice_bytes)


def _iter_slices(
    chunks: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[tuple[pa.Array, int, pa.Array]]:
    """Yield the lines, byte count and per-line decoding error flags of each slice in a range."""
    for _, group in groupby(
        _split_at_slice_boundaries(chunks, slice_bytes), itemgetter(0)
    ):
        batch = pa.concat_batches(
            [chunk.select(["line", "garbled"]) for _, chunk in group]
        )
        yield batch["line"], pc.sum(pc.binary_length(batch["line"])).as_py(), batch[
            "garbled"
        ]


def _split_at_slice_boundaries(
    chunks: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split chunks by slice. Boundaries depend only on the lines, so both passes agree regardless of batching."""
    offset = 0
    for chunk in chunks:
        sizes = np.array(pc.binary_length(chunk["line"]), np.int64) + 1
        slice_numbers, starts = np.unique(
            (offset + np.cumsum(sizes) - sizes) // slice_bytes, return_index=True
        )
        for slice_no, (start, end) in zip(
            slice_numbers, pairwise([*starts, len(sizes)])
        ):
            yield slice_no, chunk.slice(start, end - start)
        offset += sizes.sum()


def _split_at_range_boundaries(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = {
        end
        for name in ("file", "start")
        for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
    }
    return (
        batch.slice(start, end - start) for start, end in pairwise([0, *sorted(ends)])
    )


def _match_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.array(pc.match_substring_regex(texts, pattern), bool)


def _compute_quote_states(
    lines: pa.Array, closed_later: bool
) -> tuple[np.ndarray, bool | None]:
    """Compute whether each line ends inside quotes: row 0 assumes the first line starts outside, row 1 inside.

    Also return whether the lines would close a previously opened quote, or None if that depends on later lines.
    """
    affects_state = ~_match_regex(lines, _NEUTRAL)
    opens, closes, reopens = map(
        partial(_match_regex, lines.filter(affects_state)),
        (_OPENS, _CLOSES, _CLOSES_AND_OPENS),
    )
    will_close = np.append(closes, closed_later)[1:]
    from_outside = np.zeros_like(affects_state)
    from_inside = np.ones_like(affects_state)
    from_outside[affects_state], from_inside[affects_state] = (
        opens & will_close,
        reopens & will_close,
    )

    flip_parity = np.cumsum(from_outside & ~from_inside) % 2 == 1
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    in_quotes = (
        np.where(
            last_reset >= 0, (from_outside ^ flip_parity)[last_reset], [[False], [True]]
        )
        ^ flip_parity
    )
    return in_quotes, bool(closes[0]) if len(closes) else None


def _scan_slice_end_states(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for file, start, slices in _iter_ranges(batches, slice_bytes):
        for slice_no, (lines, n_bytes, _) in enumerate(slices):
            in_quotes, closes = _compute_quote_states(lines, closed_later=True)
            slice_key = {"file": [file], "start": [start], "slice_no": [slice_no]}
            end_state = {
                "closes": pa.array([closes], pa.bool_()),
                "ends_open": [in_quotes[:, -1].tolist()],
            }
            yield pa.record_batch(
                slice_key | {"n_lines": [len(lines)], "n_bytes": [n_bytes]} | end_state
            )


def _join_lines(
    batches: Iterable[pa.RecordBatch], plan: Broadcast, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for file, start, slices in _iter_ranges(batches, slice_bytes):
        file_changed_error = OSError(
            f"{file} changed between two readings of the range from byte {start}"
        )
        slice_states = (
            plan.value.get((file, start, slice_no), ()) for slice_no in count()
        )
        for (lines, n_bytes, garbled), state in zip(slices, slice_states):
            if state[:2] != (len(lines), n_bytes):
                raise file_changed_error
            for batch in _build_fragments(lines, garbled, *state[2:]).to_batches(
                BATCH_ROWS
            ):
                yield batch.add_column(0, "file", pa.repeat(file, batch.num_rows))
        if next(slice_states):
            raise file_changed_error


def _build_fragments(
    lines: pa.Array,
    garbled: pa.Array,
    line_no: int,
    starts_in_quotes: bool,
    ends_in_quotes: bool,
) -> pa.Table:
    in_quotes = _compute_quote_states(lines, ends_in_quotes)[0][int(starts_in_quotes)]
    offsets = np.append(0, 1 + np.flatnonzero(~in_quotes[:-1]))
    records = pc.binary_join(
        pa.ListArray.from_arrays(np.append(offsets, len(lines)), lines), "\n"
    )
    is_well_formed = _match_regex(records, _WELL_FORMED)
    if starts_in_quotes:
        is_well_formed[:1] = _match_regex(
            pc.binary_replace_slice(records[:1], 0, 0, '"'), _WELL_FORMED
        )
    begins = (offsets > 0) | (not starts_in_quotes)
    ends = (offsets < offsets[-1]) | (not ends_in_quotes)
    columns = {
        "line_no": line_no + offsets,
        "record": records,
        "begins": begins,
        "ends": ends,
    }
    error_flags = {
        "broken": ends & ~is_well_formed,
        "garbled": np.logical_or.reduceat(np.array(garbled, bool), offsets),
    }
    return pa.table(columns | error_flags)
