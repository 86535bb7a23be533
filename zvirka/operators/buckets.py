"""Write-once tables for repeated batch joins whose cost scales with the batch size rather than the table size.

Each table is stored as bucketed Parquet, sorted by key hash, with a bucket count derived from its size. Every file has
a Bloom filter of its keys. A join first probes the filters of the relevant buckets with the batch's keys and opens only
the files with a hit, so keys rejected by the filters read no rows. The remaining keys are pushed down to the scan,
where Parquet's page index narrows each lookup to a few rows.

A small batch is broadcast. A large one is shuffled to match the buckets, without shuffling the stored table. Only
buckets skewed by a hot key, on either side, are too large for one task and fall back to a tiled skew join.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zvirka.functions.logic import column, literal
from zvirka.operators.columns import union_tables
from zvirka.operators.joins import equi_join
from zvirka.operators.lookup import LookupTable
from zvirka.operators.skew import skew_join
from zvirka.scratch import materialize, temporary_tables
from zvirka.session import with_settings
from zvirka.sources.files import (
    absolute_path,
    has_success_marker,
    write_success_marker,
    glob_paths,
    replace_folder,
)
from zvirka.sources.sinks import create_empty_df

BUCKET_ROWS = 2**18
# Tables with up to this many rows are faster to scan in full, so they get no Bloom filter.
SCANNED_ROWS = 2_000
# A table too small to fill a bucket per core still gets one per core, subject to this minimum bucket size.
MIN_BUCKET_ROWS = 2**13
# A bucket is treated as skewed when its stored and batch rows exceed this count.
CROWDED_ROWS = 2**22
PAGE_ROWS = 16
# Bloom filter bits per key. Each key sets five bits in one word, for a false positive rate below 1 in 200.
FILTER_BITS = 16
# Maximum number of batch keys to push down to the scans. Larger batches read each candidate file in full.
PUSHED_KEYS = 2**16
KEYS_PER_SCAN = 2**12

HASH = "_hash"
# Sort key of the stored rows: bucket slot, then hash. Each value falls within the page ranges of only one bucket.
PLACE = "_place"
_KEYS_PER_TEST = 128
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright({HASH}, {6 * bit}) & 63))" for bit in range(5)
)
_WORD = f"int(pmod(shiftright({HASH}, 30), n_words))"
_FILTERS = "file string, slot int, n_rows bigint, n_words int, words array<bigint>"
_SETTINGS = {
    "spark.sql.sources.bucketing.maxBuckets": str(2**30),
    # Equal keys have equal hashes, so co-partitioning by hash is sufficient for a join on both hash and key.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Longer IN lists would be pushed down to the page index only as a min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_KEYS_PER_TEST),
}


@dataclass(frozen=True)
class BucketedTable:
    """A table of ``n_rows`` rows stored in ``n_buckets`` buckets under ``folder``. ``schema`` is a DDL string."""

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    n_rows: int
    n_buckets: int

    def rows(self) -> DataFrame:
        """Read all rows."""
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/rows")

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in ``batch``, using null-safe equality."""
        return find_matching_rows([self], batch)

    def join(
        self,
        batch: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Inner join with ``batch``, apply ``transform`` and materialize the result. The key types must match."""
        return materialize(transform(_join([self], batch, "inner")), self.spark)


def store_bucketed(rows: DataFrame, key: Sequence[str], path: str) -> BucketedTable:
    """Write ``rows`` bucketed by ``key``. If ``path`` already holds a complete table, ``rows`` is not evaluated."""
    spark = rows.sparkSession
    if not has_success_marker(spark, path):
        with temporary_tables(spark):
            hashed_df = materialize(
                _with_key_hash(rows, key), _get_tuned_session(spark)
            )
            replace_folder(spark, path, lambda folder: _write_table(hashed_df, folder))
    return open_bucketed(spark, path, key, rows.schema.toNullable().toDDL())


def open_bucketed(
    spark: SparkSession, path: str, key: Sequence[str], schema: str | None = None
) -> BucketedTable:
    """Open a table written by ``store_bucketed``. Pass ``schema`` to skip schema inference."""
    (folder,) = glob_paths(spark, f"{path}/*-rows-*-buckets")
    n_rows, n_buckets = re.search(r"(\d+)-rows-(\d+)-buckets$", folder).groups()
    schema = (
        schema or spark.read.parquet(f"{folder}/rows").drop(HASH, PLACE).schema.toDDL()
    )
    return BucketedTable(spark, folder, schema, key, int(n_rows), int(n_buckets))


def find_matching_rows(
    tables: Sequence[BucketedTable],
    batch: DataFrame,
    extra_rows: DataFrame | None = None,
) -> DataFrame:
    """Semi join ``tables`` and a few optional ``extra_rows`` to ``batch``. The tables must share a schema and key."""
    keys = batch.to(
        StructType(
            [StructType.fromDDL(tables[0].schema)[name] for name in tables[0].key]
        )
    ).distinct()
    return materialize(_join(tables, keys, "semi", extra_rows), tables[0].spark)


@lru_cache(maxsize=8)
def _get_tuned_session(spark: SparkSession) -> SparkSession:
    return with_settings(spark, _SETTINGS)


def _with_key_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.withColumn(HASH, F.xxhash64(*map(column, key)))


def _bucket_slot_sql(n_buckets: int | str) -> str:
    """Build SQL for a row's slot: its Spark bucket id, offset so that different bucket counts never collide."""
    return f"{n_buckets} + pmod(hash({HASH}), {n_buckets})"


def _place(slot_sql: str) -> str:
    return f"shiftleft(bigint({slot_sql}), 32) | shiftrightunsigned({HASH}, 32)"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing requires a catalog entry. Dropping it on exit keeps the files."""
    name = f"zvirka_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _write_table(hashed_df: DataFrame, path: str) -> None:
    spark = hashed_df.sparkSession
    n_rows = hashed_df.count()
    min_buckets = max(
        n_rows / BUCKET_ROWS,
        min(spark.sparkContext.defaultParallelism, n_rows // MIN_BUCKET_ROWS),
        1,
    )
    n_buckets = 2 ** math.ceil(math.log2(min_buckets))
    folder = f"{absolute_path(spark, path)}/{n_rows}-rows-{n_buckets}-buckets"
    if n_rows <= SCANNED_ROWS:
        hashed_df.coalesce(1).write.parquet(f"{folder}/rows")
    else:
        _write_buckets(hashed_df, n_buckets, f"{folder}/rows")
        _write_bloom_filters(
            spark,
            folder,
            n_buckets,
            n_words=n_rows * FILTER_BITS // (64 * n_buckets) + 1,
        )
    write_success_marker(spark, path)


def _page_size_options(n_rows: int) -> dict[str, int]:
    return {
        "parquet.page.row.count.limit": n_rows,
        "parquet.page.size.row.check.min": n_rows,
    }


def _write_buckets(hashed_df: DataFrame, n_buckets: int, path: str) -> None:
    # Salted range partitioning lets several tasks write a skewed bucket.
    salt = F.xxhash64(*map(column, hashed_df.columns))
    partitioned_df = hashed_df.withColumn(
        PLACE, F.expr(_place(_bucket_slot_sql(n_buckets)))
    ).repartitionByRange(n_buckets, PLACE, salt)
    writer = (
        partitioned_df.write.bucketBy(n_buckets, HASH)
        .sortBy(PLACE)
        .options(path=path, **_page_size_options(PAGE_ROWS))
    )
    with _temp_table_name(hashed_df.sparkSession) as name:
        writer.saveAsTable(name, "parquet")


def _write_bloom_filters(
    spark: SparkSession, folder: str, n_buckets: int, n_words: int
) -> None:
    padding_sql = (
        "array_repeat(0L, filled.word - coalesce(get(words, at - 1).word, -1) - 1)"
    )
    filters = (
        spark.read.schema(f"{HASH} bigint")
        .parquet(f"{folder}/rows")
        .selectExpr(
            HASH,
            "_metadata.file_name AS file",
            f"{_bucket_slot_sql(n_buckets)} AS slot",
            f"{n_words} AS n_words",
        )
        .groupBy("file", "slot", "n_words", F.expr(f"{_WORD} AS word"))
        .agg(F.expr("count(*) AS n_rows"), F.expr(f"bit_or({_MASK}) AS bits"))
        .groupBy("file", "slot", "n_words")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sort_array(collect_list(struct(word, bits))) AS words"),
        )
        .withColumn(
            "words",
            F.expr(
                f"flatten(transform(words, (filled, at) -> array_append({padding_sql}, filled.bits)))"
            ),
        )
    )
    filters.sortWithinPartitions("slot").write.options(**_page_size_options(1)).parquet(
        f"{folder}/filters"
    )


def _join(
    tables: Sequence[BucketedTable],
    batch: DataFrame,
    how: str,
    extra_rows: DataFrame | None = None,
) -> DataFrame:
    spark = _get_tuned_session(tables[0].spark)
    key = tables[0].key
    schema = f"{tables[0].schema}, {HASH} bigint"
    probes = LookupTable(_with_key_hash(batch, key), [HASH, *key])

    def needs_full_scan(table: BucketedTable) -> bool:
        too_many_probes = probes.n_rows >= (
            table.n_rows if probes.is_small else table.n_buckets * CROWDED_ROWS
        )
        return too_many_probes or table.n_rows <= SCANNED_ROWS

    candidate_files = _find_candidate_files(
        spark, [table for table in tables if not needs_full_scan(table)], probes
    )
    bucket_join_files, scan_files = (
        ([], candidate_files) if probes.is_small else _split_hot_files(candidate_files)
    )
    full_scan_folders = [
        f"{table.folder}/rows" for table in tables if needs_full_scan(table)
    ]
    scans = [
        *_build_scans(spark, schema, scan_files, full_scan_folders),
        *([] if extra_rows is None else [_with_key_hash(extra_rows, key)]),
    ]
    scanned_df = reduce(DataFrame.unionByName, scans, create_empty_df(spark, schema))
    joined_df = (
        probes.join(scanned_df, how)
        if probes.is_small
        else skew_join(scanned_df, probes.table, probes.on, how)
    )
    for table in tables:
        if files := [
            file.name for file in bucket_join_files if file.folder == table.folder
        ]:
            bucketed_df = _scan_bucketed(spark, table, schema, files)
            joined_df = joined_df.union(
                equi_join(
                    bucketed_df,
                    probes.table.hint("merge"),
                    probes.on,
                    how,
                    null_matches=key,
                )
            )
    return joined_df.drop(HASH)


def _find_candidate_files(
    spark: SparkSession, tables: Sequence[BucketedTable], probes: LookupTable
) -> list[Row]:
    """Return a row per file with a Bloom filter hit. ``places`` lists the hits' sort keys if they prune most pages."""
    if not tables:
        return []
    bucket_counts = F.lit(sorted({table.n_buckets for table in tables}))
    probe_slots = probes.table.select(
        HASH, F.explode(bucket_counts).alias("n")
    ).selectExpr(HASH, f"{_bucket_slot_sql('n')} AS slot")
    filters_by_folder = {
        table.folder: spark.read.schema(_FILTERS).parquet(f"{table.folder}/filters")
        for table in tables
    }
    filters = union_tables(filters_by_folder, "folder")
    sort_keys_sql = "NULL"
    if probes.n_rows <= PUSHED_KEYS:
        probe_slots = F.broadcast(probe_slots)
        sort_keys_sql = (
            f"if(count(*) * {PAGE_ROWS} < n_rows, collect_set({_place('slot')}), NULL)"
        )
        if probes.n_rows < max(table.n_buckets for table in tables):
            filters = filters.filter(
                _in_list_sql("slot", probe_slots.agg(F.collect_set("slot")).first()[0])
            )
    return (
        filters.join(probe_slots, "slot")
        .filter(f"get(words, {_WORD}) & ({_MASK}) = ({_MASK})")
        .groupBy("folder", F.col("file").alias("name"), "slot", "n_rows")
        .agg(F.expr("count(*) AS n_probes"), F.expr(f"{sort_keys_sql} AS places"))
        .collect()
    )


def _split_hot_files(files: list[Row]) -> tuple[list[Row], list[Row]]:
    bucket_sizes = Counter()
    for file in files:
        bucket_sizes[file.folder, file.slot] += file.n_rows + file.n_probes
    unskewed_files = [
        file for file in files if bucket_sizes[file.folder, file.slot] <= CROWDED_ROWS
    ]
    return unskewed_files, [
        file for file in files if bucket_sizes[file.folder, file.slot] > CROWDED_ROWS
    ]


def _build_scans(
    spark: SparkSession, schema: str, files: list[Row], folders: list[str]
) -> Iterator[DataFrame]:
    """Yield scans of ``files`` and entire ``folders``. Files with ``places`` are grouped to keep predicates small."""

    def scan(group: list[Row], *extra_paths: str) -> DataFrame:
        paths = (f"{file.folder}/rows/{file.name}" for file in group)
        return spark.read.schema(f"{schema}, {PLACE} bigint").parquet(
            *paths, *extra_paths
        )

    full_scan_files = [file for file in files if not file.places]
    pushdown_files = [file for file in files if file.places]
    if full_scan_files or folders:
        yield scan(full_scan_files, *folders).drop(PLACE)
    n_groups = min(
        math.ceil(sum(len(file.places) for file in pushdown_files) / KEYS_PER_SCAN),
        len(pushdown_files),
    )
    for group in (pushdown_files[offset::n_groups] for offset in range(n_groups)):
        yield scan(group).filter(
            _in_list_sql(
                PLACE, [sort_key for file in group for sort_key in file.places]
            )
        ).drop(PLACE)


def _in_list_sql(name: str, values: Sequence[int]) -> str:
    """Build ``name IN values`` as a balanced OR tree of short IN lists, so every value is pushed down to Parquet."""
    predicates = [
        f"{name} IN ({', '.join(map(str, chunk))})"
        for chunk in batched(sorted(set(values)), _KEYS_PER_TEST)
    ]
    while len(predicates) > 1:
        predicates = [f"({' OR '.join(pair)})" for pair in batched(predicates, 2)]
    return predicates[0] if predicates else "false"


def _scan_bucketed(
    spark: SparkSession, table: BucketedTable, schema: str, files: list[str]
) -> DataFrame:
    """Read the given files of ``table`` with one partition per bucket."""
    with _temp_table_name(spark) as name:
        layout = f"CLUSTERED BY ({HASH}) INTO {table.n_buckets} BUCKETS LOCATION {literal(f'{table.folder}/rows')}"
        spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet {layout}")
        return spark.table(name).filter(
            f"_metadata.file_name IN ({', '.join(map(literal, files))})"
        )
