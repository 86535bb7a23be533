"""Exact deduplication by Grace hashing.

1. Each task pre-aggregates its duplicates into one *record* per text. The records are spilled to the shared directory.
   Their member ids stay there, and only the texts go on to the next stage.
2. The spilled records are hash-partitioned into buckets. Each task merges its bucket in an open-addressing hash table
   that compares full texts, so a hash collision can never merge two different texts.
3. Records that do not fit in the table are spilled again and repartitioned with a different hash, until none remain.

An initial scan hashes every text. A text with a unique hash cannot have duplicates, so it is neither spilled nor
shuffled, and disk I/O scales with the number of duplicates rather than the corpus size.

To handle skew, a text with very many records is salted across buckets, and the partial results merge at the next level.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from zvirka.llm.expressions import row_key, text_bytes
from zvirka.llm.rows import short_lived_shuffles, get_shuffle_partitions
from zvirka.operators.lookup import LookupTable
from zvirka.operators.row_streams import map_partition_rows
from zvirka.scratch import materialize
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

TABLE_BYTES = 64 * 2**20
# Estimated memory overhead per hash table item, excluding the text.
ITEM_BYTES = 256
# Target maximum number of records for one text in a single bucket.
FAN_IN = 1_024
# Limits the hot keys collected to the driver. A text outside the top 1,000 has under 0.1% of the records.
SALTED_TEXTS = 1_000

_HASHED = "doc_id bigint, text_hash bigint, hash bigint, text_sha256 string"
_MEMBERS = "hash bigint, content binary, members array<struct<doc_id: bigint, text_hash: bigint>>"
_MERGED = (
    "hash bigint, content binary, text_sha256 string, "
    "records array<struct<doc_id: bigint, text_hash: bigint, record: bigint, n: bigint>>"
)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[bytes], bytes] = bytes,
    *,
    table_bytes: int = TABLE_BYTES,
    fan_in: int = FAN_IN,
    hasher: Callable[[bytes], int] = xxh3_64_intdigest,
) -> DataFrame:
    """Group documents whose UTF-8 texts are identical after ``normalise``, marking each group's largest id as kept.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of the normalised text. A task holds about ``table_bytes`` in memory, or one text if that is larger.

    Null text is treated as empty, and null ids rank lowest. Repeated rows are counted separately, and exactly one row
    per group is ``kept`` even if several share the largest id. Empty input gives an empty result. Texts are compared
    in full at any length. Other columns are ignored, regardless of their names. ``docs`` is scanned twice.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    preaggregate = partial(
        _preaggregate_duplicates,
        normalise=normalise,
        hasher=hasher,
        table_bytes=table_bytes,
    )
    texts = docs.select(*row_key(), text_bytes())
    with short_lived_shuffles(docs.sparkSession):
        hashed = materialize(
            map_partition_rows(
                texts, partial(_hash_texts, normalise=normalise, hasher=hasher), _HASHED
            )
        )
        candidates = LookupTable(_find_duplicate_candidates(hashed), "text_hash")
        preaggregated = map_partition_rows(
            candidates.join(texts, "semi"), preaggregate, _MEMBERS
        )
        spilled = _spill(
            preaggregated.withColumn("record", F.monotonically_increasing_id())
        )
        ranked = spilled.withColumn("members", F.sort_array("members", asc=False))
        summary = "array(struct(members[0].doc_id, members[0].text_hash, record, bigint(size(members)) AS n))"
        groups = _merge_spilled_records(
            ranked.selectExpr("hash", "content", f"{summary} AS records", "n_bytes"),
            table_bytes,
            fan_in,
        )

    record_groups = groups.selectExpr(
        "text_sha256",
        "array_max(records) AS keeper",
        "aggregate(records, 0L, (total, part) -> total + part.n) AS group_size",
        "records.record AS records",
    ).select(
        "text_sha256", "keeper", "group_size", F.explode("records").alias("record")
    )
    members = (
        ranked.select("record", "members")
        .join(record_groups, "record")
        .select("*", F.posexplode("members"))
    )
    singleton_columns = {
        "keep_id": F.col("doc_id"),
        "group_size": F.lit(1),
        "kept": F.lit(True),
    }
    singletons = (
        candidates.join(hashed, "anti").drop("hash").withColumns(singleton_columns)
    )
    return members.selectExpr(
        "col.doc_id",
        "col.text_hash",
        "keeper.doc_id AS keep_id",
        "group_size",
        "keeper.record = record AND pos = 0 AS kept",
        "text_sha256",
    ).unionByName(singletons)


def _find_duplicate_candidates(hashed: DataFrame) -> DataFrame:
    """Return the distinct ``text_hash`` values of rows whose normalised text shares its ``hash`` with another row."""
    duplicate_hashes = LookupTable(
        hashed.groupBy("hash").count().filter("count > 1").select("hash"), "hash"
    )
    return (
        duplicate_hashes.join(hashed.select("hash", "text_hash"), "semi")
        .select("text_hash")
        .distinct()
    )


def _spill(records: DataFrame) -> DataFrame:
    return materialize(
        records.withColumn("n_bytes", F.length("content").cast("bigint") + ITEM_BYTES)
    )


def _merge_spilled_records(
    spilled: DataFrame, table_bytes: int, fan_in: int
) -> DataFrame:
    """Merge ``spilled`` into one row per distinct text, with ``text_sha256`` and summaries of all its ``records``."""
    completed = []
    for level in itertools.count():
        n_bytes = spilled.agg(F.sum("n_bytes")).first()[0] or 0
        if completed and not n_bytes:
            return reduce(DataFrame.union, completed)
        # Size buckets at half the hash table's capacity so that they rarely overflow.
        n_buckets = max(
            get_shuffle_partitions(spilled.sparkSession),
            math.ceil(2 * n_bytes / max(table_bytes, 2**20)),
        )
        salted = spilled.select(
            "hash", "content", "records", _salt(spilled, fan_in, level).alias("salt")
        )
        buckets = salted.repartition(
            n_buckets, F.xxhash64(F.lit(level), "hash", "salt")
        )
        merged = _spill(
            map_partition_rows(
                buckets, partial(_merge_bucket, table_bytes=table_bytes), _MERGED
            )
        )
        completed.append(
            merged.filter("text_sha256 IS NOT NULL").select("text_sha256", "records")
        )
        spilled = merged.filter("n_bytes IS NOT NULL")


def _salt(spilled: DataFrame, fan_in: int, level: int) -> Column:
    """Return a salt that spreads the records of a hot key across buckets. It is null for all other records.

    Only even levels are salted. Odd levels finalise the groups they merge, so the recursion ends with any hash function.
    """
    null_salt = F.lit(None).cast("bigint")
    if level % 2:
        return null_salt
    hot_keys = spilled.groupBy("hash").count().filter(F.col("count") > fan_in)
    top_keys = hot_keys.orderBy(F.desc("count")).limit(SALTED_TEXTS).collect()
    map_args = ", ".join(
        f"{content_hash}L, {math.ceil(count / fan_in)}L"
        for content_hash, count in top_keys
    )
    return (
        F.expr(
            f"pmod(xxhash64(records[0].record), try_element_at(map({map_args}), hash))"
        )
        if map_args
        else null_salt
    )


class ContentHashTable:
    """An open-addressing hash table with linear probing that groups items by their full byte content."""

    def __init__(self):
        self.entries: list[tuple[int, bytes, list]] = []
        self.n_bytes = 0
        self._slots: list[tuple[int, bytes, list] | None] = [None] * 64

    def add(
        self, content_hash: int, content: bytes, items: list, admit_new: bool = True
    ) -> bool:
        """Add ``items`` under ``content``. If the key is new and ``admit_new`` is false, do nothing and return false."""
        slot = self._probe(content_hash, content)
        entry = self._slots[slot]
        if entry is None:
            if not admit_new:
                return False
            entry = self._slots[slot] = (content_hash, content, [])
            self.entries.append(entry)
            self.n_bytes += len(content)
            if 2 * len(self.entries) > len(self._slots):
                self._grow()
        entry[2].extend(items)
        self.n_bytes += ITEM_BYTES * len(items)
        return True

    def _probe(self, content_hash: int, content: bytes) -> int:
        """Return the slot that holds ``content``, or the empty slot where it would be inserted."""
        mask = len(self._slots) - 1
        slot = content_hash & mask
        while (entry := self._slots[slot]) and not (
            entry[0] == content_hash and entry[1] == content
        ):
            slot = (slot + 1) & mask
        return slot

    def _grow(self) -> None:
        self._slots = [None] * (4 * len(self._slots))
        for entry in self.entries:
            self._slots[self._probe(entry[0], entry[1])] = entry


def _hash_texts(
    rows: Iterator[tuple], normalise: Callable, hasher: Callable
) -> Iterator[tuple]:
    for doc_id, text_hash, text in rows:
        content = normalise(text)
        yield doc_id, text_hash, hasher(content) % 2**63, sha256(content).hexdigest()


def _preaggregate_duplicates(
    rows: Iterator[tuple], normalise: Callable, hasher: Callable, table_bytes: int
) -> Iterator[tuple]:
    table = ContentHashTable()
    for doc_id, text_hash, text in rows:
        content = normalise(text)
        table.add(hasher(content) % 2**63, content, [(doc_id, text_hash)])
        if table.n_bytes >= table_bytes:
            yield from table.entries
            table = ContentHashTable()
    yield from table.entries


def _merge_bucket(rows: Iterator[tuple], table_bytes: int) -> Iterator[tuple]:
    """Merge records by text. A full table rejects new texts, so a text's records are all merged or all spilled."""
    table, salted_hashes = ContentHashTable(), set()
    for content_hash, content, records, salt in rows:
        if salt is not None:
            salted_hashes.add(content_hash)
        if not table.add(
            content_hash, content, records, admit_new=table.n_bytes <= table_bytes
        ):
            yield content_hash, content, None, records
    for content_hash, content, records in table.entries:
        if content_hash in salted_hashes:
            yield content_hash, content, None, records
        else:
            yield content_hash, None, sha256(content).hexdigest(), records
