"""Exact BM25 search over a corpus, using a persisted inverted index of geometrically blocked posting lists.

Each input partition is split into size-bounded shards, so building the index needs no shuffle, and even a term that
occurs in every document has a bounded posting list per shard. The index is a Parquet table with one row per shard and
term, reusable across queries. See ``posting_blocks`` for the posting list layout and the block skipping rules.

A search filters that table to the query terms, computes term weights from the summed posting list sizes and
repartitions the lists by shard. Each task keeps one top-k collector per query across its shards, so each shard starts
from the score threshold set by the previous ones. Only the top hits of each task are merged.

Indexing is incremental. Each new batch of documents gets its own index, and indexes opened together rank exactly like
a single index of all their documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zvirka.functions.logic import column
from zvirka.llm.expressions import ascii_lower, row_key, text_bytes, text_or_empty
from zvirka.llm.posting_blocks import (
    DIRECTORY_POSITION,
    POSTING_LISTS_SCHEMA,
    TopKCollector,
    BM25Scorer,
    Shard,
    index_shard,
)
from zvirka.llm.terms import TERM_PATTERN, split_terms
from zvirka.operators.lookup import LookupTable
from zvirka.operators.ordering import with_preceding_sum
from zvirka.operators.row_streams import (
    BATCH_ROWS,
    rows_to_batches,
    batches_to_rows,
    map_partition_rows,
)
from zvirka.scratch import materialize
from zvirka.sources.files import replace_folder
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

K1_TENTHS = 8
B_PERCENT = 90
TOP_K = 10
# A shard is closed when it reaches either the text size limit or the document limit.
SHARD_BYTES = 12 * 2**20
SHARD_DOCS = 8_192
BLOCK_DOCS = 64
# Queries are broadcast and run in batches of this many text bytes. Each query counts as at least ``QUERY_BYTES``.
QUERY_BATCH_BYTES = 2 * 2**20
QUERY_BYTES = 64
# Number of buckets in which each query's hits are partially merged before the final top-k.
MERGE_BUCKETS = 64

_HITS_SCHEMA = "query bigint, score bigint, doc_id bigint"


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index: the persisted posting ``lists`` and the corpus-wide BM25 scorer, ``scoring``."""

    lists: DataFrame
    scoring: BM25Scorer

    def search(
        self,
        queries: DataFrame,
        key: str,
        k: int = TOP_K,
        *,
        turn_bytes: int = QUERY_BATCH_BYTES,
    ) -> DataFrame:
        """Return the top ``k`` documents per query, as its ``key`` column, ``rank``, ``doc_id`` and ``score``.

        The score is the sum of weight times impact over the distinct terms in the query's ``text``. For N documents
        and document frequency df, the weight is floor(1000 ln((2N + 2) / (2df + 1))). The impact is a million times
        tf / (tf + k1 (1 - b + b length / mean length)), in integer arithmetic and rounded down.

        Only positive scores are returned, so a null or empty query yields no rows. Ranks start at 1, with ties broken
        by ascending id, nulls last. Queries are never truncated. Each row is a separate query, even if its key is null
        or duplicated. Other columns are ignored, regardless of name.
        """
        if k < 1:
            raise ValueError("k must be positive")
        terms = F.array_distinct(
            F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(TERM_PATTERN), 0)
        )
        size = F.greatest(F.octet_length(text_or_empty()), F.lit(QUERY_BYTES))
        query_df = queries.select(
            F.monotonically_increasing_id(), column(key), terms, size
        )
        query_df = with_preceding_sum(
            materialize(query_df.toDF("query", "key", "terms", "size")),
            [],
            ["query"],
            "size",
            "before",
        )
        query_df = materialize(
            query_df.withColumn("turn", F.expr(f"before DIV {turn_bytes}"))
        )
        batch_ids = [
            batch_id for batch_id, in query_df.select("turn").distinct().collect()
        ] or [0]
        hits = reduce(
            DataFrame.union,
            (
                self._hits(query_df.where(F.col("turn") == batch_id), k)
                for batch_id in batch_ids
            ),
        )

        hits = hits.withColumn(
            "lane", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_BUCKETS))
        )
        for partition_cols in (["query", "lane"], ["query"]):
            rank_window = Window.partitionBy(partition_cols).orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
            hits = hits.withColumn("rank", F.row_number().over(rank_window)).where(
                F.col("rank") <= k
            )
        return hits.join(query_df, "query").select(
            F.col("key").alias(key), "rank", "doc_id", "score"
        )

    def _hits(self, query_batch: DataFrame, k: int) -> DataFrame:
        """Return each task's top ``k`` hits per query for one query batch."""
        terms = query_batch.select(
            F.explode(F.array_append("terms", "")).alias("term")
        ).distinct()
        postings = LookupTable(terms, "term").join(self.lists, "semi")
        weight = F.floor(
            1_000
            * F.ln(F.lit(2.0 * self.scoring.n_docs + 2) / (2 * F.sum("n_docs") + 1))
        )
        weights = (
            postings.where(F.col("place") != DIRECTORY_POSITION)
            .groupBy("term")
            .agg(weight.alias("weight"))
        )
        batch_broadcast = query_batch.sparkSession.sparkContext.broadcast(
            (query_batch.select("query", "terms").toArrow(), weights.toArrow())
        )
        by_shard = postings.repartition("shard").sortWithinPartitions("shard", "place")
        return materialize(
            by_shard.mapInArrow(
                partial(
                    _search_shards, turn=batch_broadcast, scoring=self.scoring, k=k
                ),
                _HITS_SCHEMA,
            )
        )


def build_index(
    docs: DataFrame,
    path: str,
    *,
    k1_tenths: int = K1_TENTHS,
    b_percent: int = B_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    block_docs: int = BLOCK_DOCS,
) -> SearchIndex:
    """Index all terms in ``docs`` and write the index to ``path``. Shard and block sizes do not affect results.

    Texts are never truncated. A text with no terms, such as a null or empty one, never matches and is excluded from the
    document count. Each row is a separate document, even if it is a duplicate or has a null id. Empty input produces an
    index that returns no hits. Other columns are ignored, regardless of name.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100 or block_docs < 1:
        raise ValueError(
            "k1 must not be negative, b must be a percentage, and a block needs a document"
        )
    spark = docs.sparkSession
    texts = docs.select(row_key()[0], text_bytes())
    counts = map_partition_rows(
        texts.select("text"), _count_terms, "n_docs bigint, n_terms bigint"
    )
    scoring = BM25Scorer(
        *(total or 0 for total in counts.groupBy().sum().first()), k1_tenths, b_percent
    )
    schema = to_arrow_schema(StructType.fromDDL(POSTING_LISTS_SCHEMA))
    index_partition = partial(
        _index_shards,
        schema=schema,
        scoring=scoring,
        shard_bytes=shard_bytes,
        block_docs=block_docs,
    )
    postings = texts.mapInArrow(index_partition, POSTING_LISTS_SCHEMA).withColumn(
        "term", F.col("term").cast("string")
    )

    def write_index(folder: str) -> None:
        postings.write.parquet(f"{folder}/lists", compression="zstd")
        spark.range(0, 1, 1, 1).select(*map(F.lit, scoring)).toDF(
            *BM25Scorer._fields
        ).write.parquet(f"{folder}/scoring")

    replace_folder(spark, path, write_index)
    return open_index(spark, path)


def open_index(spark: SparkSession, *paths: str) -> SearchIndex:
    """Open indexes written by ``build_index`` as a single index. Documents are not deduplicated across indexes."""
    scorers = [
        BM25Scorer(*spark.read.parquet(f"{path}/scoring").first()) for path in paths
    ]
    if len({(scorer.k1, scorer.b) for scorer in scorers}) != 1:
        raise ValueError(
            "there must be an index, and all must have been built with the same k1 and b"
        )

    def read_postings(path_idx: int) -> DataFrame:
        shard_id = F.col("shard") * len(paths) + path_idx
        build_params = F.when(
            F.col("place") == DIRECTORY_POSITION, F.lit(list(scorers[path_idx]))
        )
        return spark.read.parquet(f"{paths[path_idx]}/lists").withColumns(
            {"shard": shard_id, "built_for": build_params}
        )

    n_docs = sum(scorer.n_docs for scorer in scorers)
    n_terms = sum(scorer.n_terms for scorer in scorers)
    global_scorer = scorers[0]._replace(n_docs=n_docs, n_terms=n_terms)
    return SearchIndex(
        reduce(DataFrame.union, map(read_postings, range(len(paths)))), global_scorer
    )


def _count_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
    n_docs = n_terms = 0
    for (text,) in rows:
        length = len(split_terms(text))
        n_docs = n_docs + (length > 0)
        n_terms = n_terms + length
    yield n_docs, n_terms


def _split_into_shards(
    docs: Iterator[tuple], shard_bytes: int
) -> Iterator[list[tuple]]:
    buffer, buffer_bytes = [], 0
    for doc in docs:
        buffer.append(doc)
        buffer_bytes += len(doc[1])
        if buffer_bytes >= shard_bytes or len(buffer) == SHARD_DOCS:
            yield buffer
            buffer, buffer_bytes = [], 0
    if buffer:
        yield buffer


def _index_shards(
    batches: Iterable[pa.RecordBatch],
    schema: pa.Schema,
    scoring: BM25Scorer,
    shard_bytes: int,
    block_docs: int,
) -> Iterator[pa.RecordBatch]:
    for shard_id, docs in enumerate(
        _split_into_shards(batches_to_rows(batches), shard_bytes),
        TaskContext.get().partitionId() << 32,
    ):
        for columns in index_shard(shard_id, docs, scoring, block_docs):
            nulls = pa.nulls(len(columns["shard"]))
            table = pa.table(
                {name: columns.get(name, nulls) for name in schema.names}
            ).cast(schema)
            yield from table.sort_by("term").to_batches(BATCH_ROWS)
        pa.default_memory_pool().release_unused()


def _concat_shard_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.filter(pc.equal(batch["shard"], shard_id))
        for batch in batches
        for shard_id in batch["shard"].unique()
    )
    for _, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0]):
        yield pa.concat_batches(list(shard_chunks))


def _search_shards(
    batches: Iterable[pa.RecordBatch], turn: Broadcast, scoring: BM25Scorer, k: int
) -> Iterator[pa.RecordBatch]:
    query_batch, vocabulary = turn.value
    term_to_id = {
        term: term_id for term_id, term in enumerate(vocabulary["term"].to_pylist())
    }
    queries = [
        (
            query_id,
            np.array(
                [term_to_id[term] for term in terms if term in term_to_id], np.int64
            ),
            TopKCollector(k),
        )
        for query_id, terms in batches_to_rows(query_batch.to_batches())
    ]
    weights = vocabulary["weight"].to_numpy()
    for shard_batch in _concat_shard_batches(batches):
        shard = Shard(shard_batch, scoring)
        list_indices = (
            pc.index_in(vocabulary["term"], shard.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        for _, term_ids, collector in queries:
            matched_ids = term_ids[list_indices[term_ids] >= 0]
            matched_ids = matched_ids[np.argsort(list_indices[matched_ids])]
            shard.search(list_indices[matched_ids], weights[matched_ids], collector)
    hits = (
        (query_id, *hit) for query_id, _, collector in queries for hit in collector.best
    )
    yield from rows_to_batches(
        hits, pa.schema(dict.fromkeys(("query", "score", "doc_id"), pa.int64()))
    )
