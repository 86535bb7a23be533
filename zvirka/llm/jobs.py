"""Job entry points that run each corpus operator on the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.llm import recipe
from zvirka.llm.exact_dedup import find_exact_duplicates
from zvirka.llm.expressions import row_key, text_or_empty, word_count, words
from zvirka.llm.fingerprints import RADIUS, simhash, with_neighbour_counts
from zvirka.llm.hamming import to_hex
from zvirka.llm.language_id import SAMPLE_BYTES, fit_language_identifier
from zvirka.llm.lexical_search import TOP_K, build_index, open_index
from zvirka.llm.license_scan import scan_licenses
from zvirka.llm.merkle import build_manifest, load_manifest
from zvirka.llm.near_dedup import find_near_duplicates
from zvirka.llm.secret_scan import scan_secrets
from zvirka.llm.segmentation import NUM_SAMPLES, sample_segmentations
from zvirka.llm.substring_dedup import MIN_WORDS, remove_repeated_passages
from zvirka.llm.tables import read_documents, read_table, get_tokenizer_path
from zvirka.llm.token_store import read_token_store, write_token_store
from zvirka.llm.url_filter import filter_urls, extract_host_and_path
from zvirka.scratch import materialize
from zvirka.sources.files import glob_paths, replace_folder
from zvirka.sources.sinks import resolve_output_dir, write_table

# Captures the document id at the end of a page's URL path.
DOCUMENT_IN_PATH = r"/(\d+)(?:\.html?|/)?$"


def mixed_documents(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Build the training mixture, with one row per sampled occurrence of a document, its word count and its epoch."""
    docs = read_documents(spark, data_dir)
    n_tokens = word_count(text_or_empty()).alias("n_tokens")
    doc_sizes = materialize(docs.select(*row_key(), "lang", "source", n_tokens))
    mixture = recipe.build_training_mixture(
        doc_sizes, F.col("n_tokens"), seed, key=F.struct("doc_id", "text_hash")
    )
    return mixture.draws.select("row.*", "epoch").drop("text_hash")


def document_fingerprints(
    spark: SparkSession, data_dir: str, radius: int = RADIUS
) -> DataFrame:
    """Return each document's SimHash, with counts of other documents that match exactly or within ``radius`` bits."""
    fingerprints = with_neighbour_counts(
        simhash(read_documents(spark, data_dir)), radius, blocks=radius + 3
    )
    return fingerprints.select(
        "doc_id", to_hex(F.col("fingerprint")).alias("fingerprint"), "n_equal", "n_near"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the document to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir), bytes.lower).drop(
        "text_hash"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using URL rules, falling back to host reputation.

    A page counts against its host if its document is labelled toxic or low quality.
    """
    pages, labels = (
        read_table(spark, data_dir, table) for table in ("pages", "labels")
    )
    doc_flags = labels.groupBy("doc_id").agg(
        F.expr("bool_or(greatest(quality = 0, toxic = 1)) AS bad")
    )
    doc_id = F.regexp_extract(
        extract_host_and_path(F.col("url"))[1], DOCUMENT_IN_PATH, 1
    ).try_cast("bigint")
    labelled_urls = (
        pages.select("url", doc_id.alias("doc_id")).distinct().join(doc_flags, "doc_id")
    )
    return filter_urls(pages, labelled_urls, recipe.URL_RULES)


def repeated_passage_report(
    spark: SparkSession, data_dir: str, min_words: int = MIN_WORDS
) -> DataFrame:
    """Report each document's count of words duplicated from earlier documents and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir), min_words)
    digest = F.sha2(F.array_join(words(F.col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def language_predictions(
    spark: SparkSession, data_dir: str, sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Predict each document's language. The quarter of documents marked ``held_out`` is excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = fit_language_identifier(
        docs.filter(~held_out), sample_bytes=sample_bytes
    ).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def sampled_encodings(
    spark: SparkSession,
    data_dir: str,
    samples: int = NUM_SAMPLES,
    seed: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document and validate each by decoding it."""
    model_path = get_tokenizer_path(recipe.PIECE_MODEL, tokenizer_dir)
    return sample_segmentations(
        read_documents(spark, data_dir), model_path, samples=samples, seed=seed
    )


def stored_token_checksums(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to the ``tokens`` store and read back each document's offset, token count and checksum."""
    store_path = f"{resolve_output_dir(spark, out_dir)}/tokens"
    tokenizer_path = get_tokenizer_path(recipe.WORD_TOKENIZER, tokenizer_dir)
    docs = read_documents(spark, data_dir)
    replace_folder(
        spark,
        store_path,
        lambda path: write_token_store(docs, path, tokenizer_path, recipe.END_ID),
    )
    stored_tokens = read_token_store(spark, store_path, packed=True)
    return stored_tokens.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts, a digest of its strong findings, and all findings as ``kind:start:end``."""

    def format_findings(findings_expr: str) -> Column:
        spans = F.expr(
            f"transform({findings_expr}, found -> concat_ws(':', found.kind, found.start, found.end))"
        )
        return F.array_join(spans, ",")

    def count_findings(condition: str) -> Column:
        return F.expr(f"bigint(size(filter(findings, found -> {condition})))")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_findings(f"found.kind = '{kind}'").alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(format_findings("filter(findings, found -> found.strong)"), 256).alias(
            "base_sha256"
        ),
        format_findings("findings").alias("spans"),
        count_findings("found.partner IS NOT NULL").alias("n_linked"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle fingerprint and the smallest id in its connected component of near-duplicates."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        to_hex(F.col("fingerprint")).alias("fingerprint"),
        "component_id",
        "kept",
    )


def corpus_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Merkle ``manifest`` of the documents and return each language's subroot along with the root."""
    manifest = build_manifest(read_documents(spark, data_dir))
    manifest.save(f"{resolve_output_dir(spark, out_dir)}/manifest")
    return manifest.partitions.filter("part = 0").select(
        F.col("group").alias("lang"), "subroot", "root"
    )


def unverified_documents(
    spark: SparkSession,
    data_dir: str,
    manifest_dir: str,
    trusted_root: str | None = None,
) -> DataFrame:
    """Return the documents that were changed, added or removed since the manifest was written."""
    verification = load_manifest(spark, manifest_dir).verify(
        read_documents(spark, data_dir), trusted_root
    )
    finding_expr = "CASE WHEN leaf IS NULL THEN 'added' WHEN found IS NULL THEN 'removed' ELSE 'changed' END AS finding"
    return verification.filter("NOT verified").selectExpr("doc_id", finding_expr)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license matches, best similarity, and positions of exact ``COUNTED_NOTICES`` matches."""
    exact_matches = F.filter(
        "matches",
        lambda m: (m["edits"] == 0) & m["phrase"].isin(*recipe.COUNTED_NOTICES),
    )
    spans = F.expr(
        "transform(matches, match -> concat_ws(':', match.label, match.start, match.end, match.edits))"
    )

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    scanned = scan_licenses(read_documents(spark, data_dir)).withColumn(
        "base", exact_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
        F.array_join(spans, ",").alias("spans"),
    )


def benchmark_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = TOP_K,
    index_dir: str | None = None,
) -> DataFrame:
    """Write the top ``k`` documents by BM25 score for each benchmark item to ``benchmark_matches``.

    Builds an index in ``search_index`` unless ``index_dir`` points to an existing one. ``index_dir`` may be a glob
    pattern matching the indexes of several ingestion batches, which are then searched as one corpus.
    """
    items = read_table(spark, data_dir, "benchmark")
    output_dir = resolve_output_dir(spark, out_dir)
    if index_dir:
        index = open_index(spark, *glob_paths(spark, index_dir))
    else:
        index = build_index(
            read_documents(spark, data_dir), f"{output_dir}/search_index"
        )
    return write_table(
        index.search(items, "item_id", k), f"{output_dir}/benchmark_matches"
    )
