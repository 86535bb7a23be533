"""Column expressions for document text."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes, the format the Arrow kernels expect."""
    return text_or_empty().cast("binary").alias("text")


def row_key() -> tuple[Column, Column]:
    """Return the composite key (``doc_id``, ``text_hash``), which distinguishes rows even with null or duplicate ids."""
    return F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(
        text_or_empty()
    ).alias("text_hash")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which gives the same result much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, WHITESPACE), "")


def word_count(text: Column) -> Column:
    """Count the ``words`` in ``text``."""
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row. Inlined in a lambda, it would run once per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
