"""Read the input tables of the corpus jobs and locate tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.sources.tables import SchemaError, table_path

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's declared columns, cast to their declared types. Raises ``SchemaError`` if any are missing."""
    df = spark.read.parquet(table_path(data_dir, table))
    missing = set(SCHEMAS[table]) - {name.lower() for name in df.columns}
    if missing:
        raise SchemaError(f"{table} lacks {', '.join(sorted(missing))}")
    return df.select(
        [F.col(name).cast(dtype).alias(name) for name, dtype in SCHEMAS[table].items()]
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(spark, data_dir, "documents")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)
