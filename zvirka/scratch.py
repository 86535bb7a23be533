"""Shared scratch storage that survives executor loss."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from zvirka.concurrency import run_concurrently
from zvirka.sources.files import resolve_hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scratch_dir_lock = threading.Lock()
# Paths of the tables created in the innermost ``temporary_tables`` block.
_temp_paths: ContextVar[list[str]] = ContextVar("temporary")


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Without that setting, a cluster works in its warehouse, and raises ``ValueError`` if that is a local folder. A local
    session, which has only one machine, works in ``spark.local.dir`` beside its shuffle files.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_DIR, None)
                or f"{_get_default_root(spark)}/zvirka-scratch"
            )
    return sc.getCheckpointDir()


def _get_default_root(spark: SparkSession) -> str:
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        if urlparse(warehouse_dir).scheme in ("", "file"):
            raise ValueError(
                f"{warehouse_dir} is local to one machine: set {CHECKPOINT_DIR} to a shared folder"
            )
        return warehouse_dir
    local_dirs = spark.conf.get(
        "spark.local.dir", None
    ) or spark._jvm.System.getProperty("java.io.tmpdir")
    return local_dirs.split(",")[0]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a Parquet table in the scratch directory and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table is columnar and
    gives the optimizer accurate size statistics. It is read with ``spark``, which defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    return _store(spark, df, _new_table_path(spark))


def materialize_all(*tables: DataFrame) -> tuple[DataFrame, ...]:
    """Materialize independent DataFrames concurrently."""
    write_tasks = {index: partial(materialize, df) for index, df in enumerate(tables)}
    return tuple(run_concurrently(tables[0].sparkSession, write_tasks).values())


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete the intermediate tables it created."""
    path = _new_table_path(spark)
    with temporary_tables(spark):
        return _store(spark, step(), path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, including on error, delete only the tables that ``materialize`` created inside the block.

    Any data needed afterwards must be written as a result before the block exits.
    """
    created_paths = []
    token = _temp_paths.set(created_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in created_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def _new_table_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "stage")
    _temp_paths.get([]).append(path)
    return path


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
