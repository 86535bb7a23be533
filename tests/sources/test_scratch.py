from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import assert_rows_equal, append_input_file, read_parquet_rows
from zvirka.cli import main
from zvirka.scratch import (
    materialize,
    materialize_all,
    materialize_step,
    temporary_tables,
)
from zvirka.sources.sinks import write_tables
from zvirka.sources.tables import read_stream
from zvirka.streaming.runner import drain


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scope_deletes_only_its_own_intermediate_tables(spark):
    df = spark.range(1)
    preexisting_df = materialize(df)
    with temporary_tables(spark), ThreadPoolExecutor(1) as pool:
        scoped_dirs = [
            get_table_dir(table_df)
            for table_df in (materialize(df), *materialize_all(df, df))
        ]
        other_thread_df = pool.submit(materialize, df).result()
        result_df = write_tables({"result": df}, None)["result"]
    assert not any(table_dir.exists() for table_dir in scoped_dirs)
    for table_df in (preexisting_df, other_thread_df, result_df, materialize(df)):
        assert_rows_equal(table_df, [(0,)])


def test_scope_cleans_up_on_failure(spark):
    with pytest.raises(Exception, match="stopped"), temporary_tables(spark):
        table_dir = get_table_dir(materialize(spark.range(1)))
        materialize(spark.range(1).filter("raise_error('stopped') IS NULL"))
    assert not table_dir.exists()


def test_step_result_belongs_to_enclosing_scope(spark):
    intermediate_dirs = []

    def step():
        numbers_df = materialize(spark.range(3))
        intermediate_dirs.append(get_table_dir(numbers_df))
        return numbers_df.selectExpr("sum(id) AS total")

    with temporary_tables(spark):
        total_df = materialize_step(spark, step)
        assert not intermediate_dirs[0].exists()
        assert_rows_equal(total_df, [(3,)])
    assert not get_table_dir(total_df).exists()


def test_stream_retains_tables_of_current_batch_only(spark, tmp_path):
    for name in ("a", "b"):
        data_dir = append_input_file(
            tmp_path / "in", "tenders", [{"university_name": name}]
        )
    batch_dirs, exists_per_batch = [], []

    def process_batch(batch_df, batch_id):
        batch_dirs.append(get_table_dir(batch_df))
        exists_per_batch.append([batch_dir.exists() for batch_dir in batch_dirs])

    drain(
        read_stream(spark, data_dir, "tenders", 1), str(tmp_path / "out"), process_batch
    )
    assert exists_per_batch == [[True], [False, True]]


def test_cli_keeps_results_and_deletes_intermediate_tables(spark, tmp_path):
    materialized_dfs = []

    def numbers(spark, data_dir):
        """Return a materialized single-row DataFrame."""
        materialized_dfs.append(materialize(spark.range(1)))
        return materialized_dfs[0]

    main(["numbers", "unused", str(tmp_path)], {"numbers": numbers})
    assert read_parquet_rows(tmp_path / "numbers") == [{"id": 0}]
    assert not get_table_dir(materialized_dfs[0]).exists()
