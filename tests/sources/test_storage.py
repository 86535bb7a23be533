from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.support import (
    assert_rows_equal,
    append_input_file,
    create_df,
    load,
    get_physical_plan,
    read_parquet_rows,
)
from zvirka.operators.joins import equi_join
from zvirka.scratch import materialize, get_scratch_dir
from zvirka.sources import batches
from zvirka.sources.batches import BatchTable, KeyedTable
from zvirka.sources.sinks import write_table
from zvirka.sources.tables import SchemaError, read_table

SCHEMA = "key string, value int"
FAILING_PREDICATE = "raise_error('stopped') IS NULL"


def test_schema_error_lists_every_invalid_column(spark, tmp_path):
    data_dir = append_input_file(
        tmp_path,
        "tenders",
        pa.table({"tender_row": [1], "university_name": [2], "all_money": [3.0]}),
    )
    with pytest.raises(
        SchemaError,
        match="university_name is bigint, expected string; doporog_money_perc is missing",
    ):
        read_table(spark, data_dir, "tenders")


def test_accepts_narrower_types_and_timezone_aware_timestamps(
    spark, small_data, tmp_path
):
    original = load(small_data, "donations")
    type_overrides = {
        "donation_id": pa.int32(),
        "received_at": pa.timestamp("us", "UTC"),
    }
    converted = original.cast(
        pa.schema(
            {
                field.name: type_overrides.get(field.name, field.type)
                for field in original.schema
            }
        )
    )
    df = read_table(
        spark, append_input_file(tmp_path, "donations", converted), "donations"
    )
    assert df.toArrow().to_pylist() == original.to_pylist()


def test_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(
        read_table(spark, small_data, "expenses")
        .filter("payment_id = 1")
        .select("name")
    )
    assert "EqualTo(payment_id,1)" in plan
    assert "struct<payment_id:bigint,name:string>" in plan


def test_writes_intermediate_tables_to_scratch_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_scratch_dir(spark).removeprefix("file:") in path


def mock_cluster_session(settings):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context,
        conf={"spark.sql.warehouse.dir": "hdfs:///tables", **settings},
    )


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({"spark.checkpoint.dir": "hdfs:///work"}, "hdfs:///work"),
        ({}, "hdfs:///tables/zvirka-scratch"),
    ],
)
def test_cluster_resolves_scratch_dir_from_config(settings, expected):
    assert get_scratch_dir(mock_cluster_session(settings)) == expected


@pytest.mark.parametrize(
    "warehouse", ["file:/home/anna/spark-warehouse", "spark-warehouse"]
)
def test_cluster_rejects_local_warehouse_as_scratch_dir(warehouse):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_cluster_session({"spark.sql.warehouse.dir": warehouse}))


def test_failed_overwrite_preserves_previous_result(spark, tmp_path):
    path = str(tmp_path / "result")
    write_table(spark.range(2), path)
    with pytest.raises(Exception, match="stopped"):
        write_table(
            spark.range(4).selectExpr("if(id = 3, raise_error('stopped'), id) AS id"),
            path,
        )
    assert_rows_equal(spark.read.parquet(path), [(0,), (1,)])
    assert_rows_equal(write_table(spark.range(5, 6), path), [(5,)])
    assert [
        len(read_parquet_rows(backup_dir))
        for backup_dir in (tmp_path / "_replaced").iterdir()
    ] == [2]


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    table.write(0, create_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="stopped"):
        table.write(
            1,
            spark.range(4).selectExpr(
                "'b' AS key", "if(id = 3, raise_error('stopped'), 2) AS value"
            ),
        )
    assert_rows_equal(table.latest(), [("a", 1)])
    table.write(1, create_df(spark, SCHEMA, [("b", 2)]))
    table.write(1, create_df(spark, SCHEMA, [("b", 2)]))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
    assert_rows_equal(table.read(before=1), [("a", 1)])
    assert_rows_equal(table.latest(), [("b", 2)])


def test_merge_inserts_updates_and_deletes_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    initial_rows = [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    table.merge(0, create_df(spark, SCHEMA, initial_rows))
    table.merge(
        1,
        create_df(spark, SCHEMA, [("a", 5), ("c", 6)]),
        withdraw=create_df(spark, "key string", ["a", None]),
    )
    assert_rows_equal(table.read(), [("a", 5), ("b", 3), ("c", 6)])
    assert_rows_equal(table.read(before=1), initial_rows)


def test_compaction_preserves_rows_even_if_interrupted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "MERGED", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected_state = {}
    snapshots = []
    for batch_id, key in enumerate(["a", None, "a", "b", None, "c", "a"]):
        upsert_df = create_df(spark, SCHEMA, [(key, batch_id)])
        expected_state[key] = batch_id
        if batch_id == 3:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped"
            ):
                patch.setattr(
                    batches,
                    "equi_join",
                    lambda *args: equi_join(*args).filter(FAILING_PREDICATE),
                )
                table.merge(batch_id, upsert_df, withdraw=upsert_df)
            assert_rows_equal(table.read(), list(expected_state.items()))
        table.merge(batch_id, upsert_df, withdraw=upsert_df)
        snapshots.append(list(expected_state.items()))
    for before in (3, 4, 6, 7):
        assert_rows_equal(table.read(before), snapshots[before - 1])
    assert_rows_equal(
        table.read(matching=create_df(spark, "key string", [None, "b", "z"])),
        [(None, 4), ("b", 3)],
    )
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "0-3",
        "4-5",
        "batch=6",
    }


def test_key_lookup_covers_compacted_segments_and_large_and_small_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MERGED", 3)
    table = BatchTable(spark, str(tmp_path), SCHEMA, ["key"], probed=True)
    rows_per_batch = [
        [(str(n) if n else None, batch_id) for n in range(size)]
        for batch_id, size in enumerate([5, 0, 8, 2_500, 3])
    ]
    for batch_id, rows in enumerate(rows_per_batch):
        table.write(batch_id, create_df(spark, SCHEMA, rows))
    assert {segment_dir.name for segment_dir in (tmp_path / "_buckets").iterdir()} == {
        "0-2",
        "3-3",
    }
    rows, keys = sum(rows_per_batch, []), [None, "7", "50", "z"]
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(
        table.read(matching=create_df(spark, "key string", keys)),
        [row for row in rows if row[0] in keys],
    )
