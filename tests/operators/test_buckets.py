import pytest

from tests.support import assert_rows_equal, create_df
from zvirka.operators import buckets, lookup
from zvirka.operators.buckets import PAGE_ROWS, open_bucketed, store_bucketed

# One hot key holds a third of the rows. The last two keys collide because the hash function skips nulls.
ROWS = [
    *((n, n % 3, n) for n in range(2_000)),
    *((7, 1, -n) for n in range(1_000)),
    (None, 5, 1),
    (5, None, 2),
]
BATCH = [
    (7, 1, "hot"),
    (7, 1, "again"),
    (None, 5, "null"),
    (7, 2, "absent"),
    *((n, 0, "some") for n in range(9, 40)),
]
N_KEYS = 5_000


@pytest.fixture(scope="module")
def skewed(without_broadcasts, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(buckets, "BUCKET_ROWS", 200)
        df = create_df(without_broadcasts, "a bigint, b bigint, value int", ROWS)
        return store_bucketed(
            df, ["a", "b"], f"{tmp_path_factory.mktemp('skewed')}/a table"
        )


@pytest.mark.parametrize(
    "broadcast_bytes", [lookup.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_broadcast_and_shuffle_joins_return_same_rows(
    spark, skewed, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(buckets, "CROWDED_ROWS", 500)
    expected = [
        (*row, note) for row in ROWS for *key, note in BATCH if row[:2] == tuple(key)
    ]
    assert_rows_equal(
        skewed.join(create_df(spark, "a bigint, b bigint, note string", BATCH)),
        expected,
    )
    small_batch = create_df(spark, "a int, b int, note string", BATCH[:4])
    assert_rows_equal(
        skewed.matching(small_batch),
        [row for row in ROWS if row[:2] in ((7, 1), (None, 5))],
    )
    assert skewed.matching(small_batch.limit(0)).isEmpty()


def test_bucket_count_scales_with_table_size_and_hot_key_spans_multiple_files(skewed):
    assert skewed.n_buckets == 16
    assert (
        skewed.rows().filter("a = 7").select("_metadata.file_name").distinct().count()
        > 3
    )


def test_store_rewrites_incomplete_table_and_reuses_complete_table(spark, tmp_path):
    path = str(tmp_path / "table")
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('computed again')) AS id"
    )
    (tmp_path / "table/9-rows-1-buckets").mkdir(parents=True)
    store_bucketed(spark.range(3), ["id"], path)
    assert_rows_equal(
        store_bucketed(failing_df, ["id"], path).matching(spark.range(2, 4)), [(2,)]
    )
    assert open_bucketed(spark.newSession(), path, ["id"]).rows().count() == 3
    assert not spark.catalog.listTables()


@pytest.fixture(scope="module")
def tables(without_broadcasts, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("sizes")
    dfs_by_size = {
        n: without_broadcasts.range(n).selectExpr("id", "-id AS value")
        for n in (100_000, 1_000_000)
    }
    return [
        store_bucketed(df, ["id"], f"{base_dir}/{n}") for n, df in dfs_by_size.items()
    ]


class TestCosts:
    @pytest.mark.parametrize(
        ("first", "rows_per_key"), [(0, PAGE_ROWS), (10**9, 0.1)], ids=["known", "new"]
    )
    def test_batch_lookup_cost_stays_bounded_as_table_grows_tenfold(
        self, spark, tables, meter, first, rows_per_key
    ):
        for table in tables:
            batch = spark.range(first, first + table.n_rows, table.n_rows // N_KEYS)
            result, metrics = meter.measure(lambda: table.matching(batch))
            assert result.count() == (0 if first else N_KEYS)
            # The batch itself is read four times.
            assert (
                4 * N_KEYS <= metrics.read < (4 + rows_per_key) * N_KEYS + 100
                and metrics.shuffled < N_KEYS + 100
            )

    def test_batch_too_large_to_broadcast_does_not_shuffle_table(
        self, spark, tables, meter, monkeypatch
    ):
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(buckets, "PUSHED_KEYS", 0)
        result, metrics = meter.measure(lambda: tables[-1].join(spark.range(N_KEYS)))
        assert_rows_equal(result, [(n, -n) for n in range(N_KEYS)])
        assert N_KEYS <= metrics.shuffled < 4 * N_KEYS
