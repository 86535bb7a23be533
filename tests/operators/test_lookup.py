import pytest

from tests.support import assert_rows_equal, create_df
from zvirka.operators import lookup
from zvirka.operators.lookup import LookupTable


@pytest.mark.parametrize(
    "broadcast_bytes", [lookup.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_broadcast_and_shuffle_lookups_return_same_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    lookup_table = LookupTable(
        create_df(spark, "key string, value int", [("a", 1), (None, 2)]), "key"
    )
    assert_rows_equal(
        lookup_table.join(create_df(spark, "key string", ["a"] * 3_000 + ["b", None])),
        [("a", 1)] * 3_000 + [("b", None), (None, 2)],
    )
