"""Key lookups that avoid shuffling the larger table where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zvirka.functions.logic import column
from zvirka.operators.joins import JoinKeys, equi_join
from zvirka.operators.skew import left_key_sizes, skew_join
from zvirka.scratch import materialize

BROADCAST_BYTES = 16 * 2**20


class LookupTable:
    """A materialized table with primitive columns and few rows per key.

    Its size is estimated once to choose the join strategy. Up to ``BROADCAST_BYTES``, ``is_small`` is true and the
    table is broadcast. Otherwise both sides are shuffled and hot keys are salted.
    """

    def __init__(self, table: DataFrame, on: JoinKeys):
        self.table, self.on = materialize(table), on
        string_sizes = [
            F.coalesce(F.octet_length(column(name)), F.lit(0))
            for name, dtype in table.dtypes
            if dtype == "string"
        ]
        row_bytes = sum(
            string_sizes, F.lit(8 * (len(table.columns) + 1)).cast("bigint")
        )
        self.n_rows, n_bytes = self.table.agg(F.count("*"), F.sum(row_bytes)).first()
        self.is_small = (n_bytes or 0) <= BROADCAST_BYTES

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table using null-safe equality."""
        if self.is_small:
            return equi_join(df, F.broadcast(self.table), self.on, how)
        return skew_join(df, self.table, self.on, how, left_key_sizes(df, self.on))
