"""Map an array of words through a small lookup table without exploding it."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def lookup_word_values(words: Column, table: pa.Table) -> Column:
    """Map each of the ``words`` to its integer value in the two-column ``table``, or to null if it is not found."""
    vocabulary, word_values = (column.combine_chunks() for column in table.columns)

    def lookup_batch(word_lists: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            word_lists.offsets,
            word_values.take(pc.index_in(word_lists.values, vocabulary)),
        )

    return F.arrow_udf(lookup_batch, "array<bigint>")(words)
