"""SimHash fingerprinting (Charikar, 2002) as a Spark aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zvirka.functions.logic import quoted

FINGERPRINT_BITS = 64


def compute_simhash(df: DataFrame) -> DataFrame:
    """Replace the ``terms`` column with a 64-bit ``fingerprint``. The other columns must uniquely determine the terms.

    ``terms`` is an array of hashes, or of structs of ``hash`` and ``weight``. Each bit is a weighted majority vote: it
    is 1 if the terms with that bit set in their hash outweigh the rest. A row with no terms gets 0.

    A row's terms are aggregated map-side, so only one row of sums is shuffled. Duplicate rows scale all their sums
    equally, which leaves the fingerprint unchanged, and are preserved in the output.
    """
    keys = [quoted(name) for name in df.columns if name != "terms"]
    is_weighted = df.schema["terms"].dataType.elementType.typeName() == "struct"
    terms = df.select(*keys, F.posexplode_outer("terms")).selectExpr(
        *keys,
        "coalesce(pos, 0) = 0 AS _opens_row",
        f"coalesce({'col.hash' if is_weighted else 'col'}, 0L) AS _hash",
        f"{'coalesce(col.weight, 0L)' if is_weighted else '1L'} AS _weight",
    )
    bit_weight_sql = "(shiftright(shiftleft(_hash, {}), 63) & _weight)"
    bit_sums = terms.groupBy(*keys).agg(
        F.expr(
            f"array({', '.join(f'sum{bit_weight_sql.format(FINGERPRINT_BITS - 1 - bit)}' for bit in range(FINGERPRINT_BITS))}) AS _for"
        ),
        F.sum("_weight").alias("_total"),
        F.count_if("_opens_row").alias("_copies"),
    )
    fingerprint_sql = "aggregate(reverse(_for), 0L, (bits, votes) -> shiftleft(bits, 1) | bigint(votes > _total - votes))"
    return bit_sums.selectExpr(
        *keys, f"explode(array_repeat({fingerprint_sql}, int(_copies))) AS fingerprint"
    )
