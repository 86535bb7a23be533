"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, get_physical_plan

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "sa", "ri", "po"],
    "bb": ["sch", "ü", "ein", "ge", "ber", "ung", "zt", "ach"],
    "cc": ["é", "eau", "que", "oi", "ç", "ment", "ai", "ll"],
}
# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "text_hash row key size lot epoch kept hash content record fingerprint terms pos col count n bits share held_out "
    "node_0 budget seed spans start ids host path rule site alpha mean rejected file"
).split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_word(text: str, index: int, word: str = "other") -> str:
    words = text.split()
    words[index % len(words)] = word
    return " ".join(words)


LONG_TEXT = generate_text(99, 120_000)
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "ÉA ſ İ 😀 \u00a0x\u2581y \x00"),
    (904, LONG_TEXT),
    (905, "z" * 30_000),
    (906, generate_text(906, 30)),
    (906, generate_text(906, 30)),
    (906, generate_text(907, 30)),
    (None, generate_text(906, 30)),
    (None, generate_text(908, 30)),
    (None, None),
    (-(2**63), generate_text(909, 20)),
    (2**63 - 1, generate_text(909, 20)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns | {"a.b": F.create_map(F.lit("k"), F.lit(1))})


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding columns with conflicting names."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = create_df(
        spark, "doc_id bigint, text string, lang string, source string", padded_rows
    )
    return with_conflicting_columns(
        df.withColumn("n_chars", F.length("text").cast("bigint")).repartition(
            partitions
        )
    )


def assert_native_plan(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
