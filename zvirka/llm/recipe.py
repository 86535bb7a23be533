"""Corpus configuration: mixture weights, URL filter rules and tokenizer vocabularies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zvirka.llm.mixing import MixtureLevel, Mixture, build_mixture

# Unlisted sources default to the "web" domain.
DOMAIN_SOURCES = {
    "curated": ("src1", "src2", "src3", "src4"),
    "community": ("src5", "src6", "src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 5, "curated": 3, "community": 2}
LANGUAGE_WEIGHTS = {"en": 3}
BUDGET_SHARE = 0.7
MAX_EPOCHS = 1.5

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Notices whose exact occurrences are counted in the license report.
COUNTED_NOTICES = ("under the MIT license", "Apache License, Version 2", "CC BY-NC")

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def build_training_mixture(
    docs: DataFrame, tokens: Column, seed: int = 0, key: Column | None = None
) -> Mixture:
    """Mix ``docs`` by domain, then language, then source. Sources within a domain and language have equal weight."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    levels = [
        MixtureLevel("domain", F.coalesce(*domain_cases, F.lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel("lang", F.col("lang"), LANGUAGE_WEIGHTS),
        MixtureLevel("source", F.col("source")),
    ]
    return build_mixture(
        docs,
        levels,
        tokens,
        budget_share=BUDGET_SHARE,
        max_epochs=MAX_EPOCHS,
        seed=seed,
        key=key,
    )
