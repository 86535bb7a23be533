"""Column expressions for normalising manually entered text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters and digits typed in place of Cyrillic letters, paired with their Cyrillic replacements.
INSTITUTION_HOMOGLYPHS = ("acxilo0hm1", "асхііоонмі")
PERSON_HOMOGLYPHS = ("c", "с")

# Unicode punctuation plus five symbols treated as punctuation. Excludes the backtick, < and №.
PUNCTUATION = r"[\p{P}=+|$^]"

# Every character with the Unicode property White_Space. Spark's built-in trim only removes plain spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Strip ``characters``, by default all Unicode whitespace, from both ends."""
    return F.btrim(text, F.lit(characters))


def fold_lookalikes(
    text: Column, lookalikes: tuple[str, str] = INSTITUTION_HOMOGLYPHS
) -> Column:
    """Lowercase ``text`` and replace homoglyphs. This also affects genuine digits, so do not use it on codes."""
    lowered = F.lower(text)
    # Most names contain no homoglyphs, and checking for one is several times cheaper than translating.
    return F.when(
        lowered.rlike(f"[{re.escape(lookalikes[0])}]"),
        F.translate(lowered, *lookalikes),
    ).otherwise(lowered)


def strip_punctuation(text: Column, punctuation: str = PUNCTUATION) -> Column:
    """Replace each punctuation mark with a space, then trim. Repeated inner spaces are not collapsed."""
    return trim_whitespace(F.regexp_replace(text, punctuation, " "))


def clean_institution_name(name: Column) -> Column:
    """Normalise an institution name for matching."""
    return strip_punctuation(fold_lookalikes(name))


def clean_person_name(name: Column) -> Column:
    """Normalise a payee or donor name for matching. The only homoglyph replaced is the Latin ``c``."""
    return strip_punctuation(fold_lookalikes(name, PERSON_HOMOGLYPHS))


def has_text(text: Column) -> Column:
    """Return true unless ``text`` is null or empty."""
    return F.coalesce(text, F.lit("")) != ""


def latin_runs(text: Column) -> Column:
    """Extract the maximal runs of ASCII letters, preserving order and case."""
    return F.regexp_extract_all(text, F.lit("[a-zA-Z]+"), 0)


def words(text: Column) -> Column:
    """Split ``text`` into tokens on Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def folded_words(text: Column) -> Column:
    """Extract alphanumeric tokens from raw text after normalising case and homoglyphs and removing apostrophes."""
    normalised = F.regexp_replace(fold_lookalikes(text), r"[\p{M}'`’ʼ]", "")
    return F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+"), 0)


def standalone_numbers(text: Column) -> Column:
    """Extract and sort the numbers in raw text, ignoring digits typed in place of a letter or an initial."""
    return F.sort_array(
        F.regexp_extract_all(
            text, F.lit(r"(?<![\p{L}0-9])(?![01]\.)[0-9]++(?!\p{L})"), 0
        )
    )


def replace_first(text: Column, pattern: str, replacement: str) -> Column:
    """Replace only the first match of the regex ``pattern`` with the literal ``replacement``."""
    escaped = "".join(f"\\{character}" for character in replacement)
    return F.regexp_replace(
        text, f"(?:{pattern})(?<remainder>(?s:.*))", escaped + "${remainder}"
    )


def pad_left(text: Column, width: int, pad: str) -> Column:
    """Left-pad to ``width``. Unlike ``lpad``, this never truncates longer text."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), pad)


def common_prefix_length(a: Column, b: Column) -> Column:
    """Return the length of the longest common prefix of ``a`` and ``b``."""
    char_matches = F.zip_with(
        F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y)
    )
    return F.when(a == b, F.length(a)).otherwise(
        F.array_position(char_matches, False).cast("int") - 1
    )


def common_suffix_length(a: Column, b: Column) -> Column:
    """Return the length of the longest common suffix of ``a`` and ``b``."""
    return common_prefix_length(F.reverse(a), F.reverse(b))
