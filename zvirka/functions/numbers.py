"""Column expressions for parsing and formatting numbers and repairing numeric codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from zvirka.functions.text import pad_left

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
SCORE_PATTERN = r"\A *+[0-9]++(?:[.,][0-9]++)? *+\z"

MONEY_TOTAL_TYPE = "decimal(28,2)"


def parse_whole(text: Column) -> Column:
    """Parse ``text`` as a signed 64-bit integer, ignoring surrounding spaces. Return null if invalid or out of range."""
    text = F.trim(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a decimal number, ignoring surrounding spaces. Return null if invalid.

    Stricter than a plain cast, which also accepts ``NaN``, ``Infinity``, ``1d`` and hexadecimal notation.
    """
    text = F.trim(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_score(text: Column) -> Column:
    """Parse an unsigned number with an optional decimal comma or point, such as ``150,0``. Return null if invalid."""
    # Most values are a text placeholder for a subject not taken. Letters sort after digits, so these skip the regex.
    return F.when(
        (text < ":") & text.rlike(SCORE_PATTERN),
        F.replace(text, F.lit(","), F.lit(".")).try_cast("double"),
    )


def number_to_text(number: Column) -> Column:
    """Format a number, writing integral values as integers: ``155`` for 155.0, ``12345678`` for 1.2345678E7."""
    as_integer = number.try_cast("bigint")
    return F.when(as_integer == number, as_integer.cast("string")).otherwise(
        number.cast("string")
    )


def restore_leading_zeros(
    code: Column, width: int = 8, lengths: Sequence[int] = (6, 7)
) -> Column:
    """Convert a numeric code to a string, zero-padding it to ``width`` if its length is in ``lengths``.

    Shorter values are not padded, as they are more likely typos than codes that lost their leading zeros.
    """
    text = number_to_text(code)
    return F.when(F.length(text).isin(*lengths), pad_left(text, width, "0")).otherwise(
        text
    )


def round_half_even(number: Column, digits: int = 0) -> Column:
    """Round half to even at ``digits`` decimal places. Null and NaN pass through unchanged."""
    return F.rint(number * 10**digits) / 10**digits


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(100 * part.cast("double"), total.cast("double"))


def is_present(number: Column) -> Column:
    """Return true unless ``number`` is null or NaN."""
    return number.isNotNull() & ~F.isnan(number)


def is_finite(number: Column) -> Column:
    """Return true unless ``number`` is null, NaN or infinite."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def sum_money(amount: Column) -> Column:
    """Aggregate the non-null amounts into an exact sum, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)
