"""CSV dialect options for files that differ from the defaults: UTF-8, comma separators and decimal points."""

from __future__ import annotations

import codecs
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Let ``decode`` accept any JVM charset and replace malformed bytes instead of failing.
DECODING_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


@dataclass(frozen=True)
class Dialect:
    """A spreadsheet set up for Ukrainian, for one, saves ``Dialect(";", ",", "windows-1251")``.

    The ``encoding`` must write a line end as ASCII does, so that lines can be found before they are decoded.
    """

    separator: str = ","
    decimal_mark: str = "."
    encoding: str = "UTF-8"

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(
                "the separator must be one character, and neither a quote nor a line end"
            )
        if self.decimal_mark not in (".", ","):
            raise ValueError("the decimal mark must be a point or a comma")
        if "\r\n".encode(self.encoding) != b"\r\n":
            raise ValueError(
                f"a file in {self.encoding} cannot be cut into lines; convert it first"
            )

    def decode(self, raw_line: Column) -> tuple[Column, Column]:
        """Decode a line from the text source, returning valid text and whether any malformed bytes were replaced."""
        if codecs.lookup(self.encoding).name == "utf-8":
            return F.make_valid_utf8(raw_line), ~F.is_valid_utf8(raw_line)
        text = F.decode(raw_line.cast("binary"), self.encoding)
        return text, text.contains(_REPLACEMENT_CHAR)

    def swap_commas(self, text: Column) -> Column:
        """Swap separators and commas to make a record comma-separated. Apply it again to restore each field's text."""
        return _swap_chars(text, self.separator, ",")

    def with_point(self, text: Column) -> Column:
        """Convert a numeric string to use a decimal point. With a decimal comma, ``1.500`` becomes unparseable."""
        return _swap_chars(text, self.decimal_mark, ".")


DEFAULT_DIALECT = Dialect()


def _swap_chars(text: Column, char_a: str, char_b: str) -> Column:
    return (
        text
        if char_a == char_b
        else F.translate(text, char_a + char_b, char_b + char_a)
    )
